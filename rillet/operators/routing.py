"""Routing rows to outputs: exclusive splits and tees with a side output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route_column(cases: list[tuple[Column, str]], default: str) -> Column:
    """Name of the first route whose condition holds, else ``default``.

    A null condition does not hold, so rows with null keys take the default.
    """
    expr = None
    for cond, name in cases:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def write_routes(df: DataFrame, route_col: str, path: str) -> None:
    """Write every route to its own folder (``route=<name>``) in one pass."""
    df.write.mode("overwrite").partitionBy(route_col).parquet(path)


def read_routes(df: DataFrame, route_col: str, path: str) -> DataFrame:
    """All routes of ``df`` written by ``write_routes``, also where there are none."""
    schema = df.withColumn(route_col, F.col(route_col).cast("string")).schema
    return df.sparkSession.read.schema(schema).parquet(path)


def tee(df: DataFrame, side_cond: Column, side_text: Column, side_col: str = "side") -> DataFrame:
    """Every row passes on unchanged; rows meeting ``side_cond`` also carry a side text."""
    return df.withColumn(side_col, F.when(side_cond, side_text))
