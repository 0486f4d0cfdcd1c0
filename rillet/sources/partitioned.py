"""Stored tables split by a column, in which a rerun replaces rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.session import work_path


def replace_rows(rows: DataFrame, table: str, part_col: str, key: str) -> None:
    """Put ``rows`` into the Parquet table at ``table``, split by ``part_col``.

    Stored rows with the same ``key`` in the same partition are replaced.  Only the
    partitions that ``rows`` has are written; all others keep their files.  A row's
    partition must follow from its key, as a day does from an event.  ``rows`` are read
    several times and should come from a written table.
    """
    spark = rows.sparkSession
    rows.limit(0).write.mode("append").partitionBy(part_col).parquet(table)  # makes the folder
    stored = spark.read.schema(rows.schema).parquet(table)
    kept = stored.join(rows.select(part_col).distinct(), part_col, "left_semi").join(rows.select(key), key, "left_anti")
    merged = work_path(spark, "replaced_rows")
    rows.unionByName(kept).write.parquet(merged)
    ready = spark.read.schema(rows.schema).parquet(merged).repartition(F.col(part_col), F.pmod(F.xxhash64(key), F.lit(8)))
    ready.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part_col).parquet(table)
