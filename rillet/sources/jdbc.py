"""Relational databases over JDBC: appends and parallel range scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    column_types: str | None = None,
) -> None:
    """Append ``df`` to ``table``; rows go in batched inserts from every partition.

    Appending the same rows twice doubles them: make the target keyed, or
    stage and merge, when a job may be replayed.
    """
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    if column_types:
        props["createTableColumnTypes"] = column_types
    df.write.mode("append").jdbc(url, table, properties=props)


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` split into ``num_partitions`` ranges of integer ``column``.

    The range bounds come from one ``min``/``max`` query run in the database;
    each partition then reads its own slice in parallel.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b", properties=props
    ).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=column, lowerBound=int(bounds[0]), upperBound=int(bounds[1]) + 1,
        numPartitions=num_partitions, properties=props,
    )
