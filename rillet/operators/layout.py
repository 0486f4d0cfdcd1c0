"""Data layout: partition placement, tagging, coalescing and rebalancing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bucket_of(col: Column | str, n: int) -> Column:
    """Non-negative remainder of an integer key modulo ``n``; 0 for null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.pmod(c, F.lit(n)), F.lit(0)).cast("int")


def partition_by_bucket(df: DataFrame, n: int, bucket_col: str) -> DataFrame:
    """Shuffle rows so that partition ``i`` holds exactly the rows of bucket ``i``.

    Hash partitioning on the bucket would merge buckets; the bucket value is
    used as the partition id directly.
    """
    return df.repartitionById(n, F.col(bucket_col))


def tag_partition(df: DataFrame, col: str = "partition_id") -> DataFrame:
    """Label each row with the number of the partition holding it."""
    return df.withColumn(col, F.spark_partition_id())


def coalesce_partitions(df: DataFrame, n: int) -> DataFrame:
    """At most ``n`` partitions by merging neighbours, without a shuffle."""
    return df.coalesce(n)


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Exactly ``n`` partitions of near-equal size (round-robin shuffle)."""
    return df.repartition(n)


def map_partitions(
    df: DataFrame,
    fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema: str,
) -> DataFrame:
    """Run ``fn`` once on each partition.

    ``fn`` gets the partition's rows as an iterator of pandas frames, so it can
    keep something across the whole partition without holding all of it.
    """
    return df.mapInPandas(fn, schema)
