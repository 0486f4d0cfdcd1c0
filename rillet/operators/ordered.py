"""Operators that need a global order: positions and running maxima.

A window over the whole table with no partition key would pull every row
into one task.  These operators instead cut the order into buckets, do the
per-row work inside each bucket in parallel, and carry what earlier buckets
contribute through a small per-bucket table whose size is bounded by the
bucket count, not by the data.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import checkpoint_root, order_buckets

_BEFORE = Window.unboundedPreceding


def with_position(df: DataFrame, order: list[Column | str], pos_col: str = "pos") -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    The rows are range-partitioned and sorted (``orderBy``), each row takes
    its partition number and index within the partition, and the sorted
    result is checkpointed to the shared checkpoint folder so both uses of
    it below see the same placement even when tasks are retried.  A table
    of per-partition row counts (one row per partition) gives each
    partition's offset.  ``order`` must be a total order (end it with a
    unique column) for positions to be repeatable.
    """
    checkpoint_root(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .select("*", F.spark_partition_id().alias("_part"),
                F.monotonically_increasing_id().alias("_row"))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    offsets = counts.select(
        "_part",
        "_first",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(_BEFORE, -1)), F.lit(0)
        ).alias("_before"),
    )
    out = tagged.join(F.broadcast(offsets), "_part")
    pos = (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("bigint")
    return out.withColumn(pos_col, pos).drop("_part", "_row", "_first", "_before")


def even_cuts(df: DataFrame, col: str, buckets: int) -> list[float]:
    """Values of a number column that cut its rows into about equal buckets."""
    shares = [i / buckets for i in range(1, buckets)]
    return sorted(set(df.approxQuantile(col, shares, 1 / (4 * buckets))))


def with_bucket(df: DataFrame, col: str, cuts: list[float], bucket_col: str) -> DataFrame:
    """Add the number of the interval between ``cuts`` that holds ``col``.

    Buckets follow the order of ``col``.  Nulls have a bucket of their own.
    """
    if not cuts:
        return df.withColumn(bucket_col, F.lit(0.0))
    splits = [float("-inf"), *cuts, float("inf")]
    return Bucketizer(splits=splits, inputCol=col, outputCol=bucket_col, handleInvalid="keep").transform(df)


def place_by_keys(
    df: DataFrame, keys: tuple[str, ...], order_col: str, slice_col: str, like: DataFrame | None = None, buckets: int | None = None
) -> DataFrame:
    """Bring the rows of each key together, but deal keys with very many rows to several tasks.

    ``slice_col`` is null for most rows.  A key that may hold more than one of ``buckets``
    equal shares of all rows is cut into slices that follow ``order_col``, each with a
    number.  Windows by ``keys`` and ``slice_col`` need no further shuffle.  ``like`` may be
    another table with ``keys`` and ``order_col`` that is cheaper to read and has its rows
    spread alike; it decides only where rows are placed.
    """
    buckets = buckets or order_buckets(df.sparkSession)
    key = F.xxhash64(*keys)
    found = (df if like is None else like).select(key.alias("key"), F.col(order_col).alias("at")).agg(
        F.count("key").alias("rows"),
        F.expr(f"approx_top_k(key, {buckets}, {min(8 * buckets, 1_000_000)})").alias("top"),
        F.percentile_approx("at", [i / buckets for i in range(1, buckets)], 4 * buckets).alias("cuts"),
    ).first()
    busy = [k["item"] for k in found["top"] if k["count"] * buckets > found["rows"]]
    if not busy:
        return df.repartition(*keys).withColumn(slice_col, F.lit(None).cast("int"))
    sliced = with_bucket(df, order_col, sorted({float(c) for c in found["cuts"] or []}), slice_col)
    return sliced.withColumn(slice_col, F.when(key.isin(busy), F.col(slice_col).cast("int"))).repartition(*keys, slice_col)


def exclusive_running_max(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    buckets: int | None = None,
    cuts: list[float] | None = None,
    keys: tuple[str, ...] = (),
    slice_col: str | None = None,
) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows with a smaller ``order_col``.

    With ``keys``, only rows with the same keys count (they must not be null); a key
    with very many rows is still spread over many tasks.  ``slice_col`` names the slices
    of rows that ``place_by_keys`` has placed already.  A struct as value is
    compared field by field, so ``struct(order, ...)`` gives the newest earlier row.

    ``order_col`` is a unique integer sequence.  Its rows are cut into buckets
    of about equal size; the running maximum inside a bucket is a partitioned
    window, and the maximum of all earlier buckets comes from a per-bucket
    table (``buckets`` rows) that is broadcast back.  Null when no earlier row
    exists.  Without ``keys``, ``cuts`` may come from ``even_cuts`` of the raw
    table's column to spare a pass over ``df``.
    """
    if keys:
        placed = df if slice_col else place_by_keys(df, keys, order_col, "_b", buckets=buckets)
        out = _running_max_by_keys(placed, order_col, value_col, out_col, keys, slice_col or "_b")
        return out if slice_col else out.drop("_b")
    if cuts is None:
        cuts = even_cuts(df, order_col, buckets or order_buckets(df.sparkSession))
    bucketed = with_bucket(df, order_col, cuts, "_b")
    inside = Window.partitionBy("_b").orderBy(order_col).rowsBetween(_BEFORE, -1)
    within = bucketed.withColumn("_m_in", F.max(value_col).over(inside))
    per_bucket = bucketed.groupBy("_b").agg(F.max(value_col).alias("_bm"))
    before = Window.orderBy("_b").rowsBetween(_BEFORE, -1)
    earlier = per_bucket.select("_b", F.max("_bm").over(before).alias("_m_prev"))
    out = within.join(F.broadcast(earlier), "_b", "left")
    return out.withColumn(out_col, F.greatest("_m_in", "_m_prev")).drop("_b", "_m_in", "_m_prev")


def _running_max_by_keys(
    placed: DataFrame, order_col: str, value_col: str, out_col: str, keys: tuple[str, ...], slice_col: str
) -> DataFrame:
    """Running maxima inside each key or slice; only slices also need those before them."""
    inside = Window.partitionBy(*keys, slice_col).orderBy(F.col(order_col).asc_nulls_last()).rowsBetween(_BEFORE, -1)
    within = placed.withColumn("_m_in", F.max(value_col).over(inside))
    per_slice = placed.where(F.col(slice_col).isNotNull()).groupBy(*keys, slice_col).agg(F.max(value_col).alias("_bm"))
    before = Window.partitionBy(*keys).orderBy(slice_col).rowsBetween(_BEFORE, -1)
    earlier = per_slice.select(*keys, slice_col, F.max("_bm").over(before).alias("_m_prev"))
    out = within.join(earlier, [*keys, slice_col], "left")
    return out.withColumn(out_col, F.greatest("_m_in", "_m_prev")).drop("_m_in", "_m_prev")


def first_rows(df: DataFrame, order: list[Column | str], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``: a per-partition top-n, then a merge."""
    return df.orderBy(*order).limit(n)
