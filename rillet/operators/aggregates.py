"""Aggregations: two-level sums, per-key reductions, sketches and top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.layout import bucket_of
from rillet.operators.ordered import even_cuts, with_bucket


def seeded_sum(df: DataFrame, col: str, seed: int, buckets: int) -> DataFrame:
    """Two-level sum where ``seed`` enters once per bucket and once at the merge.

    Every one of the ``buckets`` starts from ``seed`` whether or not it gets
    rows, so the result is ``sum(col) + seed * (buckets + 1)`` for any
    placement of rows; Spark's partial and final aggregation are the two
    levels.
    """
    total = F.coalesce(F.sum(col).cast("bigint"), F.lit(0)) + F.lit(seed * (buckets + 1))
    return df.agg(total.cast("bigint").alias("total"))


def fold_sum(df: DataFrame, col: str, zero: int, buckets: int) -> DataFrame:
    """Fold by addition at both levels from the same zero value."""
    return seeded_sum(df, col, zero, buckets)


def bucket_max_sum(df: DataFrame, col: str, n: int) -> DataFrame:
    """Sum over the non-empty buckets (``col`` modulo ``n``) of each bucket's maximum."""
    maxima = (
        df.where(F.col(col).isNotNull())
        .groupBy(bucket_of(col, n).alias("_bucket"))
        .agg(F.max(col).alias("_m"))
    )
    return maxima.agg(F.coalesce(F.sum("_m").cast("bigint"), F.lit(0)).alias("total"))


def ordered_concat(value: Column | str, order: Column | str) -> Column:
    """Aggregate: decimal forms of ``value`` joined in ``order`` with no separator."""
    v = F.col(value) if isinstance(value, str) else value
    o = F.col(order) if isinstance(order, str) else order
    items = F.array_sort(F.collect_list(F.struct(o.alias("o"), v.cast("string").alias("v"))))
    return F.array_join(F.transform(items, lambda x: x["v"]), "")


def approx_distinct(col: Column | str, lg_nominal_entries: int = 14) -> Column:
    """Bounded-memory distinct count (theta sketch): exact while the count
    stays below the sketch's nominal entries, about 0.8% error above.

    The sketch skips empty values, so every value is prefixed with one byte
    first; distinct values stay distinct and the empty one is counted.
    Nulls are not counted.
    """
    c = F.col(col) if isinstance(col, str) else col
    marked = F.concat(F.lit(b"\x01"), c.cast("binary"))
    return F.theta_sketch_estimate(F.theta_sketch_agg(marked, lg_nominal_entries))


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    A ``row_number() <= k`` filter lets Spark cut each group to k rows in
    every map task before the shuffle, so a large group never moves whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def running_sum_by_key(
    df: DataFrame,
    key: str,
    seq_col: str,
    value: str,
    out_col: str,
    buckets: int,
) -> DataFrame:
    """Per-key running sum of ``value`` in ``seq_col`` order (inclusive).

    The rows are cut into ``seq`` buckets of about equal size, so a hot key is
    spread over many tasks: sums inside a ``(key, bucket)`` are a
    partitioned window, and the totals of earlier buckets of the same key
    come from a per-``(key, bucket)`` table joined back.
    """
    b = with_bucket(df, seq_col, even_cuts(df, seq_col, buckets), "_b")
    inside = Window.partitionBy(key, "_b").orderBy(seq_col).rowsBetween(
        Window.unboundedPreceding, 0
    )
    within = b.withColumn("_in", F.sum(value).over(inside))
    totals = b.groupBy(key, "_b").agg(F.sum(value).alias("_t"))
    earlier = totals.select(
        key,
        "_b",
        F.coalesce(
            F.sum("_t").over(
                Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_prev"),
    )
    out = within.join(earlier, [key, "_b"], "inner")
    return out.withColumn(out_col, (F.col("_in") + F.col("_prev")).cast("bigint")).drop(
        "_b", "_in", "_prev"
    )


def exact_median(df: DataFrame, keys: list[str], value: str, weight: str, width: int, out_col: str) -> DataFrame:
    """Exact median of a whole-number column per key, each row counting ``weight`` times.

    For an even number it is the mean of the middle two.  Values are first counted in
    intervals of ``width``; only those in the intervals that hold the middle are put in
    order, so the values of a key are never gathered in one task.  ``keys`` and ``value``
    must not be null.
    """
    interval = F.col(value) - F.pmod(F.col(value), F.lit(width))
    counted = df.groupBy(*keys, value).agg(F.sum(weight).alias("_n")).withColumn("_interval", interval)
    whole = Window.partitionBy(*keys)
    upto = F.sum("_n").over(whole.orderBy("_interval"))
    # The middle ranks are (total + 1) div 2 and total div 2 + 1.
    total = F.sum("_n").over(whole)
    sizes = counted.groupBy(*keys, "_interval").agg(F.sum("_n").alias("_n")).select(
        *keys, "_interval", (upto - F.col("_n")).alias("_before"), upto.alias("_upto"), total.alias("_total")
    )
    middle = "{0} >= (_total + 1) div 2 and {1} < _total div 2 + 1"
    near = counted.join(sizes.where(middle.format("_upto", "_before")).drop("_upto"), [*keys, "_interval"])
    rank = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_interval").orderBy(value))
    ranked = near.withColumn("_rank", rank).where(middle.format("_rank", "_rank - _n"))
    return ranked.groupBy(*keys).agg(((F.min(value) + F.max(value)) / 2).alias(out_col))
