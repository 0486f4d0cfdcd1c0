"""Counts that stand out from the ones just before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.windows import floor_time
from rillet.session import checkpoint_root

HOUR = 3600


def unusual_hours(rows: DataFrame, key: str, time_col: str, before: int = 24, spread: int = 3) -> DataFrame:
    """``(key, hour_start, cnt, usual)`` of hours with far more or fewer rows than usual.

    An hour stands out if its count differs from the mean of the ``before`` hours ahead
    of it (``usual``) by more than ``spread`` of their population standard deviations.
    Hours without rows count 0 and can stand out themselves.  Each key is judged from
    ``before`` hours after its first row up to the last hour in which any key has one.

    Each hourly count is added to the hours that look back on it, so silent hours need
    no rows of their own, and one that looks back on silence alone can't stand out.
    The comparison is between whole numbers: both sides are multiplied by ``before``
    and squared.
    """
    checkpoint_root(rows.sparkSession)
    hourly = rows.groupBy(key, floor_time(time_col, HOUR).alias("_hour")).agg(F.count("*").alias("_n")).checkpoint()
    known = hourly.withColumn("_first", F.min("_hour").over(Window.partitionBy(key)))
    last = hourly.agg(F.max("_hour").alias("_last"))  # one row

    n, own = F.col("_n").cast("decimal(38,0)"), F.col("_back") == 0
    seen = known.withColumn("_back", F.explode(F.sequence(F.lit(0), F.lit(before))))
    sums = seen.groupBy(key, "_first", (F.col("_hour") + F.make_dt_interval(hours=F.col("_back"))).alias("hour_start")).agg(
        F.coalesce(F.sum(F.when(own, F.col("_n"))), F.lit(0)).alias("cnt"),
        F.coalesce(F.sum(F.when(~own, n)), F.lit(0)).cast("decimal(38,0)").alias("_sum"),
        F.coalesce(F.sum(F.when(~own, n * n)), F.lit(0)).cast("decimal(38,0)").alias("_squares"),
    )
    gap = F.col("cnt") * before - F.col("_sum")
    unusual = gap * gap > (F.col("_squares") * before - F.col("_sum") * F.col("_sum")) * (spread * spread)
    judged = sums.join(F.broadcast(last), F.col("hour_start") <= F.col("_last")).where(
        F.col("hour_start") >= F.col("_first") + F.make_dt_interval(hours=F.lit(before))
    )
    usual = (F.col("_sum").cast("double") / before).alias("usual")
    return judged.where(unusual).select(key, "hour_start", "cnt", usual)
