"""Which kinds of events tend to follow which others at the same place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.windows import floor_time
from rillet.session import checkpoint_root


def followers(events: DataFrame, place: str, kind: str, time_col: str, within_seconds: int) -> DataFrame:
    """``(cause, <kind>, events, followed, lift)`` per pair of different kinds.

    An event follows kind A if A occurred at the same place earlier, by at most
    ``within_seconds``.  ``followed`` counts the events of a kind that follow the cause
    and ``events`` all of them; ``lift`` compares their share with the share among the
    events of all kinds but the cause.  Pairs without such an event are left out.

    Time is cut into intervals of ``within_seconds``.  Whether an event follows A is then
    known from A's first time in the same interval and its last time in the one before,
    so events meet two times per kind instead of all earlier events.
    """
    checkpoint_root(events.sparkSession)
    times = events.groupBy(place, kind, time_col).agg(F.count("*").alias("_n")).checkpoint()
    reach = F.make_dt_interval(secs=F.lit(within_seconds))
    interval = floor_time(time_col, within_seconds)
    spans = times.groupBy(place, F.col(kind).alias("cause"), interval.alias("_from")).agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    )
    none = F.lit(None).cast("timestamp")
    halves = F.array(
        F.struct(F.col("_from").alias("_interval"), F.col("_first"), none.alias("_last")),
        F.struct((F.col("_from") + reach).alias("_interval"), none.alias("_first"), F.col("_last")),
    )
    signs = spans.select(place, "cause", F.inline(halves)).groupBy(place, "_interval", "cause").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last")
    )
    follows = (F.col("_first") < F.col(time_col)) | (F.col("_last") >= F.col(time_col) - reach)
    met = times.withColumn("_interval", interval).join(signs, [place, "_interval"]).where(follows & (F.col("cause") != F.col(kind)))
    pairs = met.groupBy("cause", kind).agg(F.sum("_n").alias("followed"))

    sizes = times.groupBy(kind).agg(F.sum("_n").alias("events"))
    total = times.agg(F.sum("_n").alias("_all"))  # one row
    causes = sizes.select(F.col(kind).alias("cause"), F.col("events").alias("_own"))
    rated = pairs.join(sizes, kind).join(causes, "cause").join(F.broadcast(total)).withColumn(
        "_following", F.sum("followed").over(Window.partitionBy("cause"))
    )
    usual = F.col("_following") / (F.col("_all") - F.col("_own"))
    return rated.select("cause", kind, "events", "followed", (F.col("followed") / F.col("events") / usual).alias("lift"))
