"""Time windows over a time column: tumbling, sliding, sessions and lateness.

Windows are half-open and aligned to the Unix epoch.  The same functions
work on batch and streaming DataFrames wherever Spark allows; every window
takes an explicit time column (event time, or the recorded arrival time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.ordered import exclusive_running_max


def window_bounds(df: DataFrame, window_col: str = "window") -> DataFrame:
    """Flatten a ``window`` struct into ``window_start`` and ``window_end``."""
    return df.withColumn("window_start", F.col(f"{window_col}.start")).withColumn(
        "window_end", F.col(f"{window_col}.end")
    ).drop(window_col)


def tumbling_agg(
    df: DataFrame, time_col: str, size: str, keys: list[str], aggs: list[Column]
) -> DataFrame:
    """Aggregate per key and tumbling window of ``size`` (e.g. ``'3 seconds'``)."""
    grouped = df.groupBy(F.window(time_col, size).alias("window"), *keys).agg(*aggs)
    return window_bounds(grouped)


def sliding_agg(
    df: DataFrame, time_col: str, size: str, slide: str, keys: list[str], aggs: list[Column]
) -> DataFrame:
    """Aggregate per key and sliding window; each row falls in size/slide windows."""
    grouped = df.groupBy(F.window(time_col, size, slide).alias("window"), *keys).agg(*aggs)
    return window_bounds(grouped)


def floor_time(col: Column | str, unit_seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``unit_seconds`` holding the time."""
    c = F.col(col) if isinstance(col, str) else col
    micros = F.unix_micros(c)
    step = unit_seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def session_agg(
    df: DataFrame,
    time_col: str,
    gap_seconds: int,
    key: str,
    count_col: str,
    sum_col: str,
    sum_name: str,
    chunk_seconds: int = 3600,
) -> DataFrame:
    """Per-key activity sessions split by more than ``gap_seconds`` of quiet.

    A session runs from its first row's time to its last row's time plus
    the gap; rows exactly one gap apart stay together.  To keep a hot key
    from landing in one task, sessions are first built per key and time
    chunk (partial sessions, with partial aggregation), and the partial
    sessions of a key, far fewer than its rows, are then chained: one starts
    a new session when it begins more than the gap after everything before it.
    """
    gap = f"{gap_seconds} seconds"
    partial = df.groupBy(
        key,
        floor_time(time_col, chunk_seconds).alias("_chunk"),
        F.session_window(time_col, gap).alias("_s"),
    ).agg(
        F.min(time_col).alias("_first"),
        F.max(time_col).alias("_last"),
        F.count(F.lit(1)).alias("_cnt"),
        F.sum(sum_col).alias("_sum"),
    )
    ordered = Window.partitionBy(key).orderBy("_first", "_last")
    prev_last = F.max("_last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(
        prev_last.isNull()
        | (F.col("_first") > prev_last + F.make_dt_interval(secs=F.lit(gap_seconds))),
        1,
    ).otherwise(0)
    chained = partial.withColumn("_new", starts).withColumn(
        "_sid", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    )
    return chained.groupBy(key, "_sid").agg(
        F.min("_first").alias("session_start"),
        (F.max("_last") + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("session_end"),
        F.sum("_cnt").alias(count_col),
        F.sum("_sum").cast("bigint").alias(sum_name),
    ).drop("_sid")


def mark_late(
    df: DataFrame,
    seq_col: str,
    time_col: str,
    size_seconds: int,
    delay_seconds: int,
    cuts: list[float] | None = None,
) -> DataFrame:
    """Flag rows whose window closed before they arrived (per-row watermark).

    Rows arrive in ``seq_col`` order.  ``progress`` is the largest event time
    among earlier rows; a row is late when the end of its ``size_seconds``
    window is at or before ``progress`` minus ``delay_seconds``.  The first
    row is never late.  Adds ``window_start``, ``window_end``, ``progress``
    and ``late``.  ``cuts`` is passed on to the running maximum.
    """
    with_progress = exclusive_running_max(df, seq_col, time_col, "progress", cuts=cuts)
    start = floor_time(time_col, size_seconds)
    end = start + F.make_dt_interval(secs=F.lit(size_seconds))
    late = F.coalesce(
        end <= F.col("progress") - F.make_dt_interval(secs=F.lit(delay_seconds)), F.lit(False)
    )
    return (
        with_progress.withColumn("window_start", start)
        .withColumn("window_end", end)
        .withColumn("late", late)
    )
