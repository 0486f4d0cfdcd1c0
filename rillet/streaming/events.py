"""Event-time window counts of live streams, each window emitted once when it closes.

Two queries read the same input.  One keeps the rows that cannot be used, with what
is wrong, where they can be read.  The other counts the usable ones in windows under a
watermark: the largest event time of all earlier micro-batches less a delay.  Rows
whose window ended by then are late and dropped.  A window is emitted when the
watermark passes its end, and its state is removed.  Both queries keep their place,
state and watermark under the same folder, so a failed or stopped job goes on there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import relational
from rillet.plans import events, logs
from rillet.session import use_utc, work_path
from rillet.sources.replay import replay, stream_files
from rillet.sources.tables import read_table
from rillet.streaming import runner


def windowed_counts(rows: DataFrame, key: str, size_seconds: int, delay_seconds: int) -> DataFrame:
    """Rows per ``key`` and tumbling window of ``event_time`` under a watermark."""
    counted = (
        rows.withWatermark("event_time", f"{delay_seconds} seconds")
        .groupBy(F.window("event_time", f"{size_seconds} seconds").alias("w"), key)
        .agg(F.count("*").alias("cnt"))
    )
    return counted.select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt")


def rejected_rows(checked: DataFrame) -> DataFrame:
    """The rows that are not ``accepted``; the checks run once for each row."""
    kept = [c for c in checked.columns if c != "accepted"]
    return relational.keep_where(checked.withColumn("_rejected", ~F.col("accepted")), "_rejected", kept)


def count_closed_windows(
    open_stream: Callable[[], DataFrame],
    check: Callable[[DataFrame], DataFrame],
    key: str,
    folder: str,
    size_seconds: int = 5,
    delay_seconds: int = 5,
    restarts: int = 3,
    restart_delay_seconds: float = 2.0,
) -> None:
    """Take in what is new since the last run with the same ``folder``.

    ``check`` adds ``accepted``, ``event_time`` and ``key``.  Rejected rows go to
    ``<folder>/rejected`` and closed windows to ``<folder>/windows``, one folder for
    each micro-batch.  After a failure both queries start again from their
    checkpoints, up to ``restarts`` times.  The rows of a micro-batch are dealt to all
    cores before they are checked, even if they come in one file.
    """

    def checked_rows() -> DataFrame:
        rows = open_stream()
        return check(rows.repartition(runner.tasks_at_once(rows.sparkSession)))

    def start() -> None:
        runner.run_stream(rejected_rows(checked_rows()), "append", f"{folder}/rejected", f"{folder}/checkpoints/rejected")
        checked = checked_rows().select(F.when(F.col("accepted"), F.struct("event_time", key)).alias("row"))
        accepted = checked.select(F.explode(F.array_compact(F.array("row"))).alias("row")).select("row.*")
        counts = windowed_counts(accepted, key, size_seconds, delay_seconds)
        runner.run_stream(counts, "append", f"{folder}/windows", f"{folder}/checkpoints/windows", stateful=True)

    runner.run_with_restarts(start, restarts, restart_delay_seconds)


def closed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The windows that ``count_closed_windows`` has emitted so far."""
    return spark.read.parquet(f"{folder}/windows").drop("batch")


def _count_arrivals(table: DataFrame, order_col: str, check: Callable[[DataFrame], DataFrame], key: str, folder: str) -> DataFrame:
    """Count the windows of a table whose files arrive in order, with a stop on the way."""
    spark, incoming = table.sparkSession, f"{folder}/incoming"

    def take_in() -> None:
        count_closed_windows(lambda: stream_files(spark, incoming, table), check, key, folder)

    for number in replay(table, order_col, incoming):
        if number == 1:
            take_in()
    take_in()
    return closed_windows(spark, folder)


def json_event_window_counts_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """JSON events per name in closed 5-second windows; invalid payloads are set aside."""
    use_utc(spark)
    table = read_table(spark, tables_dir, "json_events")
    return _count_arrivals(table, "recv_seq", events.check_arrivals, "name", folder or work_path(spark, "json_event_windows"))


def log_level_window_counts_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Well-formed log lines per level in closed 5-second windows; malformed lines are quarantined."""
    use_utc(spark)
    table = read_table(spark, tables_dir, "log_lines")
    return _count_arrivals(table, "line_id", logs.check_arrivals, "level", folder or work_path(spark, "log_level_windows"))
