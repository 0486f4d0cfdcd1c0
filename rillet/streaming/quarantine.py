"""Streams that check every row once and keep the rejected ones apart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.streaming import runner


def ingest_checked(
    open_stream: Callable[[], DataFrame],
    check: Callable[[DataFrame], DataFrame],
    folder: str,
    restarts: int = 3,
    restart_delay_seconds: float = 2.0,
) -> DataFrame:
    """Check the rows that are new since the last run and return all rows so far.

    ``check`` adds a boolean column ``accepted``.  Each micro-batch writes both
    outcomes in one pass, to ``<folder>/rows/batch=<id>/outcome=<accepted or
    rejected>``.  Progress is kept in ``<folder>/checkpoint``: a failed run is
    restarted from there, up to ``restarts`` times, and so is a later call with
    the same folder.  The result has the column ``outcome``.
    """

    def checked(rows: DataFrame) -> DataFrame:
        outcome = F.when(F.col("accepted"), "accepted").otherwise("rejected")
        return check(rows).withColumn("outcome", outcome).drop("accepted")

    def write(batch: DataFrame, batch_id: int) -> None:
        checked(batch).write.mode("overwrite").partitionBy("outcome").parquet(f"{folder}/rows/batch={batch_id}")

    def start() -> None:
        runner.run_stream(open_stream(), "append", f"{folder}/rows", f"{folder}/checkpoint", handler=write)

    runner.run_with_restarts(start, restarts, restart_delay_seconds)
    stream = open_stream()
    return stream.sparkSession.read.schema(checked(stream).schema).parquet(f"{folder}/rows").drop("batch")
