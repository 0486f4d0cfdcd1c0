"""Runs that read the message log from where the offset ledger says the last one stopped.

A batch reads a bounded range of each topic partition.  Its results are written first
and then its ledger row, which names the ranges; results without their ledger row do
not count, so the two are stored together or not at all.  A run that fails leaves the
ledger as it was before the batch, and the next run does that batch again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import offsets

PLACE = ["topic", "partition"]
RANGES = "topic string, partition int, from_offset long, until_offset long"
Process = Callable[[DataFrame], DataFrame]


class LogConsumer:
    """Reads a message log in batches and keeps its place in a ledger under ``folder``.

    ``given`` is the ledger so far; rows that this consumer appends come after it.
    ``process`` turns a batch's distinct records into the results to store.  A batch
    reads at most ``limit`` offsets of each topic partition.
    """

    def __init__(self, records: DataFrame, given: DataFrame, folder: str, process: Process, limit: int):
        self.records, self.given, self.folder, self.process, self.limit = records, given, folder, process, limit
        self.spark: SparkSession = records.sparkSession
        given.limit(0).write.mode("append").parquet(f"{folder}/ledger")  # makes the folder

    def appended(self) -> DataFrame:
        """Ledger rows of this consumer's own batches."""
        return self.spark.read.schema(self.given.schema).parquet(f"{self.folder}/ledger")

    def ledger(self) -> DataFrame:
        return self.given.unionByName(self.appended())

    def results(self) -> DataFrame:
        """Results of all batches in the ledger, with the ``batch`` they belong to."""
        stored = self.spark.read.parquet(f"{self.folder}/results")
        return stored.join(self.appended().select(F.col("id").alias("batch")), "batch", "left_semi")

    def run(self, batches: int) -> bool:
        """Read up to ``batches`` batches from where the ledger ends; True when nothing is left.

        The log is read up to where it ends now.  A topic partition that the ledger
        does not list starts at that end.  The driver holds one range for each topic
        partition, as it does for any subscription.
        """
        ends = {(r["topic"], r["partition"]): r["log_end"] for r in self.records.groupBy(*PLACE).agg((F.max("offset") + 1).alias("log_end")).collect()}
        for _ in range(batches):
            ledger = self.ledger()
            starts = ends | {(r["topic"], r["partition"]): r["start_offset"] for r in offsets.restore_offsets(ledger).collect()}
            ranges = {
                place: (start, max(start, min(ends.get(place, start), start + self.limit))) for place, start in starts.items()
            }
            self._store(ranges, ledger)
            if all(until >= ends.get(place, until) for place, (_, until) in ranges.items()):
                return True
        return False

    def _store(self, ranges: dict[tuple[str, int], tuple[int, int]], ledger: DataFrame) -> None:
        """Store the results of one batch, then its ledger row."""
        table = self.spark.createDataFrame([(*place, *bounds) for place, bounds in ranges.items()], RANGES)
        entry = offsets.ledger_entry(table, ledger).persist()
        batch = entry.first()["id"]
        read = [bounds for bounds in ranges.values() if bounds[0] < bounds[1]]
        low, high = min((a for a, _ in read), default=0), max((b for _, b in read), default=0)
        near = self.records.where((F.col("offset") >= low) & (F.col("offset") < high))  # reaches the scan
        inside = near.join(table, PLACE).where("offset >= from_offset and offset < until_offset").select(near.columns)
        results = self.process(offsets.distinct_records(inside))
        results.write.mode("overwrite").parquet(f"{self.folder}/results/batch={batch}")
        entry.coalesce(1).write.mode("append").parquet(f"{self.folder}/ledger")
        entry.unpersist()


def records_read(records: DataFrame) -> DataFrame:
    return records.groupBy(*PLACE).agg(F.count("*").alias("records"))


def catch_up(records: DataFrame, ledger: DataFrame, folder: str, limit: int = 1_000_000, batches: int = 2) -> DataFrame:
    """Read the log to its end in as many runs of ``batches`` batches as it takes.

    Each run starts from the ledger rows that the runs before it left.  Returns, for
    each topic partition, where the first run started, where a further one would start
    and the number of distinct offsets read.
    """
    while not LogConsumer(records, ledger, folder, records_read, limit).run(batches):
        pass
    done = LogConsumer(records, ledger, folder, records_read, limit)
    ranges = offsets.ledger_ranges(done.appended()).groupBy(*PLACE).agg(
        F.min_by("from_offset", "id").alias("start_offset"), F.max_by("until_offset", "id").alias("end_offset")
    )
    counts = done.results().groupBy(*PLACE).agg(F.sum("records").alias("records"))
    return ranges.join(counts, PLACE, "left").fillna(0, ["records"])
