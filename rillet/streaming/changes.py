"""Streaming replication of captured row changes into keyed targets.

Each micro-batch merges its changes into a stored table, of which it rewrites only
the parts that hold the rows it changes.  Reading a target reads no history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import cdc
from rillet.session import use_utc
from rillet.sources.tables import stream_table
from rillet.streaming import runner
from rillet.streaming.keyed_table import KeyedTable, Merge


def merge_persons(target: DataFrame | None, log: DataFrame) -> DataFrame:
    return cdc.merge_newest(target, log, "id", "change_seq", ["name"])


def merge_users(target: DataFrame | None, log: DataFrame) -> DataFrame:
    return cdc.merge_mutations(target, log, "id", "change_seq", "created_at")


def merge_history(target: DataFrame | None, log: DataFrame) -> DataFrame:
    return cdc.merge_versions(target, log, "change_seq", ["name", "created_at"])


class TargetWriter:
    """``foreachBatch`` handler that merges captured changes into a target.

    ``source_table`` limits it to one table's changes.
    """

    def __init__(self, target: str, source_table: str | None, merge: Merge, keys: tuple[str, ...] = ("id",)):
        self.target = target
        self.source_table = source_table
        self.merge = merge
        self.keys = keys

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.source_table is not None:
            batch = batch.where(F.col("source_table") == self.source_table)
        log = cdc.changelog(batch).persist()
        KeyedTable(batch.sparkSession, self.target, list(self.keys)).merge(log, batch_id, self.merge)
        log.unpersist()


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """The newest state of a target, with the marks that later merges need."""
    return KeyedTable(spark, target, []).read()


def run_target_stream(changes: DataFrame, writer: TargetWriter, checkpoint: str) -> None:
    runner.run_stream(changes, "append", writer.target, checkpoint, handler=writer)


def person_mirror_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replica of the person table: upserts by id, deletes remove."""
    use_utc(spark)
    target, checkpoint = runner.new_run_paths(spark, "person_mirror")
    run_target_stream(stream_table(spark, tables_dir, "row_changes"), TargetWriter(target, "person", merge_persons), checkpoint)
    return read_target(spark, target).where(F.col("kind") != cdc.DELETE).select("id", "name")


def user_mutations_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append-only user target after applying every change in order."""
    use_utc(spark)
    target, checkpoint = runner.new_run_paths(spark, "user_mutations")
    run_target_stream(stream_table(spark, tables_dir, "row_changes"), TargetWriter(target, "user", merge_users), checkpoint)
    return read_target(spark, target).where(F.col("kind") == cdc.INSERT).select("id", "created_at")


def row_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version that a replicated row had, from which change to which."""
    use_utc(spark)
    target, checkpoint = runner.new_run_paths(spark, "row_versions")
    writer = TargetWriter(target, None, merge_history, tuple(cdc.ROW_KEY))
    run_target_stream(stream_table(spark, tables_dir, "row_changes"), writer, checkpoint)
    versions = read_target(spark, target).where(F.col("kind") != cdc.DELETE)
    return versions.select(*cdc.ROW_KEY, "from_seq", "to_seq", "name", "created_at")
