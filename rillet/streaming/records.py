"""Exactly-once word counts over the message log, committed with offsets.

Each micro-batch's word counts and the offset ranges it consumed are
written together, as one Parquet write, into the batch's own folder of the
results store.  A batch that Spark replays overwrites the same folder, so
it never counts twice; records inside the ranges that earlier batches
committed are redeliveries and are skipped; and a restarted job resumes
from its checkpoint.  The counts are read back by summing the committed
batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import tokens, utf8_text
from rillet.operators import offsets
from rillet.session import use_utc
from rillet.sources.tables import stream_table
from rillet.streaming import runner

COMMIT_SCHEMA = (
    "kind string, word string, cnt bigint, topic string, partition int, "
    "from_offset bigint, until_offset bigint"
)


def committed_ranges(spark: SparkSession, store: str, before_batch: int) -> DataFrame:
    """Offset ranges that earlier batches committed; every offset in them was seen."""
    rows = spark.read.schema(COMMIT_SCHEMA + ", batch bigint").parquet(store)
    return rows.where((F.col("kind") == "range") & (F.col("batch") < before_batch)).select(
        F.col("batch").alias("id"), "topic", "partition", "from_offset", "until_offset"
    )


class OffsetCommitter:
    """``foreachBatch`` handler: count words and commit them with offset ranges."""

    def __init__(self, store: str):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        recs = offsets.distinct_records(batch.select(*offsets.RECORD_KEY, "value"))
        if batch_id > 0:
            done = committed_ranges(spark, self.store, batch_id)
            seen = offsets.covering_range(recs.select(*offsets.RECORD_KEY), done).where("id is not null")
            recs = recs.join(seen, offsets.RECORD_KEY, "left_anti")
        recs = recs.persist()
        words = recs.where(F.col("value").isNotNull()).select(
            F.explode(tokens(utf8_text("value"), "space")).alias("word")
        )
        counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt")).select(
            F.lit("count").alias("kind"), "word", "cnt",
            F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"),
            F.lit(None).cast("bigint").alias("from_offset"),
            F.lit(None).cast("bigint").alias("until_offset"),
        )
        ranges = offsets.gapless_ranges(recs).select(
            F.lit("range").alias("kind"), F.lit(None).cast("string").alias("word"),
            F.lit(None).cast("bigint").alias("cnt"), "topic", "partition",
            "from_offset", "until_offset",
        )
        runner.write_batch_folder(counts.unionByName(ranges), batch_id, self.store)
        recs.unpersist()


def committed_word_counts(spark: SparkSession, store: str) -> DataFrame:
    """Word totals over every committed batch."""
    rows = spark.read.schema(COMMIT_SCHEMA + ", batch bigint").parquet(store)
    return rows.where(F.col("kind") == "count").groupBy("word").agg(
        F.sum("cnt").cast("bigint").alias("cnt")
    )


def run_word_counts_with_offsets(stream: DataFrame, store: str, checkpoint: str) -> None:
    runner.run_stream(stream, "append", store, checkpoint, handler=OffsetCommitter(store))


def word_counts_with_offsets(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int = 100
) -> DataFrame:
    """Run the exactly-once word count over ``topic_records`` and read the totals."""
    use_utc(spark)
    stream = stream_table(spark, tables_dir, "topic_records", max_files_per_trigger)
    store, checkpoint = runner.new_run_paths(spark, "record_word_counts")
    run_word_counts_with_offsets(stream, store, checkpoint)
    return committed_word_counts(spark, store)
