"""Structured Streaming jobs over the workload tables.

Each job reads a table as a stream (the table's files are the arriving
input), runs to completion over what is available, and returns the final
result as a DataFrame read back from its store.  On a live source the same
DataFrames run with a processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rillet.operators import aggregates
from rillet.plans.text import tokens_per_interval
from rillet.session import order_buckets, use_utc
from rillet.sources.replay import replay, stream_files
from rillet.sources.tables import read_table, stream_table
from rillet.streaming import runner
from rillet.streaming.keyed_table import KeyedTable, add_up


def interval_word_counts_stream(
    spark: SparkSession, tables_dir: str, seconds: int = 3, name: str = "text_lines"
) -> DataFrame:
    """Word counts per ``seconds``-long arrival interval, as a stream.

    Each micro-batch counts the lines it took and stores the counts when it ends;
    nothing is carried over to the next one.  The store holds one finished count for
    each interval and word: lines that come late are added to their interval, and
    intervals without new lines are not rewritten.
    """
    use_utc(spark)
    lines = stream_table(spark, tables_dir, name).select("arrived_at", "value")
    store, checkpoint = runner.new_run_paths(spark, "interval_word_counts")
    table = KeyedTable(spark, store, ["batch_start"])

    def count(batch: DataFrame, batch_id: int) -> None:
        counts = tokens_per_interval(batch, seconds).persist()
        table.merge(counts, batch_id, add_up(["batch_start", "word"], "cnt"))
        counts.unpersist()

    runner.run_stream(lines, "append", store, checkpoint, handler=count)
    return table.read()


def word_totals_stream(
    spark: SparkSession,
    ticks: DataFrame,
    store: str,
    checkpoint: str,
) -> None:
    """All-time ``total`` of ``n`` per word, kept as state with no expiry.

    Complete mode emits the current totals of every word after each batch;
    each batch's snapshot goes to its own store folder, so a replayed batch
    rewrites the same snapshot.
    """
    runner.enable_rocksdb_state(spark)
    totals = ticks.groupBy("word").agg(F.sum(F.col("n").cast("bigint")).alias("total"))
    runner.run_stream(totals, "complete", store, checkpoint, stateful=True)


def word_totals_stateful(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final per-word totals of the stateful word-total stream."""
    use_utc(spark)
    ticks = stream_table(spark, tables_dir, "word_ticks")
    store, checkpoint = runner.new_run_paths(spark, "word_totals")
    word_totals_stream(spark, ticks, store, checkpoint)
    return runner.last_batch(spark, store)


def word_totals_after_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-word totals of a stream that stops after each arriving file and starts again."""
    use_utc(spark)
    ticks = read_table(spark, tables_dir, "word_ticks")
    store, checkpoint = runner.new_run_paths(spark, "word_totals_restart")
    incoming = f"{store}-incoming"
    for _ in replay(ticks, "seq", incoming, least=3):
        word_totals_stream(spark, stream_files(spark, incoming, ticks), store, checkpoint)
    return runner.last_batch(spark, store)


RUNNING_OUT = "seq long, word string, running_total long"
RUNNING_STATE = "total long"


def _running_totals(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Running totals of one word in one micro-batch, continuing its state.

    All of the word's rows in the batch are gathered and sorted by ``seq``
    first, since Spark may hand them over in several chunks.
    """
    rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
    start = state.get[0] if state.exists else 0
    running = rows["n"].astype("int64").cumsum() + start
    state.update((int(running.iloc[-1]),))
    yield pd.DataFrame({"seq": rows["seq"].astype("int64"), "word": rows["word"],
                        "running_total": running.astype("int64")})


def running_totals_stream(stream: DataFrame, store: str, checkpoint: str) -> None:
    """Emit every arriving tuple's running word total; totals never reset."""
    spark = stream.sparkSession
    runner.enable_rocksdb_state(spark)
    out = stream.select("seq", "word", "n").groupBy("word").applyInPandasWithState(
        _running_totals, RUNNING_OUT, RUNNING_STATE, "append", GroupStateTimeout.NoTimeout
    )
    runner.run_stream(out, "append", store, checkpoint, stateful=True)


class RunningTotalsWriter:
    """``foreachBatch`` handler keeping per-word totals in a stored table.

    A batch reads the totals of its words as they were before it, emits each of its
    rows' running totals (a bucketed running sum inside the batch plus the word's
    earlier total) and adds its own totals to the parts that hold its words.  A
    replayed batch reads the same earlier totals, so it changes nothing.
    """

    def __init__(self, store: str, state: str):
        self.store = store
        self.state = state

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("seq", "word", F.col("n").cast("bigint").alias("n")).persist()
        running = aggregates.running_sum_by_key(rows, "word", "seq", "n", "in_batch", order_buckets(spark))
        totals = rows.groupBy("word").agg(F.sum("n").alias("total"))
        table = KeyedTable(spark, self.state, ["word"])
        if batch_id > 0:
            earlier = table.read(table.touched(rows), before=batch_id)
            running = running.join(earlier, "word", "left")
        else:
            running = running.withColumn("total", F.lit(0))
        total = (F.col("in_batch") + F.coalesce("total", F.lit(0))).cast("bigint")
        runner.write_batch_folder(running.select("seq", "word", total.alias("running_total")), batch_id, self.store)
        table.merge(totals, batch_id, add_up(["word"], "total"))
        rows.unpersist()


def running_totals_versioned_stream(stream: DataFrame, store: str, state: str, checkpoint: str) -> None:
    """Emit every arriving tuple's running word total, with the totals in a stored table."""
    runner.run_stream(stream, "append", store, checkpoint,
                      handler=RunningTotalsWriter(store, state))


def word_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-row running totals from the running-total stream over ``word_ticks``."""
    use_utc(spark)
    ticks = stream_table(spark, tables_dir, "word_ticks")
    store, checkpoint = runner.new_run_paths(spark, "running_totals")
    running_totals_versioned_stream(ticks, store, f"{checkpoint}-state", checkpoint)
    return runner.read_store(spark, store).drop("batch")
