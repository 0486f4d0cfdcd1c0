"""Running streaming queries into an idempotent store and reading results back.

Every micro-batch is written by ``foreachBatch`` into its own folder
``batch=<id>`` with overwrite, so a batch that Spark replays after a failure
replaces its earlier output instead of adding to it.  Readers take the newest
batch (complete mode) or all rows (append mode).  Progress and state live in the query's checkpoint folder.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import checkpoint_root, shuffle_partitions, work_path


def enable_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store (spills to disk) unless one is already chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(
            key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        )


def tasks_at_once(spark: SparkSession) -> int:
    """About as many tasks as the cluster runs at the same time."""
    return max(8, spark.sparkContext.defaultParallelism)


@contextmanager
def state_per_core(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in about one partition for each core.

    Every micro-batch opens and saves all partitions of the state, however few rows it
    has, so more of them than can run at once only cost time.  A stream that goes on
    from a checkpoint keeps the number it began with.
    """
    key, usual = "spark.sql.shuffle.partitions", shuffle_partitions(spark)
    spark.conf.set(key, str(min(usual, tasks_at_once(spark))))
    try:
        yield
    finally:
        spark.conf.set(key, str(usual))


def write_batch_folder(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch to ``<path>/batch=<id>``, replacing a replayed batch."""
    batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def run_stream(
    stream: DataFrame,
    output_mode: str,
    store: str,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None] | None = None,
    name: str | None = None,
    stateful: bool = False,
) -> None:
    """Run ``stream`` over all data available now and wait for it to finish.

    ``handler(batch_df, batch_id)`` replaces the default batch writer when a
    job needs its own atomic commit.  ``stateful`` streams keep something from one
    micro-batch to the next; their state is split as in ``state_per_core``.
    """
    fn = handler or (lambda df, bid: write_batch_folder(df, bid, store))
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(fn)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    with state_per_core(stream.sparkSession) if stateful else nullcontext():
        query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_with_restarts(start: Callable[[], None], attempts: int = 3, delay_seconds: float = 2.0) -> None:
    """Run a streaming job, restarting it from its checkpoint after a failure.

    At most ``attempts`` restarts, ``delay_seconds`` apart; the checkpoint
    makes each restart resume where the failed run stopped.
    """
    for attempt in range(attempts + 1):
        try:
            start()
            return
        except Exception:
            if attempt == attempts:
                raise
            time.sleep(delay_seconds)


def read_store(spark: SparkSession, store: str, schema=None) -> DataFrame:
    """All rows of all batches, with their ``batch`` number."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(store)


def last_batch(spark: SparkSession, store: str) -> DataFrame:
    """Rows of the newest batch only (the final table in complete mode)."""
    rows = read_store(spark, store)
    newest = rows.agg(F.max("batch")).first()[0]
    return rows.where(F.col("batch") == newest).drop("batch")


def new_run_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh store and checkpoint folder for one run of a job."""
    checkpoint_root(spark)
    base = work_path(spark, name)
    return f"{base}/store", f"{base}/checkpoint"
