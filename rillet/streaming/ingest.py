"""Incremental, resumable ingestion of immutable files as they arrive.

The file source lists new files each trigger and takes at most
``max_files_per_trigger`` of them, and the file sink writes each batch's
output with a metadata log next to it.  Source progress and sink commits
live in the checkpoint, so a stopped job restarts where it left off: every
file is read once and every batch is committed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rillet.functions.text import is_blank
from rillet.streaming.runner import run_with_restarts


def ingest_files(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    text_col: str = "value",
    restarts: int = 3,
    restart_delay_seconds: float = 2.0,
) -> None:
    """Ingest every Parquet file now in ``source_dir``, dropping blank lines.

    Runs until the files present at start are done; a failure restarts the
    job from its checkpoint up to ``restarts`` times, ``restart_delay_seconds``
    apart.
    """

    def start() -> None:
        stream = (
            spark.readStream.schema(schema)
            .format("parquet")
            .option("maxFilesPerTrigger", str(max_files_per_trigger))
            .load(source_dir)
        )
        kept = stream.where(~is_blank(text_col))
        query = (
            kept.writeStream.format("parquet")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start(out_path)
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    run_with_restarts(start, restarts, restart_delay_seconds)


def read_ingested(spark: SparkSession, out_path: str) -> DataFrame:
    """Rows committed by the file sink (uncommitted files are ignored)."""
    return spark.read.parquet(out_path)
