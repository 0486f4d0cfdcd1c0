"""Message-log subscription that resumes from offsets kept in a ledger.

Spark's Kafka source tracks progress in the query checkpoint and never
commits consumer-group offsets, so the ledger (or the checkpoint) is the
only record of what was read.  ``startingOffsets`` applies only when the
query starts without a checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.functions.text import utf8_text
from rillet.operators.offsets import restore_offsets, starting_offsets_json


def resume_options(ledger: DataFrame, topics: dict[str, int]) -> dict[str, str]:
    """``startingOffsets`` for the Kafka source from the newest ledger entries.

    Partitions the ledger never listed start at the latest offset.
    """
    return {"startingOffsets": starting_offsets_json(restore_offsets(ledger), topics)}


def subscribe(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: dict[str, int],
    ledger: DataFrame | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Stream ``topics`` with key and value decoded as UTF-8 text.

    ``topics`` maps each topic to its number of partitions.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("failOnDataLoss", "true")
    )
    options = resume_options(ledger, topics) if ledger is not None else {"startingOffsets": "latest"}
    for k, v in options.items():
        reader = reader.option(k, v)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    df = reader.load()
    return df.select(
        "topic", "partition", "offset", "timestamp",
        utf8_text("key").alias("key"), utf8_text("value").alias("value"),
    )
