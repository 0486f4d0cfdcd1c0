"""Message-log offsets: capture per batch, the offset ledger, restore and audit.

The ledger stores, per processed batch, a JSON array of half-open ranges
``[fromOffset, untilOffset)`` per topic partition.  Everything here is
set-based: ranges are aggregated, restored with ``max_by`` and matched to
records by an equi-join on offset buckets rather than a range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.ordered import exclusive_running_max

LEDGER_ENTRY_TYPE = (
    "array<struct<partition:int,topic:string,untilOffset:bigint,fromOffset:bigint>>"
)
RECORD_KEY = ["topic", "partition", "offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``; redelivered copies collapse."""
    return records.dropDuplicates(RECORD_KEY)


def capture_offsets(records: DataFrame) -> DataFrame:
    """Half-open range read per topic partition: ``from_offset``, ``until_offset``."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
    )


def gapless_ranges(records: DataFrame) -> DataFrame:
    """Half-open ranges of consecutive offsets; every offset in a range was read.

    ``records`` holds each offset once.  Offsets that arrive later and fill a
    gap are in no earlier range.
    """
    order = Window.partitionBy("topic", "partition").orderBy("offset")
    island = records.select(*RECORD_KEY, (F.col("offset") - F.row_number().over(order)).alias("_island"))
    return island.groupBy("topic", "partition", "_island").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")
    ).drop("_island")


def ledger_ranges(ledger: DataFrame) -> DataFrame:
    """Explode the ledger into ``(id, topic, partition, from_offset, until_offset)``."""
    entries = ledger.select("id", F.explode(F.from_json("offset", LEDGER_ENTRY_TYPE)).alias("e"))
    return entries.select(
        "id",
        F.col("e.topic").alias("topic"),
        F.col("e.partition").alias("partition"),
        F.col("e.fromOffset").alias("from_offset"),
        F.col("e.untilOffset").alias("until_offset"),
    )


def restore_offsets(ledger: DataFrame) -> DataFrame:
    """Start offset per topic partition from the newest ledger row listing it.

    The newest row's ``untilOffset`` wins; a partition that row omits keeps
    the ``untilOffset`` of the newest earlier row that lists it.
    """
    return ledger_ranges(ledger).groupBy("topic", "partition").agg(
        F.max_by("until_offset", "id").alias("start_offset")
    )


def ledger_entry(ranges: DataFrame, ledger: DataFrame) -> DataFrame:
    """The ledger row to append for a batch: next id and a JSON array of ranges.

    Partitions the batch did not read keep their place with equal bounds at
    their restored offset.  The array has one element per topic partition,
    so it is small metadata collected into one row.
    """
    restored = restore_offsets(ledger)
    idle = restored.join(ranges, ["topic", "partition"], "left_anti").select(
        "topic", "partition",
        F.col("start_offset").alias("from_offset"), F.col("start_offset").alias("until_offset"),
    )
    every = ranges.select("topic", "partition", "from_offset", "until_offset").unionByName(idle)
    entry = every.agg(
        F.to_json(
            F.collect_list(
                F.struct(
                    F.col("partition").alias("partition"),
                    F.col("topic").alias("topic"),
                    F.col("until_offset").alias("untilOffset"),
                    F.col("from_offset").alias("fromOffset"),
                )
            )
        ).alias("offset")
    )
    last_id = ledger.agg(F.max("id")).first()[0]
    next_id = 1 if last_id is None else int(last_id) + 1
    return entry.select(
        F.lit(next_id).cast("bigint").alias("id"), "offset", F.current_timestamp().alias("saved_at")
    )


def covering_batch(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """For each distinct record, the ledger batch id whose range covers it, or null."""
    return covering_range(records, ledger_ranges(ledger)).groupBy(*RECORD_KEY).agg(F.max("id").alias("batch_id"))


def covering_range(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add the ``id`` of the range that covers each record, or null.

    ``ranges`` has ``id``, ``topic``, ``partition``, ``from_offset`` and
    ``until_offset``.  A record has a row for each width below, of which at most as
    many as there are ranges around it have an id.  Offsets are cut into buckets whose
    width, a power of 16, suits the length of a range, so each range touches at most 17
    of them however long it is.  A record looks in its bucket of each width that
    occurs: an equi-join on ``(topic, partition, width, bucket)`` plus the range test.
    """
    length = F.col("until_offset") - F.col("from_offset")
    sized = ranges.where(length > 0).withColumn("_bits", 4 * F.floor(F.log2(length) / 4).cast("int"))
    listed = sized.withColumn(
        "_bucket", F.explode(F.expr("sequence(shiftright(from_offset, _bits), shiftright(until_offset - 1, _bits))"))
    )
    widths = [r["_bits"] for r in sized.select("_bits").distinct().collect()] or [0]
    recs = records.withColumn("_bits", F.explode(F.array(*map(F.lit, widths)))).withColumn(
        "_bucket", F.expr("shiftright(offset, _bits)")
    )
    inside = (F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("until_offset"))
    found = recs.join(listed, ["topic", "partition", "_bits", "_bucket"], "left")
    return found.select(*[records[c] for c in records.columns], F.when(inside, F.col("id")).alias("id"))


def records_from_offsets(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Distinct records at or after their partition's start offset.

    Partitions without a start offset contribute nothing (they would start
    at the latest record).  ``starts`` has one row per topic partition.
    """
    later = records.join(
        starts.select("topic", "partition", "start_offset"), ["topic", "partition"], "inner"
    ).where(F.col("offset") >= F.col("start_offset"))
    return distinct_records(later.drop("start_offset"))


def starting_offsets_json(starts: DataFrame, topics: dict[str, int]) -> str:
    """Render start offsets as a Kafka source ``startingOffsets`` option.

    ``topics`` gives the number of partitions of each subscribed topic.  The
    result is ``{"topic": {"partition": offset, ...}, ...}`` and names every
    partition, as the source demands; one without a start offset has -1, the
    latest.  It is built on the driver, one entry per topic partition.
    """
    import json

    out = {topic: {str(p): -1 for p in range(count)} for topic, count in topics.items()}
    for r in starts.where(F.col("topic").isin(list(topics))).collect():
        out[r["topic"]][str(r["partition"])] = int(r["start_offset"])
    return json.dumps(out)


def lag_history(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """For each ledger row and topic partition in it, the end of the log when it was saved.

    The end is one more than the greatest offset among records stamped by then, which
    is a running maximum over time, since records may come out of order.  ``lag`` is
    that end less the saved offset; both are null when there was no record yet.
    """
    place = ["topic", "partition"]
    saved = ledger_ranges(ledger).join(ledger.select("id", "saved_at"), "id").select(
        *place, "id", "saved_at", "until_offset", F.lit(None).cast("long").alias("end"),
        (2 * F.unix_micros("saved_at") + 1).alias("moment"),  # after the records of the same moment
    )
    ends = records.groupBy(*place, "timestamp").agg((F.max("offset") + 1).alias("end"))
    both = saved.unionByName(ends.select(*place, "end", (2 * F.unix_micros("timestamp")).alias("moment")), allowMissingColumns=True)
    known = exclusive_running_max(both, "moment", "end", "end_offset", keys=tuple(place)).where("id is not null")
    return known.select("id", *place, "saved_at", "until_offset", "end_offset", (F.col("end_offset") - F.col("until_offset")).alias("lag"))
