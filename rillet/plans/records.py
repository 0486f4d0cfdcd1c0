"""Jobs over the message log ``(topic, partition, offset, timestamp, key, value)``
and its offset ledger ``(id, offset, saved_at)``.

Rows equal in ``(topic, partition, offset)`` are one record delivered more
than once; jobs that count records count each once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.text import utf8_text
from rillet.operators import aggregates, offsets
from rillet.session import use_utc, work_path
from rillet.sources.tables import read_table

KEY = offsets.RECORD_KEY


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "topic_records")


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "offset_ledger")


def records_in_ledger_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct record with the id of the ledger batch covering it, or null."""
    return offsets.covering_batch(_records(spark, tables_dir), _ledger(spark, tables_dir))


LEDGER_RANGES_SQL = """
SELECT id, e.topic AS topic, e.partition AS partition,
       e.fromOffset AS from_offset, e.untilOffset AS until_offset
FROM (SELECT id, unnest(from_json("offset",
  '[{"partition":"INTEGER","topic":"VARCHAR","untilOffset":"BIGINT","fromOffset":"BIGINT"}]')) AS e
  FROM offset_ledger)
"""

COVERING_SQL = f"""
WITH r AS (SELECT DISTINCT topic, partition, "offset" FROM topic_records)
SELECT r.topic, r.partition, r."offset", l.id AS batch_id
FROM r LEFT JOIN ({LEDGER_RANGES_SQL}) l
  ON r.topic = l.topic AND r.partition = l.partition
 AND r."offset" >= l.from_offset AND r."offset" < l.until_offset
"""


def count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rows as delivered, copies included."""
    return _records(spark, tables_dir).agg(F.count(F.lit(1)).alias("cnt"))


COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS cnt FROM topic_records"


def key_cardinality_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: exact distinct records and estimated distinct keys."""
    recs = offsets.distinct_records(_records(spark, tables_dir).select(*KEY, "key"))
    return recs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        aggregates.approx_distinct("key").alias("distinct_keys"),
    )


KEY_CARDINALITY_EXACT_SQL = """
SELECT topic, partition, CAST(count(DISTINCT "offset") AS BIGINT) AS records,
       CAST(count(DISTINCT key) AS BIGINT) AS distinct_keys
FROM topic_records GROUP BY topic, partition
"""


def record_offsets_capture(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Half-open offset range per topic partition of one batch of records.

    The matching ledger row (next id, JSON array of ranges, idle partitions with equal
    bounds) is appended to the files in ``ledger_dir``, a new folder by default.  A
    caller that captures batch after batch passes the same folder each time.
    """
    folder = ledger_dir or work_path(spark, "offset_ledger")
    ledger = _ledger(spark, tables_dir)
    ledger.limit(0).write.mode("append").parquet(folder)  # makes the folder
    ranges = offsets.capture_offsets(_records(spark, tables_dir))
    offsets.ledger_entry(ranges, saved_ledger(ledger, folder)).write.mode("append").parquet(folder)
    return ranges


def saved_ledger(ledger: DataFrame, ledger_dir: str) -> DataFrame:
    """The given ledger rows and those that captures appended to ``ledger_dir``."""
    return ledger.unionByName(ledger.sparkSession.read.schema(ledger.schema).parquet(ledger_dir))


CAPTURE_SQL = """
SELECT topic, partition, min("offset") AS from_offset, max("offset") + 1 AS until_offset
FROM topic_records GROUP BY topic, partition
"""


def ledger_offsets_restore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start offset per topic partition from the newest ledger row listing it."""
    return offsets.restore_offsets(_ledger(spark, tables_dir))


RESTORE_SQL = f"""
SELECT topic, partition, arg_max(until_offset, id) AS start_offset
FROM ({LEDGER_RANGES_SQL}) GROUP BY topic, partition
"""


def decoded(records: DataFrame) -> DataFrame:
    """Records with key and value decoded from UTF-8 (U+FFFD for bad bytes)."""
    return records.select(
        *KEY, "timestamp", utf8_text("key").alias("key"), utf8_text("value").alias("value")
    )


def records_resume_from_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records from each partition's restored start offset on, decoded as text.

    This is the batch form of resuming a subscription; ``rillet.sources.kafka``
    turns the same start offsets into a Kafka stream's ``startingOffsets``.
    """
    starts = offsets.restore_offsets(_ledger(spark, tables_dir))
    return decoded(offsets.records_from_offsets(_records(spark, tables_dir), starts))


def records_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record once, all columns unchanged."""
    return offsets.distinct_records(_records(spark, tables_dir)).select(
        *KEY, "timestamp", "key", "value"
    )


DEDUP_SQL = 'SELECT DISTINCT topic, partition, "offset", timestamp, key, value FROM topic_records'


def records_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records per key (byte-for-byte; null keys form one group)."""
    recs = offsets.distinct_records(_records(spark, tables_dir).select(*KEY, "key"))
    return recs.groupBy("key").agg(F.count(F.lit(1)).alias("cnt"))


PER_KEY_SQL = """
SELECT key, CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT DISTINCT topic, partition, "offset", key FROM topic_records) GROUP BY key
"""


def value_bytes_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total value size in bytes per key, each record counted once (null = 0)."""
    recs = offsets.distinct_records(_records(spark, tables_dir).select(*KEY, "key", "value"))
    return recs.groupBy("key").agg(
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint")).alias("total_bytes")
    )


VALUE_BYTES_SQL = """
SELECT key, CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS total_bytes
FROM (SELECT DISTINCT topic, partition, "offset", key, value FROM topic_records) GROUP BY key
"""

FIRST_RECORDS = 5


def first_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five records by topic, partition and offset, value as text."""
    recs = _records(spark, tables_dir).select(*KEY, "value")
    keys = recs.select(*KEY).distinct().orderBy(*KEY).limit(FIRST_RECORDS)
    first = recs.join(F.broadcast(keys), KEY, "left_semi").dropDuplicates(KEY)
    w = Window.orderBy(*KEY)
    return first.select(
        F.row_number().over(w).cast("int").alias("pos"), *KEY, utf8_text("value").alias("value")
    )


FIRST_RECORDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY topic, partition, "offset") AS INTEGER) AS pos,
       topic, partition, "offset", decode(value) AS value
FROM (SELECT DISTINCT topic, partition, "offset", value FROM topic_records
      ORDER BY topic, partition, "offset" LIMIT 5)
"""


def record_word_counts_with_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of message values from an exactly-once stream that commits
    each batch's counts together with its offset ranges."""
    from rillet.streaming.records import word_counts_with_offsets

    return word_counts_with_offsets(spark, tables_dir)


def message_log_catch_up(spark: SparkSession, tables_dir: str, limit: int = 1_000_000, folder: str | None = None) -> DataFrame:
    """Catch up on the message log in several runs, each from the ledger rows of the last.

    A batch takes a quarter of the longest backlog, but at most ``limit`` offsets of
    each topic partition, so that there are several runs of two batches.
    """
    from rillet.streaming.catch_up import catch_up

    log, ledger = _records(spark, tables_dir), _ledger(spark, tables_dir)
    starts = offsets.restore_offsets(ledger)
    behind = log.join(starts, ["topic", "partition"]).agg(F.max(F.col("offset") + 1 - F.col("start_offset"))).first()[0]
    quarter = max(1, -(-(behind or 0) // 4))
    return catch_up(log, ledger, folder or work_path(spark, "log_catch_up"), min(limit, quarter))


CATCH_UP_SQL = f"""
WITH s AS ({RESTORE_SQL}),
e AS (SELECT topic, partition, max("offset") + 1 AS log_end FROM topic_records GROUP BY ALL),
b AS (SELECT topic, partition, coalesce(start_offset, log_end) AS start_offset, log_end
      FROM s FULL JOIN e USING (topic, partition))
SELECT b.topic, b.partition, start_offset, greatest(start_offset, log_end) AS end_offset,
       count(DISTINCT r."offset") AS records
FROM b LEFT JOIN topic_records r
  ON r.topic = b.topic AND r.partition = b.partition AND r."offset" >= b.start_offset
GROUP BY ALL
"""


def consumer_lag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each saved offset lay behind the end of the log at that moment."""
    return offsets.lag_history(_records(spark, tables_dir), _ledger(spark, tables_dir))


LAG_SQL = f"""
SELECT id, topic, partition, saved_at, until_offset, end_offset, end_offset - until_offset AS lag FROM (
  SELECT l.id, l.topic, l.partition, o.saved_at, l.until_offset,
         (SELECT max(r."offset") + 1 FROM topic_records r
          WHERE r.topic = l.topic AND r.partition = l.partition AND r.timestamp <= o.saved_at) AS end_offset
  FROM ({LEDGER_RANGES_SQL}) l JOIN offset_ledger o USING (id))
"""


def records_latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest value of every key in each topic partition; a null value deletes the key."""
    newest = F.max_by(F.struct("offset", "timestamp", "value"), "offset").alias("r")
    keyed = _records(spark, tables_dir).where("key is not null").groupBy("topic", "partition", "key").agg(newest)
    return keyed.select("topic", "partition", "key", "r.*").where("value is not null")


LATEST_SQL = """
SELECT topic, partition, key, r.o AS "offset", r.t AS timestamp, r.v AS value FROM (
  SELECT topic, partition, key, arg_max({'o': "offset", 't': timestamp, 'v': value}, "offset") AS r
  FROM topic_records WHERE key IS NOT NULL GROUP BY ALL)
WHERE r.v IS NOT NULL
"""
