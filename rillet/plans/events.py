"""Jobs over JSON event lines ``(recv_seq, received_at, payload)``.

Event-time windows are 5 seconds long with 5 seconds of allowed disorder.
Lateness follows the per-row rule: ``progress`` is the largest event time
among valid rows received earlier, and a row is late when its window ended
at or before ``progress`` minus the delay.  The batch jobs compute that rule
exactly with a distributed running maximum; ``rillet.streaming.events``
runs the same count as a watermarked stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.events import parse_json_events
from rillet.operators import ordered, rates, relational, windows
from rillet.session import order_buckets, use_utc, work_path
from rillet.sources.tables import read_table, stream_table
from rillet.streaming.quarantine import ingest_checked

WINDOW_SECONDS = 5
DELAY_SECONDS = 5


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "json_events")


def parsed_events(raw: DataFrame) -> DataFrame:
    """``raw`` plus ``valid``, ``name``, ``time_ms`` and ``event_time``."""
    return parse_json_events(raw, "payload")


def valid_events(raw: DataFrame) -> DataFrame:
    """``(recv_seq, received_at, name, time_ms, event_time)`` of valid payloads."""
    parsed = parsed_events(raw.select("recv_seq", "received_at", "payload"))
    return relational.keep_where(
        parsed, "valid", ["recv_seq", "received_at", "name", "time_ms", "event_time"]
    )


def json_events_parse(spark: SparkSession, tables_dir: str, rejects_folder: str | None = None) -> DataFrame:
    """Typed ``(recv_seq, name, event_time)``; invalid payloads go to ``rejects_folder``, a new one by default."""
    parsed = parsed_events(_events(spark, tables_dir).select("recv_seq", "payload"))
    parsed.where(~F.col("valid")).select("recv_seq", "payload").write.parquet(
        rejects_folder or work_path(spark, "json_rejects")
    )
    return relational.keep_where(parsed, "valid", ["recv_seq", "name", "event_time"])


VALID_EVENTS_SQL = """
WITH e AS (
  SELECT recv_seq, received_at, payload,
    CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
         THEN json_type(payload, '$.name') END AS nt,
    CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
         THEN json_type(payload, '$.time') END AS tt
  FROM json_events),
v AS (
  SELECT recv_seq, received_at, payload->>'$.name' AS name,
    CASE WHEN tt IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(payload->>'$.time' AS BIGINT)
         WHEN tt = 'DOUBLE' AND TRY_CAST(payload->>'$.time' AS DOUBLE)
                                = floor(TRY_CAST(payload->>'$.time' AS DOUBLE))
           THEN TRY_CAST(TRY_CAST(payload->>'$.time' AS DOUBLE) AS BIGINT)
         WHEN tt = 'VARCHAR' AND regexp_full_match(payload->>'$.time', '[0-9]+')
           THEN TRY_CAST(payload->>'$.time' AS BIGINT)
    END AS ms
  FROM e WHERE nt = 'VARCHAR')
SELECT recv_seq, received_at, name, ms, make_timestamp(ms * 1000)::TIMESTAMPTZ AS event_time
FROM v WHERE ms IS NOT NULL
"""

JSON_PARSE_SQL = f"SELECT recv_seq, name, event_time FROM ({VALID_EVENTS_SQL})"


def lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events with their window, ``progress`` and ``late`` flag."""
    raw = _events(spark, tables_dir)
    cuts = ordered.even_cuts(raw, "recv_seq", order_buckets(spark))
    return windows.mark_late(valid_events(raw), "recv_seq", "event_time",
                             WINDOW_SECONDS, DELAY_SECONDS, cuts=cuts)


def check_arrivals(raw: DataFrame) -> DataFrame:
    """Parsed payloads; invalid ones keep their text."""
    return parsed_events(raw.select("recv_seq", "payload")).select(
        "recv_seq", "name", "event_time",
        F.when(~F.col("valid"), F.col("payload")).alias("payload"),
        F.col("valid").alias("accepted"),
    )


def json_event_window_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Events counted per name and 5-second event-time window, late rows dropped.

    A stream takes in the payloads that are new since the last run with the
    same ``folder`` (a new one by default) and sets invalid ones aside there.
    """
    use_utc(spark)
    events = ingest_checked(
        lambda: stream_table(spark, tables_dir, "json_events"), check_arrivals, folder or work_path(spark, "json_events")
    )
    valid = events.where("outcome = 'accepted'").select("recv_seq", "name", "event_time")
    marked = windows.mark_late(valid, "recv_seq", "event_time", WINDOW_SECONDS, DELAY_SECONDS)
    return marked.where(~F.col("late")).groupBy("name", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cnt")
    )


MARKED_EVENTS_SQL = f"""
WITH v AS ({VALID_EVENTS_SQL}),
m AS (SELECT *, max(event_time) OVER (ORDER BY recv_seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress,
             to_timestamp((epoch_us(event_time) // 5000000) * 5) AS window_start,
             to_timestamp((epoch_us(event_time) // 5000000) * 5 + 5) AS window_end
      FROM v)
SELECT *, coalesce(window_end <= progress - INTERVAL 5 SECOND, false) AS late FROM m
"""

WINDOW_COUNTS_SQL = f"""
SELECT name, window_start, window_end, CAST(count(*) AS BIGINT) AS cnt
FROM ({MARKED_EVENTS_SQL}) WHERE NOT late GROUP BY ALL
"""


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name and window, the late rows and the largest lag behind progress."""
    marked = lateness(spark, tables_dir)
    lag_ms = F.unix_millis("progress") - F.unix_millis("event_time")
    return marked.where(F.col("late")).groupBy("name", "window_start").agg(
        F.count(F.lit(1)).alias("late_cnt"), F.max(lag_ms).alias("max_delay_ms")
    )


LATE_REPORT_SQL = f"""
SELECT name, window_start, CAST(count(*) AS BIGINT) AS late_cnt,
       max(epoch_ms(progress) - epoch_ms(event_time)) AS max_delay_ms
FROM ({MARKED_EVENTS_SQL}) WHERE late GROUP BY ALL
"""

QUANTILE_ACCURACY = 10000


def event_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of receipt delay per name (ms)."""
    ev = valid_events(_events(spark, tables_dir))
    delay = F.unix_millis("received_at") - F.col("time_ms")
    q = F.percentile_approx(delay, [0.5, 0.99], QUANTILE_ACCURACY)
    return ev.groupBy("name").agg(F.count(F.lit(1)).alias("cnt"), q.alias("q")).select(
        "name", "cnt", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p99_ms")
    )


def device_rate_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a device sent far more or far fewer events than in the day before."""
    return rates.unusual_hours(valid_events(_events(spark, tables_dir)), "name", "received_at")


RATE_ALERTS_SQL = f"""
WITH c AS (SELECT name, date_trunc('hour', received_at) AS h, count(*) AS n FROM ({VALID_EVENTS_SQL}) GROUP BY ALL),
g AS (SELECT name, unnest(generate_series(min(h), (SELECT max(h) FROM c), INTERVAL 1 HOUR)) AS h FROM c GROUP BY name),
d AS (SELECT g.name, g.h, coalesce(n, 0)::HUGEINT AS n FROM g LEFT JOIN c ON g.name = c.name AND g.h = c.h),
w AS (SELECT *, sum(n) OVER p AS s, sum(n * n) OVER p AS q, count(*) OVER p AS hours FROM d
      WINDOW p AS (PARTITION BY name ORDER BY h ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT name, h AS hour_start, n::BIGINT AS cnt, s / 24 AS usual
FROM w WHERE hours = 24 AND (24 * n - s) * (24 * n - s) > 9 * (24 * q - s * s)
"""
