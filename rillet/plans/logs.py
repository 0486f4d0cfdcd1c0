"""Jobs over application log lines ``(line_id, file_name, line_no, value)``.

A line is accepted when it is not blank, has 11 comma pieces, starts with
a real calendar time, and carries a JSON object with a string ``level`` in
pieces 7 to 10.  Rejected lines are quarantined with the first failed check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.logs import check_log_lines, first_piece_time, with_level
from rillet.functions.records import comma_pieces
from rillet.functions.text import is_blank
from rillet.operators import cascades, relational, windows
from rillet.session import use_utc, work_path
from rillet.sources.partitioned import replace_rows
from rillet.sources.replay import replay
from rillet.sources.tables import read_table, stream_table
from rillet.streaming import ingest
from rillet.streaming.quarantine import ingest_checked

WINDOW_SECONDS = 5
DELAY_SECONDS = 5


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "log_lines")


def checked_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``reason``, ``event_time``, ``host`` and ``level``."""
    return check_log_lines(lines, "value")


def accepted_lines(lines: DataFrame) -> DataFrame:
    """``(line_id, event_time, host, level)`` of accepted lines."""
    checked = checked_lines(lines.select("line_id", "value")).withColumn(
        "_ok", F.col("reason").isNull()
    )
    return relational.keep_where(checked, "_ok", ["line_id", "event_time", "host", "level"])


def log_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine list: each rejected line with the first check it fails."""
    checked = checked_lines(_logs(spark, tables_dir)).withColumn("_bad", F.col("reason").isNotNull())
    return relational.keep_where(checked, "_bad", ["line_id", "file_name", "line_no", "reason"])


LOG_CHECKS_SQL = r"""
WITH l AS (
  SELECT line_id, file_name, line_no, value,
    CASE WHEN value <> '' AND regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS pc
  FROM log_lines),
t AS (
  SELECT *, regexp_extract(pc[1],
    '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,3})$',
    ['y', 'mo', 'd', 'h', 'mi', 's', 'ms']) AS tp,
    array_to_string(pc[8:11], ',') AS j
  FROM l),
u AS (
  SELECT *,
    CASE WHEN len(pc) = 11 AND tp.y <> ''
          AND TRY_CAST(tp.y || '-' || tp.mo || '-' || tp.d AS DATE) IS NOT NULL
          AND TRY_CAST(tp.h AS INT) < 24 AND TRY_CAST(tp.mi AS INT) < 60 AND TRY_CAST(tp.s AS INT) < 60
      THEN make_timestamp(TRY_CAST(tp.y AS BIGINT), TRY_CAST(tp.mo AS BIGINT), TRY_CAST(tp.d AS BIGINT),
             TRY_CAST(tp.h AS BIGINT), TRY_CAST(tp.mi AS BIGINT),
             TRY_CAST(tp.s AS INT) + TRY_CAST(tp.ms AS INT) / 1000.0)::TIMESTAMPTZ END AS event_time,
    CASE WHEN len(pc) = 11 AND json_valid(j) AND json_type(j) = 'OBJECT'
          AND json_type(j, '$.level') = 'VARCHAR' THEN j->>'$.level' END AS level
  FROM t)
SELECT line_id, file_name, line_no, value, pc, pc[2] AS host, event_time, level,
  CASE WHEN regexp_full_match(value, '[ \t\n\v\f\r]*') THEN 'blank'
       WHEN len(pc) <> 11 THEN 'arity'
       WHEN event_time IS NULL THEN 'time'
       WHEN level IS NULL THEN 'level' END AS reason
FROM u
"""

VALIDATION_SQL = f"""
SELECT line_id, file_name, line_no, reason FROM ({LOG_CHECKS_SQL}) WHERE reason IS NOT NULL
"""


def log_event_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of each non-blank line from its first comma piece, or null."""
    lines = _logs(spark, tables_dir).where(~is_blank("value"))
    return lines.select("line_id", first_piece_time("value").alias("event_time"))


EVENT_TIME_SQL = r"""
WITH t AS (
  SELECT line_id, regexp_extract(split_part(value, ',', 1),
    '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,3})$',
    ['y', 'mo', 'd', 'h', 'mi', 's', 'ms']) AS tp
  FROM log_lines WHERE NOT regexp_full_match(value, '[ \t\n\v\f\r]*'))
SELECT line_id,
  CASE WHEN tp.y <> '' AND TRY_CAST(tp.y || '-' || tp.mo || '-' || tp.d AS DATE) IS NOT NULL
        AND TRY_CAST(tp.h AS INT) < 24 AND TRY_CAST(tp.mi AS INT) < 60 AND TRY_CAST(tp.s AS INT) < 60
    THEN make_timestamp(TRY_CAST(tp.y AS BIGINT), TRY_CAST(tp.mo AS BIGINT), TRY_CAST(tp.d AS BIGINT),
           TRY_CAST(tp.h AS BIGINT), TRY_CAST(tp.mi AS BIGINT),
           TRY_CAST(tp.s AS INT) + TRY_CAST(tp.ms AS INT) / 1000.0)::TIMESTAMPTZ END AS event_time
FROM t
"""


def log_level_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The string ``level`` of every line with exactly 11 comma pieces (else null)."""
    lines = _logs(spark, tables_dir).select("line_id", comma_pieces("value").alias("pc"))
    return with_level(lines.where(F.size("pc") == 11), "pc").select("line_id", "level")


LEVEL_EXTRACT_SQL = f"SELECT line_id, level FROM ({LOG_CHECKS_SQL}) WHERE len(pc) = 11"


def check_arrivals(lines: DataFrame) -> DataFrame:
    """Lines that are not blank, checked; rejected ones keep their text."""
    checked = checked_lines(lines.where(~is_blank("value")))
    return checked.select(
        "line_id", "file_name", "line_no", "event_time", "level", "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        F.col("reason").isNull().alias("accepted"),
    )


def log_level_window_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Accepted lines per level and 5-second event-time window, late lines dropped.

    A stream takes in the log files that are new since the last run with the
    same ``folder`` (a new one by default), restarts after failures and keeps
    malformed lines there, in quarantine.  Whether a line is late follows from
    all lines before it, in whichever micro-batch they came.
    """
    use_utc(spark)
    lines = ingest_checked(
        lambda: stream_table(spark, tables_dir, "log_lines"), check_arrivals, folder or work_path(spark, "log_levels")
    )
    accepted = lines.where("outcome = 'accepted'").select("line_id", "event_time", "level")
    marked = windows.mark_late(accepted, "line_id", "event_time", WINDOW_SECONDS, DELAY_SECONDS)
    return marked.where(~F.col("late")).groupBy("level", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cnt")
    )


MARKED_LINES_SQL = f"""
WITH a AS (SELECT line_id, event_time, level FROM ({LOG_CHECKS_SQL}) WHERE reason IS NULL),
m AS (SELECT *, max(event_time) OVER (ORDER BY line_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress,
             to_timestamp((epoch_us(event_time) // 5000000) * 5) AS window_start,
             to_timestamp((epoch_us(event_time) // 5000000) * 5 + 5) AS window_end
      FROM a)
SELECT *, coalesce(window_end <= progress - INTERVAL 5 SECOND, false) AS late FROM m
"""

LEVEL_WINDOW_COUNTS_SQL = f"""
SELECT level, window_start, window_end, CAST(count(*) AS BIGINT) AS cnt
FROM ({MARKED_LINES_SQL}) WHERE NOT late GROUP BY ALL
"""


def log_levels_per_host_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines per host, level and event-time hour."""
    ok = accepted_lines(_logs(spark, tables_dir))
    return ok.groupBy(
        "host", "level", windows.floor_time("event_time", 3600).alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("cnt"))


HOST_HOUR_SQL = f"""
SELECT host, level, to_timestamp((epoch_us(event_time) // 3600000000) * 3600) AS hour_start,
       CAST(count(*) AS BIGINT) AS cnt
FROM ({LOG_CHECKS_SQL}) WHERE reason IS NULL GROUP BY ALL
"""


def log_ingest_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in log files as they arrive, two at a time, with a stop after each half."""
    table = _logs(spark, tables_dir)
    base = work_path(spark, "log_ingest")
    incoming, out, checkpoint = f"{base}/incoming", f"{base}/out", f"{base}/checkpoint"
    for number in replay(table, "line_id", incoming, least=6):
        if number == 2:
            ingest.ingest_files(spark, incoming, table.schema, out, checkpoint, max_files_per_trigger=2)
    ingest.ingest_files(spark, incoming, table.schema, out, checkpoint, max_files_per_trigger=2)
    return ingest.read_ingested(spark, out).select("line_id", "file_name", "line_no", "value")


LOG_INGEST_SQL = r"""
SELECT line_id, file_name, line_no, value FROM log_lines
WHERE NOT regexp_full_match(value, '[ \t\n\v\f\r]*')
"""


# Pieces 1 to 6 of a log line.
PIECE_NAMES = ("host", "pid", "thread", "module", "class", "method")
LOG_TABLE = (
    "line_id long, log_date date, event_time timestamp, host string, pid string, thread string, "
    "module string, class string, method string, level string"
)


def store_log_days(lines: DataFrame, folder: str) -> None:
    """Add log lines to the typed table ``<folder>/days``, split by UTC day.

    Lines that cannot be typed go to ``<folder>/rejected`` with the reason.  Lines that
    are stored already are replaced, and days without new lines are not touched.
    """
    spark, staged = lines.sparkSession, work_path(lines.sparkSession, "checked_lines")
    pieces = checked_lines(lines.select("line_id", "value")).withColumn("pieces", comma_pieces("value"))
    named = {name: F.get("pieces", F.lit(i)) for i, name in enumerate(PIECE_NAMES, start=1)}
    pieces.withColumns(named | {"log_date": F.to_date("event_time")}).drop("pieces").write.parquet(staged)
    checked = spark.read.parquet(staged)
    typed = checked.where("reason is null").select("line_id", "log_date", "event_time", *PIECE_NAMES, "level")
    replace_rows(typed, f"{folder}/days", "log_date", "line_id")
    replace_rows(checked.where("reason is not null").select("line_id", "value", "reason"), f"{folder}/rejected", "reason", "line_id")


def log_table_by_day(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The typed log table, stored by day and read back."""
    lines, base = _logs(spark, tables_dir), folder or work_path(spark, "log_table")
    store_log_days(lines, base)
    return spark.read.schema(LOG_TABLE).parquet(f"{base}/days").select(
        "line_id", "log_date", "event_time", *PIECE_NAMES, "level"
    )


LOG_TABLE_SQL = f"""
SELECT line_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS log_date, event_time, pc[2] AS host, pc[3] AS pid,
       pc[4] AS thread, pc[5] AS module, pc[6] AS class, pc[7] AS method, level
FROM ({LOG_CHECKS_SQL}) WHERE reason IS NULL
"""


def error_cascades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modules whose errors come before errors of other modules on the same host.

    Errors are accepted lines of level ERROR or FATAL in any letter case.
    """
    lines = checked_lines(_logs(spark, tables_dir).select("line_id", "value"))
    pieces = lines.withColumn("pieces", comma_pieces("value")).withColumns({
        "module": F.get("pieces", F.lit(1 + PIECE_NAMES.index("module"))),
        "failed": F.col("reason").isNull() & F.upper("level").isin("ERROR", "FATAL"),
    })
    errors = relational.keep_where(pieces, "failed", ["host", "module", "event_time"])
    return cascades.followers(errors, "host", "module", "event_time", 600).withColumnRenamed("events", "errors")


ERROR_CASCADES_SQL = f"""
WITH e AS (SELECT row_number() OVER () AS i, event_time AS t, host, pc[5] AS module
           FROM ({LOG_CHECKS_SQL}) WHERE reason IS NULL AND upper(level) IN ('ERROR', 'FATAL')),
f AS (SELECT DISTINCT a.module AS cause, b.module, b.i FROM e a JOIN e b
      ON a.host = b.host AND a.module <> b.module AND a.t < b.t AND a.t >= b.t - INTERVAL 10 MINUTE),
p AS (SELECT cause, module, count(*) AS followed, sum(count(*)) OVER (PARTITION BY cause) AS f FROM f GROUP BY cause, module),
m AS (SELECT module, count(*) AS errors, sum(count(*)) OVER () AS n FROM e GROUP BY module)
SELECT cause, p.module, m.errors, followed, (followed / m.errors) / (f / (c.n - c.errors)) AS lift
FROM p JOIN m ON p.module = m.module JOIN m c ON p.cause = c.module
"""
