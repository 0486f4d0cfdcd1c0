"""Jobs over timed word tuples ``(seq, arrived_at, word, n)``.

Windows use the recorded arrival time, so results do not depend on when
the job runs; a live stream uses the same expressions on its arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import aggregates, relational, windows
from rillet.operators.user_aggregates import FadingSum, aggregate_by_key
from rillet.session import order_buckets, use_utc
from rillet.sources.tables import read_table


def _ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "word_ticks")


def _n64():
    return F.col("n").cast("bigint")


def word_tumbling_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-word sum of ``n`` in 3-second tumbling windows of arrival time."""
    out = windows.tumbling_agg(_ticks(spark, tables_dir), "arrived_at", "3 seconds", ["word"],
                               [F.sum(_n64()).alias("total")])
    return out.select("word", "window_start", "window_end", "total")


def _duck_window(size: int) -> str:
    return (f"to_timestamp((epoch_us(arrived_at) // {size * 1000000}) * {size}) AS window_start, "
            f"to_timestamp((epoch_us(arrived_at) // {size * 1000000}) * {size} + {size}) AS window_end")


TUMBLING_SUMS_SQL = f"""
SELECT word, {_duck_window(3)}, CAST(sum(n) AS BIGINT) AS total FROM word_ticks GROUP BY ALL
"""


def word_sliding_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-word sum of ``n`` over 12-second windows sliding every 6 seconds."""
    out = windows.sliding_agg(_ticks(spark, tables_dir), "arrived_at", "12 seconds", "6 seconds",
                              ["word"], [F.sum(_n64()).alias("total")])
    return out.select("word", "window_start", "window_end", "total")


SLIDING_SUMS_SQL = """
SELECT word, to_timestamp(s) AS window_start, to_timestamp(s + 12) AS window_end,
       CAST(sum(n) AS BIGINT) AS total
FROM (SELECT word, n, (epoch_us(arrived_at) // 6000000) * 6 - k * 6 AS s
      FROM word_ticks, (VALUES (0), (1)) AS t(k))
GROUP BY ALL
"""


def window_all_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One total per 3-second window over all words, labelled with its first word."""
    out = windows.tumbling_agg(
        _ticks(spark, tables_dir), "arrived_at", "3 seconds", [],
        [F.min_by("word", "seq").alias("first_key"), F.sum(_n64()).alias("total")],
    )
    return out.select("window_start", "window_end", "first_key", "total")


WINDOW_ALL_SQL = f"""
SELECT {_duck_window(3)}, arg_min(word, seq) AS first_key, CAST(sum(n) AS BIGINT) AS total
FROM word_ticks GROUP BY ALL
"""

SESSION_GAP_SECONDS = 10


def word_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-word sessions split by more than 10 seconds without arrivals."""
    out = windows.session_agg(
        _ticks(spark, tables_dir), "arrived_at", SESSION_GAP_SECONDS, "word", "cnt", "n", "total"
    )
    return out.select("word", "session_start", "session_end", "cnt", "total")


SESSIONS_SQL = """
WITH g AS (
  SELECT word, seq, arrived_at, n,
    CASE WHEN lag(arrived_at) OVER (PARTITION BY word ORDER BY arrived_at, seq) IS NULL
           OR arrived_at - lag(arrived_at) OVER (PARTITION BY word ORDER BY arrived_at, seq)
              > INTERVAL 10 SECOND THEN 1 ELSE 0 END AS new_s
  FROM word_ticks),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY word ORDER BY arrived_at, seq
                                 ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT word, min(arrived_at) AS session_start, max(arrived_at) + INTERVAL 10 SECOND AS session_end,
       CAST(count(*) AS BIGINT) AS cnt, CAST(sum(n) AS BIGINT) AS total
FROM s GROUP BY word, sid
"""


def word_running_totals_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the running word totals: one row per tuple."""
    ticks = _ticks(spark, tables_dir).select("seq", "word", "n")
    out = aggregates.running_sum_by_key(ticks, "word", "seq", "n", "running_total",
                                        order_buckets(spark))
    return out.select("seq", "word", "running_total")


RUNNING_TOTALS_SQL = """
SELECT seq, word, CAST(sum(n) OVER (PARTITION BY word ORDER BY seq ROWS UNBOUNDED PRECEDING)
                       AS BIGINT) AS running_total
FROM word_ticks
"""

WORD_TOTALS_SQL = "SELECT word, CAST(sum(n) AS BIGINT) AS total FROM word_ticks GROUP BY word"


def word_window_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of ``n`` per word and 3-second window, from a mergeable sum and count."""
    out = windows.tumbling_agg(_ticks(spark, tables_dir), "arrived_at", "3 seconds", ["word"],
                               [(F.sum(_n64()) / F.count(F.lit(1))).alias("avg_n")])
    return out.select("word", "window_start", "window_end", "avg_n")


WINDOW_AVG_SQL = f"""
SELECT word, {_duck_window(3)}, sum(n) / count(*) AS avg_n FROM word_ticks GROUP BY ALL
"""


def word_window_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word and 3-second window: bounds, tuple count and a readable line."""
    out = windows.tumbling_agg(_ticks(spark, tables_dir), "arrived_at", "3 seconds", ["word"],
                               [F.count(F.lit(1)).alias("cnt")])
    line = F.format_string(
        "word %s: window [%s, %s) held %d tuples",
        F.col("word"),
        F.date_format("window_start", "yyyy-MM-dd HH:mm:ss"),
        F.date_format("window_end", "yyyy-MM-dd HH:mm:ss"),
        F.col("cnt"),
    )
    return out.select("word", "window_start", "window_end", "cnt", line.alias("line"))


WINDOW_REPORT_SQL = f"""
SELECT word, window_start, window_end, cnt,
  'word ' || word || ': window [' || strftime(window_start, '%Y-%m-%d %H:%M:%S') || ', '
  || strftime(window_end, '%Y-%m-%d %H:%M:%S') || ') held ' || CAST(cnt AS VARCHAR) || ' tuples'
  AS line
FROM (SELECT word, {_duck_window(3)}, CAST(count(*) AS BIGINT) AS cnt FROM word_ticks GROUP BY ALL)
"""

TOP_WORDS = 10


def top_words_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words with the largest total ``n`` in each arrival hour."""
    ticks = _ticks(spark, tables_dir)
    totals = ticks.groupBy(
        windows.floor_time("arrived_at", 3600).alias("hour_start"), "word"
    ).agg(F.sum(_n64()).alias("total"))
    top = aggregates.top_k_per_group(
        totals, ["hour_start"], [F.col("total").desc(), F.col("word").asc()], TOP_WORDS
    )
    return top.select("hour_start", F.col("rank").cast("int"), "word", "total")


TOP_WORDS_SQL = """
SELECT hour_start, CAST(rank AS INTEGER) AS rank, word, total FROM (
  SELECT hour_start, word, total,
         row_number() OVER (PARTITION BY hour_start ORDER BY total DESC, word) AS rank
  FROM (SELECT to_timestamp((epoch_us(arrived_at) // 3600000000) * 3600) AS hour_start, word,
               CAST(sum(n) AS BIGINT) AS total FROM word_ticks GROUP BY ALL))
WHERE rank <= 10
"""


def distinct_words_approx_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct words per arrival hour, in bounded memory per hour."""
    ticks = _ticks(spark, tables_dir)
    return ticks.groupBy(windows.floor_time("arrived_at", 3600).alias("hour_start")).agg(
        aggregates.approx_distinct("word").alias("distinct_words")
    )


DISTINCT_WORDS_EXACT_SQL = """
SELECT to_timestamp((epoch_us(arrived_at) // 3600000000) * 3600) AS hour_start,
       CAST(count(DISTINCT word) AS BIGINT) AS distinct_words
FROM word_ticks GROUP BY ALL
"""


def ticks_concat_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word and minute, the ``n`` values joined in arrival order."""
    ticks = _ticks(spark, tables_dir)
    return ticks.groupBy("word", windows.floor_time("arrived_at", 60).alias("minute_start")).agg(
        aggregates.ordered_concat("n", "seq").alias("digits")
    )


CONCAT_SQL = """
SELECT word, to_timestamp((epoch_us(arrived_at) // 60000000) * 60) AS minute_start,
       string_agg(CAST(n AS VARCHAR), '' ORDER BY seq) AS digits
FROM word_ticks GROUP BY ALL
"""


def expand_counts_to_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ``(word, n)`` as ``n`` numbered rows; ``n <= 0`` gives none."""
    ticks = _ticks(spark, tables_dir)
    units = F.when(F.col("n") >= 1, F.sequence(F.lit(1), F.col("n"))).otherwise(
        F.array().cast("array<int>")
    )
    return ticks.select("seq", "word", F.explode(units).alias("i"))


EXPAND_SQL = """
SELECT seq, word, CAST(unnest(range(1, n + 1)) AS INTEGER) AS i FROM word_ticks WHERE n >= 1
"""

# The shared word set of the filter job.
SHARED_WORDS = ["ros", "dais", "maix"]


def filter_by_shared_word_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tuples whose word is exactly one of a small shared word set.

    The set is a literal in the plan (shipped with every task), so the
    filter is a hash lookup with no join.
    """
    ticks = _ticks(spark, tables_dir)
    return ticks.where(F.col("word").isin(SHARED_WORDS)).select("seq", "word", "n")


SHARED_WORDS_SQL = """
SELECT seq, word, n FROM word_ticks WHERE word IN ('ros', 'dais', 'maix')
"""


def first_tick(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tuple with the smallest ``seq`` (no row for an empty table)."""
    ticks = _ticks(spark, tables_dir).select("seq", "word", "n")
    return ticks.orderBy("seq").limit(1)


FIRST_TICK_SQL = "SELECT seq, word, n FROM word_ticks ORDER BY seq LIMIT 1"


def word_totals_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the all-time word totals."""
    return _ticks(spark, tables_dir).groupBy("word").agg(F.sum(_n64()).alias("total"))



def total_n_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the tuples elsewhere and report the total of ``n`` and the row
    count from that same pass."""
    from rillet.operators.metrics import write_observed
    from rillet.session import work_path

    ticks = _ticks(spark, tables_dir)
    got = write_observed(
        ticks, work_path(spark, "ticks_copy"),
        [F.sum(_n64()).alias("total_n"), F.count(F.lit(1)).alias("rows")],
    )
    return spark.createDataFrame([(got["total_n"], got["rows"])], "total_n bigint, rows bigint")


TOTAL_N_SQL = "SELECT CAST(sum(n) AS BIGINT) AS total_n, CAST(count(*) AS BIGINT) AS rows FROM word_ticks"


def word_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word totals for every tuple, from the stateful stream."""
    from rillet.streaming.jobs import word_running_totals as stream_job

    return stream_job(spark, tables_dir)


def word_totals_stateful(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time word totals from the stateful stream."""
    from rillet.streaming.jobs import word_totals_stateful as stream_job

    return stream_job(spark, tables_dir)


HALF_LIFE = 24 * 3600 * 1_000_000


def trending_word_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses of each word, an old one counting half as much after every 24 hours."""
    ticks = _ticks(spark, tables_dir).select("word", F.unix_micros("arrived_at").alias("time"), F.col("n").alias("value"))
    scores = aggregate_by_key(ticks, "word", FadingSum(HALF_LIFE))
    now = ticks.agg(F.max("time").alias("now"))  # one row
    faded = F.col("score") * F.pow(F.lit(0.5), (F.col("now") - F.col("time")) / HALF_LIFE)
    return scores.join(F.broadcast(now)).select("word", F.timestamp_micros("time").alias("last_seen"), faded.alias("score"))


TRENDING_SQL = """
SELECT word, max(arrived_at) AS last_seen,
       sum(n * pow(0.5, (epoch_us((SELECT max(arrived_at) FROM word_ticks)) - epoch_us(arrived_at)) / 86400e6)) AS score
FROM word_ticks GROUP BY word
"""
