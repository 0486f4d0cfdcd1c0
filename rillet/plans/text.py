"""Jobs over feed text lines ``(line_id, source, arrived_at, value)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.pairs import WORD_PAIRS, register_word_pairs
from rillet.functions.text import SPLIT_MODES, tokens, upper_full, utf8_text
from rillet.operators import relational, reposts, windows
from rillet.session import use_utc, work_path
from rillet.sources import sinks
from rillet.sources.tables import read_table
from rillet.sources.text import read_lines, read_parted_lines, write_lines


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "text_lines")


def word_counts(lines: DataFrame, mode: str = "space", text_col: str = "value") -> DataFrame:
    """``(word, cnt)`` over all lines, tokens compared as exact strings."""
    words = lines.select(F.explode(tokens(text_col, mode)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive count of single-space tokens in the feeds' text files."""
    folder = work_path(spark, "feed_files")
    write_lines(_lines(spark, tables_dir), folder)
    return word_counts(read_lines(spark, folder))


# DuckDB form of the single-space token rule, shared by several queries.
SPACE_TOKENS_SQL = """
SELECT line_id, arrived_at, value,
  CASE WHEN value <> '' AND regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
       ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS toks
FROM text_lines
"""

WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT unnest(toks) AS word FROM ({SPACE_TOKENS_SQL}))
GROUP BY word
"""

TOKEN_VIEW = "line_word_tokens"


def word_count_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count as SQL over a view of non-word-run tokens, frequency one each."""
    toks = _lines(spark, tables_dir).select(
        F.explode(tokens("value", "nonword")).alias("word"), F.lit(1).alias("frequency")
    )
    toks.createOrReplaceTempView(TOKEN_VIEW)
    return spark.sql(
        f"SELECT word, CAST(SUM(frequency) AS BIGINT) AS frequency FROM {TOKEN_VIEW} GROUP BY word"
    )


WORD_COUNT_NONWORD_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS frequency FROM (
  SELECT unnest(CASE WHEN value <> '' AND regexp_replace(value, '[^A-Za-z0-9_]+$', '') = ''
                     THEN []::VARCHAR[]
                     ELSE regexp_split_to_array(regexp_replace(value, '[^A-Za-z0-9_]+$', ''),
                                                '[^A-Za-z0-9_]+') END) AS word
  FROM text_lines)
GROUP BY word
"""


def tokens_per_interval(lines: DataFrame, seconds: int) -> DataFrame:
    """``(batch_start, word, cnt)`` per epoch-aligned arrival interval."""
    words = lines.select(
        windows.floor_time("arrived_at", seconds).alias("batch_start"),
        F.explode(tokens("value", "space")).alias("word"),
    )
    return words.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_per_batch_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per 3-second arrival batch, run as a stream over the lines."""
    from rillet.streaming.jobs import interval_word_counts_stream

    return interval_word_counts_stream(spark, tables_dir, seconds=3)


WORD_COUNT_INTERVAL_SQL = f"""
SELECT to_timestamp((epoch_us(arrived_at) // 3000000) * 3) AS batch_start, word,
       CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT arrived_at, unnest(toks) AS word FROM ({SPACE_TOKENS_SQL}))
GROUP BY ALL
"""


def word_count_upper_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper-cased token counts per 5-second tumbling window of arrival time."""
    words = _lines(spark, tables_dir).select(
        "arrived_at", F.explode(tokens("value", "space")).alias("word")
    ).select("arrived_at", upper_full("word").alias("word"))
    out = windows.tumbling_agg(words, "arrived_at", "5 seconds", ["word"],
                               [F.count(F.lit(1)).alias("cnt")])
    return out.select("word", "window_start", "window_end", "cnt")


WORD_COUNT_UPPER_SQL = f"""
SELECT upper(replace(word, 'ß', 'SS')) AS word,
       to_timestamp((epoch_us(arrived_at) // 5000000) * 5) AS window_start,
       to_timestamp((epoch_us(arrived_at) // 5000000) * 5 + 5) AS window_end,
       CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT arrived_at, unnest(toks) AS word FROM ({SPACE_TOKENS_SQL}))
GROUP BY ALL
"""


def text_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token rows with 0-based positions under the space, whitespace and
    non-word delimiter rules."""
    lines = _lines(spark, tables_dir).select("line_id", "value")
    per_mode = [
        lines.select("line_id", F.lit(mode).alias("mode"),
                     F.posexplode(tokens("value", mode)).alias("pos", "token"))
        for mode in SPLIT_MODES
    ]
    return relational.union_all(*per_mode).select(
        "line_id", "mode", F.col("pos").cast("int"), "token"
    )


def _duck_split(mode: str, pattern: str) -> str:
    return f"""
SELECT line_id, '{mode}' AS mode, CAST(unnest(range(len(toks))) AS INTEGER) AS pos,
       unnest(toks) AS token
FROM (SELECT line_id,
  CASE WHEN value <> '' AND regexp_replace(value, '({pattern})+$', '') = '' THEN []::VARCHAR[]
       ELSE regexp_split_to_array(regexp_replace(value, '({pattern})+$', ''), '{pattern}') END
  AS toks FROM text_lines)
"""


TEXT_TOKENS_SQL = " UNION ALL ".join(
    [
        _duck_split("space", " "),
        _duck_split("whitespace", "[ \\t\\n\\v\\f\\r]"),
        _duck_split("nonword", "[^A-Za-z0-9_]+"),
    ]
)


def text_upper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line upper-cased by full, locale-independent Unicode rules."""
    return _lines(spark, tables_dir).select("line_id", upper_full("value").alias("upper"))


TEXT_UPPER_SQL = "SELECT line_id, upper(replace(value, 'ß', 'SS')) AS upper FROM text_lines"


def text_and_record_lines_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines and message values as one stream of lines, duplicates kept."""
    text = _lines(spark, tables_dir).select(F.lit("text").alias("origin"), F.col("value").alias("line"))
    recs = read_table(spark, tables_dir, "topic_records").select(
        F.lit("topic").alias("origin"), utf8_text("value").alias("line")
    )
    return relational.union_all(text, recs)


def words_in_both_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct strings that are both tuple words and feed-line tokens."""
    ticks = read_table(spark, tables_dir, "word_ticks").select("word")
    line_words = _lines(spark, tables_dir).select(F.explode(tokens("value", "space")).alias("word"))
    return relational.intersect_distinct(ticks, line_words)


WORDS_IN_BOTH_SQL = f"""
SELECT DISTINCT word FROM word_ticks
INTERSECT
SELECT DISTINCT unnest(toks) AS word FROM ({SPACE_TOKENS_SQL})
"""


def word_counts_to_text_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch word counts written as ``(word,cnt)`` lines to one text file, read back."""
    counts = word_counts(_lines(spark, tables_dir))
    lines = counts.select(
        F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("cnt").cast("string"), F.lit(")"))
        .alias("line")
    )
    path = work_path(spark, "word_counts_text")
    sinks.write_single_text_file(lines, "line", path)
    return sinks.read_text_lines(spark, path).select(F.col("value").alias("line"))


WORD_COUNT_LINES_SQL = f"""
SELECT '(' || word || ',' || CAST(cnt AS VARCHAR) || ')' AS line FROM ({WORD_COUNT_SQL})
"""


LINES_VIEW = "feed_lines"


def word_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each word follows another in a line, by a table function in SQL."""
    register_word_pairs(spark)
    _lines(spark, tables_dir).select("value").createOrReplaceTempView(LINES_VIEW)
    return spark.sql(
        f"SELECT p.word, p.next_word, count(*) AS cnt FROM {LINES_VIEW}, LATERAL {WORD_PAIRS}(value) p GROUP BY p.word, p.next_word"
    )


WORD_PAIRS_SQL = """
SELECT word, next_word, count(*) AS cnt
FROM (SELECT unnest(w[:-2]) AS word, unnest(w[2:]) AS next_word
      FROM (SELECT list_filter(string_split(value, ' '), lambda x: x <> '') AS w FROM text_lines) WHERE len(w) > 1)
GROUP BY ALL
"""


def word_weights(lines: DataFrame) -> DataFrame:
    """Words of ``lines(source, value)`` with their count and how typical they are of the source.

    The weight is the count times the logarithm of all sources to those that have the word.
    """
    words = lines.select("source", F.explode(F.split("value", " ")).alias("word")).where("word <> ''")
    counts = words.groupBy("source", "word").agg(F.count("*").alias("cnt"))
    spread = counts.groupBy("word").agg(F.count("*").alias("sources"))
    total = lines.agg(F.count_distinct("source").alias("total"))  # one row
    weight = F.col("cnt") * F.ln(F.col("total") / F.col("sources"))
    return counts.join(spread, "word").join(F.broadcast(total)).select("source", "word", "cnt", "sources", weight.alias("weight"))


def feed_word_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's own topics, from text files of which every feed has some."""
    folder = work_path(spark, "feed_files")
    write_lines(_lines(spark, tables_dir), folder, "source")
    return word_weights(read_parted_lines(spark, folder, "source"))


WORD_WEIGHTS_SQL = r"""
WITH l AS (SELECT source, unnest(regexp_split_to_array(value, '\r\n|\r|\n')) AS line FROM text_lines),
w AS (SELECT source, word, count(*) AS cnt
      FROM (SELECT source, unnest(string_split(line, ' ')) AS word FROM l) WHERE word <> '' GROUP BY ALL)
SELECT source, word, cnt, count(*) OVER (PARTITION BY word) AS sources,
       cnt * ln((SELECT count(DISTINCT source) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM w
"""


def feed_reposts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which feeds bring lines first and which repeat them later, and how fast."""
    lines = _lines(spark, tables_dir)
    return reposts.repost_report(lines.where(F.col("value").rlike("[^ \\t\\r\\n]")))


REPOSTS_SQL = r"""
WITH l AS (SELECT *, row_number() OVER w AS k, first_value(source) OVER w AS origin, first_value(arrived_at) OVER w AS first_at
           FROM text_lines WHERE regexp_matches(value, '[^ \t\r\n]') WINDOW w AS (PARTITION BY value ORDER BY arrived_at, line_id))
SELECT origin, source, count(*) AS reposts, count(DISTINCT value) AS lines,
       median(epoch_us(arrived_at) - epoch_us(first_at)) / 1000000 AS median_delay_s
FROM l WHERE k > 1 GROUP BY ALL
"""
