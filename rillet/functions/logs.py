"""Application log lines: validation, event time and level extraction.

A well-formed line has 11 comma pieces (trailing empty pieces dropped):
0 the event time ``year-month-day hour:minute:second.millis``, 1 the host,
2 to 6 process details, and 7 to 10 one JSON object split at its commas that
carries a ``level``.  Checks run in a fixed order and the first failure names
the reason a line is quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.events import with_json_value
from rillet.functions.records import comma_pieces
from rillet.functions.text import is_blank

LOG_PIECES = 11

# year-month-day hour:minute:second.millis with a four-digit year, one- or
# two-digit month, day, hour, minute and second, and one to three digits
# counting milliseconds.
LOG_TIME_PATTERN = (
    "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) "
    "([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\\.([0-9]{1,3})\\z"
)

# Names of the checks, in the order they are applied.
CHECKS = ("blank", "arity", "time", "level")


def log_time(text: Column) -> Column:
    """UTC timestamp of a log time text, null unless it is a real calendar time.

    One pattern test validates the layout; one split at ``-``, ``:``, space
    and ``.`` then yields the seven numbers.
    """
    parts = F.split(text, "[-: .]", -1)

    def part(i: int) -> Column:
        return F.get(parts, i).cast("int")

    hour, minute, second = part(3), part(4), part(5)
    seconds = ((second * 1000 + part(6)) / F.lit(1000)).cast("decimal(8,3)")
    in_range = (hour < 24) & (minute < 60) & (second < 60)
    return F.when(
        text.rlike(LOG_TIME_PATTERN) & in_range,
        F.try_make_timestamp(part(0), part(1), part(2), hour, minute, seconds, F.lit("UTC")),
    )


def first_piece_time(value: Column | str) -> Column:
    """Event time from the text before the first comma (the whole value if none)."""
    v = F.col(value) if isinstance(value, str) else value
    return log_time(F.substring_index(v, ",", 1))


def with_level(df: DataFrame, pieces_col: str) -> DataFrame:
    """Add the string ``level`` of the JSON object in pieces 7 to 10 of 11, else null."""
    joined = F.when(F.size(pieces_col) == LOG_PIECES, F.concat_ws(",", F.slice(pieces_col, 8, 4)))
    parsed = with_json_value(df, joined, "_json")
    is_object = F.schema_of_variant("_json").startswith("OBJECT")
    kind = F.schema_of_variant(F.try_variant_get("_json", "$.level", "variant"))
    level = F.when(is_object & (kind == "STRING"), F.try_variant_get("_json", "$.level", "string"))
    return parsed.withColumn("level", level).drop("_json")


def check_log_lines(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``reason``, ``event_time``, ``host`` and ``level`` to log lines.

    ``reason`` is null for an accepted line, else the first failed check of
    ``CHECKS``; the other fields are filled as far as the checks got.  The
    work is staged in separate projections (pieces, then time and level,
    then the reason), so the comma split, the time parse and the JSON parse
    each run once per row instead of once per use inside conditions.
    """
    staged = df.withColumn("_pieces", comma_pieces(value_col)).withColumn(
        "_arity_ok", F.size("_pieces") == LOG_PIECES
    )
    parsed = (
        with_level(staged, "_pieces")
        .withColumn("event_time", F.when(F.col("_arity_ok"), log_time(F.get(F.col("_pieces"), 0))))
        .withColumn("host", F.when(F.col("_arity_ok"), F.get(F.col("_pieces"), 1)))
    )
    reason = (
        F.when(is_blank(value_col), F.lit("blank"))
        .when(~F.col("_arity_ok"), F.lit("arity"))
        .when(F.col("event_time").isNull(), F.lit("time"))
        .when(F.col("level").isNull(), F.lit("level"))
    )
    return parsed.withColumn("reason", reason).drop("_pieces", "_arity_ok")
