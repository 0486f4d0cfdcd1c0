"""Where repeated texts appeared first, and how fast others repeat them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.aggregates import exact_median
from rillet.session import checkpoint_root


def reposts(lines: DataFrame) -> DataFrame:
    """Rows of ``lines(line_id, source, arrived_at, value)`` that repeat an earlier one.

    The original of a text is its earliest row, of equally early ones that with the
    smallest ``line_id``.  Returns ``(original_id, origin, source, delay_us)``.

    Only originals of repeated texts are kept for the join, as a stored table, so a text
    that very many rows share can be split over tasks.
    """
    checkpoint_root(lines.sparkSession)
    first = F.min(F.struct("arrived_at", "line_id", "source")).alias("_first")
    originals = lines.groupBy("value").agg(first, F.count("*").alias("_n")).where("_n > 1").drop("_n").checkpoint()
    later = lines.join(originals, "value").where(F.col("line_id") != F.col("_first.line_id"))
    return later.select(
        F.col("_first.line_id").alias("original_id"), F.col("_first.source").alias("origin"), "source",
        (F.unix_micros("arrived_at") - F.unix_micros("_first.arrived_at")).alias("delay_us"),
    )


def repost_report(lines: DataFrame) -> DataFrame:
    """``(origin, source, reposts, lines, median_delay_s)`` per pair of sources with reposts."""
    found = reposts(lines).groupBy("original_id", "origin", "source", "delay_us").agg(F.count("*").alias("n")).checkpoint()
    pair = ["origin", "source"]
    per_line = found.groupBy(*pair, "original_id").agg(F.sum("n").alias("n"))
    sizes = per_line.groupBy(*pair).agg(F.sum("n").alias("reposts"), F.count("*").alias("lines"))
    delays = exact_median(found, pair, "delay_us", "n", 60_000_000, "_median")
    return sizes.join(delays, pair).select(*pair, "reposts", "lines", (F.col("_median") / 1_000_000).alias("median_delay_s"))
