"""Connected components of a link table, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.storage import settle


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(id, component_id)`` for every id that occurs in ``links(a, b)``.

    ``component_id`` is the smallest id reachable.  Each round hangs every
    neighbour of a node on the smallest one it sees, first the larger and then
    the smaller neighbours, which keeps the number of links from growing and
    ends after a logarithmic number of rounds.  Minima are combined before the
    shuffle, so a node with very many links is no burden.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, state = settle(links, "links"), None
    while True:
        summary = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == state or summary[0] == 0:
            break
        state = summary
        links = settle(_hang_smaller(_hang_larger(links)), "links")
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(roots)


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()
