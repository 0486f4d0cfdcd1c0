"""Stored tables that micro-batches merge into, rewriting only the parts they touch.

Rows are split by a hash of their key into a fixed number of parts.  A batch reads
the parts that hold its keys, merges its rows into them and writes those parts anew;
all others stay as they are.  A small commit, written last, lists the parts that a
batch wrote.  A batch that is replayed is either committed already, and then changes
nothing, or starts again from the same earlier parts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.streaming.runner import write_batch_folder

Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


def add_up(keys: list[str], value: str) -> Merge:
    """A merge that keeps the sum of ``value`` for each of ``keys``."""

    def merge(stored: DataFrame | None, rows: DataFrame) -> DataFrame:
        every = rows if stored is None else stored.unionByName(rows)
        return every.groupBy(*keys).agg(F.sum(value).alias(value))

    return merge


class KeyedTable:
    """A table at ``path``, split into ``parts`` by the columns ``keys``.

    Earlier versions of a part stay on disk.  They may be removed once no reader
    needs them; the table itself never deletes anything.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], parts: int = 32):
        self.spark, self.path, self.keys, self.parts = spark, path, keys, parts

    def _part(self):
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")

    def last_batch(self) -> int | None:
        return self.spark.read.parquet(f"{self.path}/commits").agg(F.max("batch")).first()[0]

    def touched(self, rows: DataFrame) -> list[int]:
        """The parts that hold the keys of ``rows``."""
        return [r["part"] for r in rows.select(self._part().alias("part")).distinct().collect()]

    def read(self, touched: list[int] | None = None, before: int | None = None) -> DataFrame:
        """The newest version of all parts, or of those in ``touched``, or as it was ``before`` a batch."""
        commits = self.spark.read.parquet(f"{self.path}/commits").where("part is not null")
        if before is not None:
            commits = commits.where(F.col("batch") < before)
        newest = commits.groupBy("part").agg(F.max("batch").alias("batch"), F.max_by("n_rows", "batch").alias("n_rows"))
        paths = [
            f"{self.path}/rows/batch={r['batch']}/part={r['part']}"
            for r in newest.where("n_rows > 0").collect()
            if touched is None or r["part"] in touched
        ]
        schema = self.spark.read.parquet(f"{self.path}/schema").schema
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def merge(self, rows: DataFrame, batch_id: int, merge: Merge) -> None:
        """Merge ``rows`` into the parts that hold their keys.

        ``merge(stored, rows)`` returns the new content of those parts; ``stored`` is
        None for the first batch.  It must treat each key by itself.
        """
        last = self.last_batch() if batch_id > 0 else None
        if last is not None and last >= batch_id:
            return
        touched = self.touched(rows)
        merged = merge(None if last is None else self.read(touched), rows).withColumn("part", self._part())
        if last is None:
            merged.drop("part").limit(0).write.mode("overwrite").parquet(f"{self.path}/schema")
        target = f"{self.path}/rows/batch={batch_id}"
        # Gathers each part into few files; a part with very many rows is split.
        merged.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(target)
        written = self.spark.read.schema(merged.schema).parquet(target).groupBy("part").count().collect()
        filled = {r["part"]: r["count"] for r in written}
        commit = [(part, filled.get(part, 0)) for part in touched] or [(None, 0)]
        write_batch_folder(self.spark.createDataFrame(commit, "part int, n_rows long").coalesce(1), batch_id, f"{self.path}/commits")
