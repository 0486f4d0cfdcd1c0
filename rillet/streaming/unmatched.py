"""Rows of one live stream that no row of another follows in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import use_utc, work_path
from rillet.sources.replay import replay, stream_files
from rillet.sources.tables import read_table
from rillet.streaming import runner


class UnmatchedWriter:
    """``foreachBatch`` handler that reports rows which no follower came after in time.

    The batch holds the rows of both streams; ``_follows`` tells them apart.  A follower
    covers the rows with its key from ``within_seconds`` before it until its own time.
    Followers are kept as their first and last time per key and slot of that length:
    a row is covered if the last one in its slot does not come before it, or the first
    one in the next slot is near enough.  So each row meets one record, however many
    followers its key has.

    Both streams have passed a time when each has been ``delay_seconds`` beyond it.
    Rows that are still undecided and followers that may still cover a row are handed
    on to the next batch; a replayed batch starts from the same ones.
    """

    def __init__(self, folder: str, unique: list[str], key: str, within_seconds: int, delay_seconds: int):
        self.folder, self.unique, self.key = folder, unique, key
        self.within, self.delay = within_seconds * 1_000_000, delay_seconds * 1_000_000

    def _with_earlier(self, new: DataFrame, name: str, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return new
        path = f"{self.folder}/{name}/batch={batch_id - 1}"
        return new.unionByName(new.sparkSession.read.schema(new.schema).parquet(path))

    def _slot(self, time: str):
        return F.col(time) - F.pmod(F.col(time), F.lit(self.within))

    def _passed(self, seen: DataFrame) -> int:
        """The time that both streams have passed, in microseconds; the least number if one is empty."""
        latest = [r["latest"] for r in seen.groupBy("_follows").agg(F.max("latest").alias("latest")).collect()]
        return min(latest) - self.delay if len(latest) == 2 else -(2**63)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("_at", F.unix_micros("timestamp")).persist()
        seen = self._with_earlier(rows.groupBy("_follows").agg(F.max("_at").alias("latest")), "seen", batch_id)
        runner.write_batch_folder(seen.coalesce(1), batch_id, f"{self.folder}/seen")
        passed = self._passed(spark.read.schema(seen.schema).parquet(f"{self.folder}/seen/batch={batch_id}"))
        before = -(2**63)
        if batch_id > 0:
            before = self._passed(spark.read.schema(seen.schema).parquet(f"{self.folder}/seen/batch={batch_id - 1}"))

        in_time = rows.where(F.col("_at") > before)
        followers = in_time.where(F.col("_follows") & F.col(self.key).isNotNull()).select(
            self.key, self._slot("_at").alias("_slot"), F.col("_at").alias("first"), F.col("_at").alias("last")
        )
        spans = self._with_earlier(followers, "followers", batch_id).groupBy(self.key, "_slot").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        ).persist()
        runner.write_batch_folder(spans.where(F.col("last") > passed), batch_id, f"{self.folder}/followers")
        here = spans.select(self.key, "_slot", "last", F.lit(None).cast("long").alias("next"))
        ahead = spans.select(self.key, F.col("_slot") - self.within, F.lit(None).cast("long"), "first")
        covers = here.union(ahead).groupBy(self.key, "_slot").agg(F.max("last").alias("last"), F.min("next").alias("next"))

        arrived = in_time.where(~F.col("_follows")).drop("_follows").withColumn("decided", F.lit(False))
        waiting = self._with_earlier(arrived, "rows", batch_id).where(~F.col("decided"))
        once = waiting.dropDuplicates([*self.unique, "_at"]).withColumn("_slot", self._slot("_at"))
        covered = (F.col("last") >= F.col("_at")) | (F.col("next") <= F.col("_at") + self.within)
        alone = once.join(covers, [self.key, "_slot"], "left").where(~F.coalesce(covered, F.lit(False)))
        decided = alone.withColumn("decided", F.col("_at") + self.within < passed).select(arrived.columns)
        runner.write_batch_folder(decided, batch_id, f"{self.folder}/rows")
        spans.unpersist()
        rows.unpersist()


def unmatched_within(
    left: DataFrame, right: DataFrame, unique: list[str], key: str, within_seconds: int, delay_seconds: int, folder: str
) -> DataFrame:
    """Rows of ``left`` without a row of ``right`` with the same key from their ``timestamp`` until ``within_seconds`` later.

    Both are streams.  Rows of ``left`` that are equal in ``unique`` and in time are
    copies and count once.  A row is reported once, when both streams have passed the end of
    its time by ``delay_seconds``; until then it waits in ``folder``, where a later call
    goes on.  Null keys match nothing.
    """
    followers = right.select(key, "timestamp", F.lit(True).alias("_follows"))
    both = left.withColumn("_follows", F.lit(False)).unionByName(followers, allowMissingColumns=True)
    writer = UnmatchedWriter(folder, unique, key, within_seconds, delay_seconds)
    runner.run_stream(both, "append", f"{folder}/rows", f"{folder}/checkpoint", handler=writer, stateful=True)
    return runner.read_store(left.sparkSession, f"{folder}/rows").where("decided").select(left.columns)


def unaudited_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose account has no audit record within the hour that follows.

    Messages and audit records come as two streams in the order of time.
    """
    use_utc(spark)
    log = read_table(spark, tables_dir, "topic_records").select("topic", "partition", "offset", "timestamp", "key")
    log = log.withColumn("moment", F.unix_micros("timestamp"))
    base = work_path(spark, "unaudited")
    for _ in replay(log, "moment", f"{base}/incoming"):
        pass
    messages, audits = (stream_files(spark, f"{base}/incoming", log).where(F.col("topic") == t) for t in ("msg.main", "msg.audit"))
    messages = messages.select("partition", "offset", "timestamp", "key")
    return unmatched_within(messages, audits, ["partition", "offset"], "key", 3600, 5, f"{base}/unmatched")


UNAUDITED_SQL = """
WITH m AS (SELECT DISTINCT partition, "offset", timestamp, key FROM topic_records WHERE topic = 'msg.main'),
a AS (SELECT key, timestamp FROM topic_records WHERE topic = 'msg.audit'),
e AS (SELECT least((SELECT max(timestamp) FROM m), (SELECT max(timestamp) FROM a)) - INTERVAL 5 SECOND AS until
      WHERE EXISTS (FROM m) AND EXISTS (FROM a))
SELECT partition, "offset", timestamp, key FROM m, e
WHERE timestamp + INTERVAL 1 HOUR < until
  AND NOT EXISTS (FROM a WHERE a.key = m.key AND a.timestamp BETWEEN m.timestamp AND m.timestamp + INTERVAL 1 HOUR)
"""
