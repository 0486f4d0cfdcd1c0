"""Jobs over captured row changes ``(change_seq, source_table, op, before, after, captured_at)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import cdc, lineage
from rillet.session import use_utc
from rillet.sources.tables import read_table
from rillet.streaming import changes as change_streams


def changelog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed changelog rows with kinds insert, update-before, update-after, delete."""
    use_utc(spark)
    return cdc.changelog(read_table(spark, tables_dir, "row_changes"))


CHANGELOG_SQL = """
WITH c AS (SELECT DISTINCT ON (change_seq) * FROM row_changes ORDER BY change_seq),
x AS (
  SELECT change_seq, source_table, 0 AS kind, after AS img FROM c WHERE op = 'c'
  UNION ALL SELECT change_seq, source_table, 1, before FROM c
    WHERE op = 'u' AND before.id IS NOT DISTINCT FROM after.id
  UNION ALL SELECT change_seq, source_table, 2, after FROM c
    WHERE op = 'u' AND before.id IS NOT DISTINCT FROM after.id
  UNION ALL SELECT change_seq, source_table, 3, before FROM c
    WHERE op = 'u' AND before.id IS DISTINCT FROM after.id
  UNION ALL SELECT change_seq, source_table, 0, after FROM c
    WHERE op = 'u' AND before.id IS DISTINCT FROM after.id
  UNION ALL SELECT change_seq, source_table, 3, before FROM c WHERE op = 'd')
SELECT change_seq, CAST(kind AS INTEGER) AS kind, source_table,
       img.id AS id, img.name AS name, img.created_at AS created_at
FROM x WHERE img IS NOT NULL
"""


def person_mirror_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replica of the person table by id, kept from the change stream."""
    return change_streams.person_mirror_upsert(spark, tables_dir)


MIRROR_SQL = f"""
SELECT id, r.name AS name FROM (
  SELECT id, arg_max({{'kind': kind, 'name': name}}, change_seq) AS r
  FROM ({CHANGELOG_SQL}) WHERE source_table = 'person' AND kind <> 1 AND id IS NOT NULL
  GROUP BY id)
WHERE r.kind <> 3
"""


def user_mutations_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append-only user target after the change stream's inserts, updates, deletes."""
    return change_streams.user_mutations_apply(spark, tables_dir)


MUTATIONS_SQL = f"""
WITH l AS (SELECT * FROM ({CHANGELOG_SQL}) WHERE source_table = 'user'),
s AS (SELECT id,
        max(CASE WHEN kind = 3 THEN change_seq END) AS del,
        max(CASE WHEN kind = 2 THEN change_seq END) AS upd
      FROM l GROUP BY id),
u AS (SELECT l.id, l.created_at AS upd_value FROM l JOIN s ON l.id = s.id AND l.change_seq = s.upd
      WHERE l.kind = 2)
SELECT i.id, CASE WHEN s.upd > i.change_seq THEN u.upd_value ELSE i.created_at END AS created_at
FROM l i LEFT JOIN s ON i.id = s.id LEFT JOIN u ON i.id = u.id
WHERE i.kind = 0 AND (s.del IS NULL OR i.change_seq > s.del)
"""


def row_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of both replicated tables' rows, merged from the change stream."""
    return change_streams.row_version_history(spark, tables_dir)


VERSIONS_SQL = f"""
SELECT source_table, id, change_seq AS from_seq, to_seq, name, created_at
FROM (SELECT *, lead(change_seq) OVER (PARTITION BY source_table, id ORDER BY change_seq) AS to_seq
      FROM ({CHANGELOG_SQL}) WHERE kind <> 1 AND id IS NOT NULL)
WHERE kind <> 3
"""


def change_feed_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes that contradict the ones before them, a sign of lost or repeated events."""
    log = changelog_rows(spark, tables_dir)
    ids = read_table(spark, tables_dir, "row_changes").select("source_table", F.coalesce("after.id", "before.id").alias("id"), "change_seq")
    return cdc.contradictions(log, "change_seq", ["name", "created_at"], like=ids.where("id is not null"))


AUDIT_SQL = f"""
WITH l AS (SELECT * FROM ({CHANGELOG_SQL}) WHERE id IS NOT NULL),
p AS (SELECT l.*, s.kind AS was, s.name AS old_name, s.created_at AS old_created_at
      FROM l ASOF LEFT JOIN (SELECT * FROM l WHERE kind <> 1) s
        ON l.source_table = s.source_table AND l.id = s.id AND l.change_seq > s.change_seq)
SELECT change_seq, kind, source_table, id, problem FROM (
  SELECT *, CASE
    WHEN kind = 0 AND was IN (0, 2) THEN 'insert_live'
    WHEN kind IN (1, 3) AND coalesce(was, 3) = 3 THEN 'absent'
    WHEN kind IN (1, 3) AND (name IS DISTINCT FROM old_name OR created_at IS DISTINCT FROM old_created_at) THEN 'stale'
  END AS problem FROM p)
WHERE problem IS NOT NULL
"""


def row_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first id of every live row of the replicated tables, and the change it came with."""
    use_utc(spark)
    return lineage.row_origins(read_table(spark, tables_dir, "row_changes"))


ORIGINS_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT ON (change_seq) * FROM row_changes ORDER BY change_seq),
e AS (
  SELECT source_table, change_seq AS seq, before.id AS id, false AS live, coalesce(op = 'u' AND before.id <> after.id, false) AS moved
  FROM c WHERE before.id IS NOT NULL AND (op = 'd' OR op = 'u' AND before.id IS DISTINCT FROM after.id)
  UNION ALL SELECT source_table, change_seq, after.id, true, coalesce(op = 'u' AND before.id <> after.id, false)
  FROM c WHERE after.id IS NOT NULL AND op IN ('c', 'u')),
s AS (SELECT *, coalesce(lag(live) OVER w, false) AS was_live, lead(seq) OVER w IS NULL AS newest
      FROM e WINDOW w AS (PARTITION BY source_table, id ORDER BY seq)),
t AS (SELECT *, max(CASE WHEN live AND (moved OR NOT was_live) THEN seq END)
                  OVER (PARTITION BY source_table, id ORDER BY seq) AS since FROM s),
r AS (
  SELECT source_table, id, id AS first_id, since AS first_seq, 0 AS moves, false AS done FROM t WHERE live AND newest
  UNION ALL
  SELECT r.source_table, r.id, b.id, CASE WHEN b.was_live THEN b.since ELSE b.seq END, moves + 1, NOT b.was_live
  FROM r JOIN t b ON b.seq = r.first_seq AND b.moved AND NOT b.live WHERE NOT done)
SELECT source_table, id, arg_max(first_id, moves) AS first_id, arg_max(first_seq, moves) AS first_seq, max(moves)::BIGINT AS moves
FROM r GROUP BY ALL
"""
