"""Change data: changelog rows, keyed mirrors and set-based mutations.

Captured changes carry ``change_seq`` (their order), ``op`` (``c``, ``u``,
``d``) and ``before``/``after`` row images.  A change delivered twice has
the same ``change_seq`` and counts once.  Change kinds: 0 insert,
1 update-before, 2 update-after, 3 delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.ordered import exclusive_running_max, place_by_keys

INSERT, UPDATE_BEFORE, UPDATE_AFTER, DELETE = 0, 1, 2, 3


def changelog(changes: DataFrame, seq_col: str = "change_seq") -> DataFrame:
    """Typed changelog rows ``(change_seq, kind, source_table, <image fields>)``.

    ``c`` gives an insert from ``after``; ``u`` gives update-before and
    update-after when the key (``id``) is unchanged (null-safe), otherwise a
    delete of the old key and an insert of the new one; ``d`` gives a delete
    from ``before``.  A needed image that is null gives no row.
    """
    once = changes.dropDuplicates([seq_col])
    same_key = F.col("before.id").eqNullSafe(F.col("after.id"))

    def item(kind: int, image: str):
        return F.struct(F.lit(kind).alias("kind"), F.col(image).alias("image"))

    items = (
        F.when(F.col("op") == "c", F.array(item(INSERT, "after")))
        .when((F.col("op") == "u") & same_key,
              F.array(item(UPDATE_BEFORE, "before"), item(UPDATE_AFTER, "after")))
        .when(F.col("op") == "u", F.array(item(DELETE, "before"), item(INSERT, "after")))
        .when(F.col("op") == "d", F.array(item(DELETE, "before")))
    )
    exploded = once.select(seq_col, "source_table", F.explode(items).alias("c"))
    image_fields = [f.name for f in changes.schema["after"].dataType.fields]
    return exploded.where(F.col("c.image").isNotNull()).select(
        seq_col,
        F.col("c.kind").alias("kind"),
        "source_table",
        *[F.col(f"c.image.{f}").alias(f) for f in image_fields],
    )


def latest_per_key(log: DataFrame, key: str, seq_col: str, values: list[str]) -> DataFrame:
    """Newest change per key among inserts, update-afters and deletes.

    Returns ``(key, seq, kind, values...)``; a delete stays as a tombstone
    so that later merges can still order against it.  The reduction is an
    aggregate, so a hot key is pre-reduced on the map side.
    """
    relevant = log.where((F.col("kind") != UPDATE_BEFORE) & F.col(key).isNotNull())
    newest = F.max_by(F.struct(F.col("kind"), *[F.col(v) for v in values]), F.col(seq_col))
    return relevant.groupBy(key).agg(
        F.max(seq_col).alias(seq_col), newest.alias("_n")
    ).select(key, seq_col, "_n.*")


def mirror(log: DataFrame, key: str, seq_col: str, values: list[str]) -> DataFrame:
    """Replica by primary key: upserts from inserts and updates, deletes remove."""
    newest = latest_per_key(log, key, seq_col, values)
    return newest.where(F.col("kind") != DELETE).select(key, *values)


def merge_newest(target: DataFrame | None, log: DataFrame, key: str, seq_col: str,
                 values: list[str]) -> DataFrame:
    """Merge changelog rows into a stored mirror, which keeps deletes as tombstones.

    ``target`` is an earlier result, or None at first.  The newest change per
    key wins wherever it comes from, so merging the same rows twice or out of
    order gives the same mirror.
    """
    rows = log.select(key, seq_col, "kind", *values)
    return latest_per_key(rows if target is None else target.unionByName(rows), key, seq_col, values)


def apply_mutations(
    target: DataFrame | None,
    log: DataFrame,
    key: str,
    seq_col: str,
    value: str,
) -> DataFrame:
    """Apply changelog rows to an append-only target, set-based.

    In ``seq`` order: an insert appends a row (copies allowed), an
    update-after sets ``value`` on every row of its key, a delete removes
    every row of its key, an update-before is ignored.  Per key, only the
    last delete and the last update matter: rows inserted before that delete
    are gone, and the last update rewrites every surviving row inserted
    before it.  ``target`` rows, if given, carry ``(key, value, seq)`` with
    a ``seq`` below every change in ``log``.  Returns ``(key, value, seq)``.
    """
    inserts = log.where(F.col("kind") == INSERT).select(key, value, seq_col)
    if target is not None:
        inserts = target.select(key, value, seq_col).unionByName(inserts)
    summary = (
        log.where(F.col("kind").isin(UPDATE_AFTER, DELETE))
        .groupBy(key)
        .agg(
            F.max(F.when(F.col("kind") == DELETE, F.col(seq_col))).alias("_del"),
            F.max(F.when(F.col("kind") == UPDATE_AFTER, F.col(seq_col))).alias("_upd"),
            F.max_by(F.col(value), F.when(F.col("kind") == UPDATE_AFTER, F.col(seq_col)))
            .alias("_upd_value"),
        )
    )
    joined = inserts.join(summary, key, "left")
    alive = F.col("_del").isNull() | (F.col(seq_col) > F.col("_del"))
    rewritten = F.when(
        F.col("_upd").isNotNull() & (F.col("_upd") > F.col(seq_col)), F.col("_upd_value")
    ).otherwise(F.col(value))
    return joined.where(alive).select(key, rewritten.alias(value), seq_col)


def merge_mutations(target: DataFrame | None, log: DataFrame, key: str, seq_col: str, value: str) -> DataFrame:
    """Merge changelog rows into a stored append-only target.

    ``target`` is an earlier result, or None at first.  Rows of kind insert are
    the target's rows.  Each key's last update and last delete stay beside them
    as marks, so a change that arrives late or again has the effect it should.
    """
    columns = [key, value, seq_col, "kind"]
    rows = log.select(columns)
    if target is not None:
        rows = target.select(columns).unionByName(rows)
    rows = rows.dropDuplicates([seq_col, "kind"])
    live = apply_mutations(None, rows, key, seq_col, value).withColumn("kind", F.lit(INSERT))
    marks = (
        rows.where(F.col("kind").isin(UPDATE_AFTER, DELETE))
        .groupBy(key, "kind")
        .agg(F.max_by(value, seq_col).alias(value), F.max(seq_col).alias(seq_col))
    )
    return live.select(columns).unionByName(marks.select(columns))


ROW_KEY = ["source_table", "id"]


def merge_versions(history: DataFrame | None, log: DataFrame, seq_col: str, values: list[str]) -> DataFrame:
    """Merge changelog rows into a stored version history.

    ``history`` is an earlier result, or None at first.  Each insert or update-after
    opens a version of its row, which ends at the row's next change of any kind;
    deletes open none and stay as marks of kind delete.  Ends are found anew among all
    changes of the touched rows, so a change that comes late splits or ends the version
    it falls into, and one that comes again changes nothing.
    """
    columns = [*ROW_KEY, "from_seq", "kind", *values]
    rows = log.where((F.col("kind") != UPDATE_BEFORE) & F.col("id").isNotNull()).withColumnRenamed(seq_col, "from_seq").select(columns)
    if history is not None:
        rows = history.select(columns).unionByName(rows)
    once = rows.dropDuplicates([*ROW_KEY, "from_seq"]).withColumn("_back", -F.col("from_seq"))
    ended = exclusive_running_max(once, "_back", "_back", "_next", keys=tuple(ROW_KEY))
    return ended.withColumn("to_seq", -F.col("_next")).drop("_back", "_next")


def contradictions(log: DataFrame, seq_col: str, values: list[str], like: DataFrame | None = None) -> DataFrame:
    """Changelog rows that contradict the change before them, each with its ``problem``.

    The state of a row is its newest earlier insert, update-after or delete.  An insert
    of a live row is ``insert_live``; an update-before or delete of a row that is not
    live is ``absent``; one whose values differ from the live row's is ``stale``.

    ``like`` may be a table that is cheaper to read than ``log`` and has about its rows of
    ``(source_table, id, <seq_col>)``; it only tells which ids have very many changes.
    """
    state = F.when(F.col("kind") != UPDATE_BEFORE, F.struct(seq_col, "kind", *values))
    keys = tuple(ROW_KEY)
    # The state is a copy of other columns, so it is added once the rows are in place.
    placed = place_by_keys(log.where("id is not null"), keys, seq_col, "_slice", like).withColumn("_state", state)
    # A change has at most one row of each kind; its update-before comes first.
    rows = placed.withColumn("_order", 4 * F.col(seq_col) + F.col("kind"))
    seen = exclusive_running_max(rows, "_order", "_state", "_before", keys=keys, slice_col="_slice")
    live = F.coalesce(F.col("_before")["kind"] != DELETE, F.lit(False))
    same = F.lit(True)
    for value in values:
        same = same & F.col(value).eqNullSafe(F.col("_before")[value])
    left = F.col("kind").isin(UPDATE_BEFORE, DELETE)
    problem = (
        F.when((F.col("kind") == INSERT) & live, "insert_live").when(left & ~live, "absent").when(left & ~same, "stale")
    )
    found = seen.withColumn("problem", problem).where("problem is not null")
    return found.select(seq_col, "kind", *ROW_KEY, "problem")
