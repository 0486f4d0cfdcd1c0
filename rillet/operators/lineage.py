"""Rows traced back through changes of their key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.cdc import ROW_KEY
from rillet.operators.ordered import exclusive_running_max, place_by_keys
from rillet.session import checkpoint_root


def key_events(changes: DataFrame, seq_col: str) -> DataFrame:
    """What each change does to single ids: ``(source_table, id, seq, live, moved)``.

    An update to another id ends the old one and makes the new one live, as ``moved``.
    A change that was delivered twice has its events twice.
    """
    old, new = F.col("before.id"), F.col("after.id")
    op = F.col("op")
    moved = F.coalesce((op == "u") & (old != new), F.lit(False))
    ends = moved | ((op == "d") & old.isNotNull()) | ((op == "u") & old.isNotNull() & new.isNull())
    starts = op.isin("c", "u") & new.isNotNull()
    event = F.filter(
        F.array(
            F.when(ends, F.struct(old.alias("id"), F.lit(False).alias("live"), moved.alias("moved"))),
            F.when(starts, F.struct(new.alias("id"), F.lit(True).alias("live"), moved.alias("moved"))),
        ),
        lambda e: e.isNotNull(),
    )
    return changes.select("source_table", F.col(seq_col).alias("seq"), F.inline(event))


def follow_back(moves: DataFrame) -> DataFrame:
    """Resolve ``moves(seq, up, first_id, first_seq, moves)`` to the start of their rows.

    ``up`` is the move before, null where the start is known.  Each pass doubles the
    distance that a row looks back, so a chain of a million moves takes twenty.
    """
    while not moves.where("up is not null").isEmpty():
        ahead = moves.select(
            F.col("seq").alias("up"), F.col("up").alias("_up"), F.col("first_id").alias("_id"),
            F.col("first_seq").alias("_seq"), F.col("moves").alias("_moves"),
        )
        moves = moves.join(ahead, "up", "left").select(
            "seq", F.col("_up").alias("up"), F.coalesce("first_id", "_id").alias("first_id"),
            F.coalesce("first_seq", "_seq").alias("first_seq"),
            (F.col("moves") + F.coalesce("_moves", F.lit(0))).alias("moves"),
        ).checkpoint()
    return moves


def row_origins(changes: DataFrame, seq_col: str = "change_seq") -> DataFrame:
    """``(source_table, id, first_id, first_seq, moves)`` of each row that is live at the end.

    A row starts when an id that isn't live becomes so, and keeps its start when an update
    gives it another id, in place of any row there.  Where the old id wasn't live, the row
    starts at that change under the old id.  ``moves`` counts the changes of id.

    Whether an id is live, and since which change, follows from its own events alone, so
    these are brought together once; only the moves, few as a rule, are then joined with
    each other.
    """
    checkpoint_root(changes.sparkSession)
    keys = tuple(ROW_KEY)
    in_order = Window.partitionBy(*keys, "slice").orderBy(F.col("seq").asc_nulls_last())
    placed = place_by_keys(key_events(changes, seq_col), keys, "seq", "slice")
    events = placed.withColumns({"_last": F.lag("seq").over(in_order), "_state": F.struct("seq", "live")})
    state = exclusive_running_max(events, "seq", "_state", "_was", keys=keys, slice_col="slice")
    once = state.where("_last is null or _last <> seq")
    was_live = F.coalesce(F.col("_was.live"), F.lit(False))
    start = F.when(F.col("live") & (F.col("moved") | ~was_live), F.struct("seq", "moved"))
    marked = once.select(
        *keys, "slice", "seq", "live", "moved", was_live.alias("was_live"), start.alias("start"),
        F.lead("seq").over(in_order).isNull().alias("newest"),
    )
    traced = exclusive_running_max(marked, "seq", "start", "since", keys=keys, slice_col="slice")
    needed = traced.where("newest or moved and not live").checkpoint()

    chained = F.col("was_live") & F.col("since.moved")
    moves = needed.where("moved and not live").select(
        "seq", F.when(chained, F.col("since.seq")).alias("up"), F.when(~chained, F.col("id")).alias("first_id"),
        F.when(~chained, F.when(F.col("was_live"), F.col("since.seq")).otherwise(F.col("seq"))).alias("first_seq"),
        F.lit(1).cast("long").alias("moves"),
    ).checkpoint()

    last = needed.where("newest").groupBy(*keys).agg(
        F.max_by("live", "seq").alias("live"), F.max(F.greatest("since", "start")).alias("start")
    )
    ends = last.where("live").select(*keys, "start.*")
    stayed = ends.where("not moved").select(
        *keys, F.col("id").alias("first_id"), F.col("seq").alias("first_seq"), F.lit(0).cast("long").alias("moves")
    )
    came = ends.where("moved").join(follow_back(moves), "seq").select(*keys, "first_id", "first_seq", "moves")
    return stayed.union(came)
