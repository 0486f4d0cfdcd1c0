"""Repair of damaged conversations at the least cost, by a parallel Viterbi search.

A conversation in order is an optional system turn and then user and assistant
turns in pairs.  Turns may be kept, given another role, deleted or inserted.  The
cost of finishing from each place in that pattern is computed backwards from the
last turn.  Long conversations are cut into chunks that run at once: all but the
last start from a guessed cost vector.  A chunk runs again from the vector that the
one after it found, until old and new vectors differ only by a constant; from there
on both runs choose alike.  Mostly that is after a few turns, so few passes are
needed.  At last the edits are traced forwards along the stitched costs.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from rillet.llm.storage import settle

# Places in the pattern: before any turn, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The turn that may follow each place, if it is not a kept system turn.
FOLLOWS = (USER, USER, ASSISTANT, USER)
# Costs of ending at each place: what is missing is inserted.
END = (0, 4, 2, 0)
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
# A turn's code is 3 * role + fault.
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
SOUND, TRUNCATED, UNUSABLE = range(3)
SPACE = " \t\n\x0b\f\r"

Costs = tuple[int, int, int, int]
PLACES = ArrayType(IntegerType())
EDITS = StructType().add("edits", ArrayType(StringType())).add("audit", StringType()).add("cost", LongType())


def _kept(place: int, role: int) -> bool:
    return role == FOLLOWS[place] or (place == START and role == SYSTEM)


@lru_cache(maxsize=None)
def _costs(code: int, after: Costs) -> Costs:
    """Costs of finishing from each place before a turn, given those after it."""
    role, fault = divmod(code, 3)
    direct = []
    for place, follows in enumerate(FOLLOWS):
        best = DELETE + after[place]
        if fault != UNUSABLE:
            best = min(best, REROLE + after[follows] + CUT_OFF * fault)
            if _kept(place, role):
                best = min(best, after[role] + CUT_OFF * fault)
        direct.append(best)
    once = [min(direct[p], INSERT + direct[FOLLOWS[p]]) for p in range(4)]
    return tuple(min(direct[p], INSERT + once[FOLLOWS[p]]) for p in range(4))


@lru_cache(maxsize=None)
def _step(code: int, after: Costs) -> tuple[Costs, int]:
    """The costs before a turn less their minimum, and that minimum."""
    costs = _costs(code, after)
    low = min(costs)
    return tuple(c - low for c in costs), low


@lru_cache(maxsize=None)
def _choose(code: int, after: Costs, place: int) -> tuple[str, int]:
    """The cheapest edits at a turn with the least letters, and the place they lead to.

    D deletes and K keeps the turn, u and a rerole it; U and A insert a turn before it.
    """
    role, fault = divmod(code, 3)
    costs, edits = _costs(code, after), ""
    while True:
        follows = FOLLOWS[place]
        if costs[place] == DELETE + after[place]:
            return edits + "D", place
        if costs[place] == INSERT + costs[follows]:
            edits, place = edits + "  UA"[follows], follows
        elif _kept(place, role) and costs[place] == after[role] + CUT_OFF * fault:
            return edits + "K", role
        else:
            return edits + "  ua"[follows], follows


def _before(codes: bytes, after: Costs) -> Costs:
    for code in reversed(codes):
        after = _step(code, after)[0]
    return after


def _fixed(codes: bytes, old: Costs, new: Costs, before: Costs) -> Costs:
    """What ``before`` becomes when the costs after the chunk are ``new`` instead of ``old``."""
    for code in reversed(codes):
        if old == new:
            return before
        old, new = _step(code, old)[0], _step(code, new)[0]
    return new


def _trace(codes: bytes, after: Costs, place: int) -> tuple[list[str], int, int]:
    """Edits at each turn of a chunk, the place they lead to, and their cost."""
    ahead, vectors, cost = after, [], 0
    for code in reversed(codes):
        vectors.append(ahead)
        ahead, low = _step(code, ahead)
        cost += low
    cost += ahead[place]
    edits = []
    for code, vector in zip(codes, reversed(vectors)):
        letters, place = _choose(code, vector, place)
        edits.append(letters)
    return edits, place, cost - after[place]


@F.pandas_udf(PLACES)
def _first_pass(codes: pd.Series) -> pd.Series:
    return codes.map(lambda c: list(_before(c, END)))


@F.pandas_udf(PLACES)
def _fix_up(codes: pd.Series, old: pd.Series, new: pd.Series, before: pd.Series) -> pd.Series:
    return pd.Series([list(_fixed(c, tuple(o), tuple(n), tuple(b))) for c, o, n, b in zip(codes, old, new, before)], dtype=object)


@F.pandas_udf(PLACES)
def _exits(codes: pd.Series, after: pd.Series) -> pd.Series:
    return pd.Series([[_trace(c, tuple(v), place)[1] for place in range(4)] for c, v in zip(codes, after)], dtype=object)


@F.pandas_udf(EDITS)
def _edits(codes: pd.Series, copies: pd.Series, after: pd.Series, place: pd.Series, last: pd.Series) -> pd.DataFrame:
    rows = []
    for code, more, vector, start, ends in zip(codes, copies, after, place, last):
        edits, stop, cost = _trace(code, tuple(vector), start)
        missing = {SYSTEM: "UA", USER: "A"}.get(stop, "") if ends else ""
        audit = "".join(e + "D" * int(n) for e, n in zip(edits, more)) + missing
        edits[-1] += missing
        cost += DELETE * int(sum(more)) + INSERT * len(missing)
        rows.append((edits, audit.translate(str.maketrans("UAua", "IIRR")), cost))
    return pd.DataFrame(rows, columns=["edits", "audit", "cost"])


def _stitch(chunks: pd.DataFrame) -> pd.DataFrame:
    """The place at which each chunk of one conversation starts."""
    chunks, places = chunks.sort_values("chunk"), [START]
    for exits in chunks["exits"]:
        places.append(int(exits[places[-1]]))
    return chunks[["conv_id", "chunk"]].assign(place=places[:-1])


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns with their number of ``copies``, numbered in order by ``row``.

    Order: conversation, turn (null first), role, text.  Null roles and texts count as
    one space.  Equal rows are counted before they are shuffled.
    """
    same = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    ).groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    return settle(same.orderBy(*order).select("*", F.monotonically_increasing_id().alias("row")), "ordered-turns")


def with_faults(rows: DataFrame) -> DataFrame:
    """Rows without their texts, with ``role_code`` and the first fault of each.

    A turn is blank, or a duplicate of an earlier one of the conversation with the same
    role and text, or truncated when it ends without ``.``, ``!`` or ``?``.
    """
    end = F.right(F.rtrim(F.col("text"), F.lit(SPACE)), F.lit(1))
    mark = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    role = F.coalesce(*[F.when(F.col("role").startswith(k), v) for k, v in ROLES.items()], F.lit(START))
    marked = rows.select("conv_id", "row", "turn", "copies", role.alias("role_code"), end.alias("end"), F.unhex(mark).alias("mark"))
    firsts = marked.groupBy("conv_id", "mark").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("first"))
    fault = (
        F.when(F.col("end") == "", "blank")
        .when(F.col("first").isNull(), "duplicate")
        .when(~F.col("end").isin(".", "!", "?"), "truncated")
    )
    return marked.join(firsts, "row", "left").withColumn("fault", fault).drop("end", "mark", "first")


def _chunks(rows: DataFrame, bits: int) -> DataFrame:
    """Turns as byte strings, at most ``2 ** bits`` in each, with counts for the summary."""
    fault = F.when(F.col("fault").isNull(), SOUND).when(F.col("fault") == "truncated", TRUNCATED).otherwise(UNUSABLE)
    item = F.struct("row", (3 * F.col("role_code") + fault).alias("code"), (F.col("copies") - 1).alias("more"))
    more = F.col("copies") - 1
    blank, duplicate = F.col("fault") == "blank", F.col("fault") == "duplicate"
    grouped = rows.groupBy("conv_id", F.shiftright("row", bits).alias("chunk")).agg(
        F.sort_array(F.collect_list(item)).alias("items"),
        F.sum(F.when(blank, F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(duplicate, F.col("copies")).when(F.coalesce(blank, F.lit(False)), 0).otherwise(more)).alias("duplicate"),
        F.count_if(F.col("fault") == "truncated").alias("truncated"),
    )
    hexes = F.transform("items", lambda i: F.lpad(F.hex(i["code"]), 2, "0"))
    return grouped.withColumn("codes", F.unhex(F.array_join(hexes, "")))


def _out_of_turn(codes: Column, follows: Column) -> Column:
    """Whether two neighbours' roles are anything but system-user, user-assistant or assistant-user."""
    a, b = F.floor(codes / 3), F.floor(follows / 3)
    return ~(((a == SYSTEM) & (b == USER)) | ((a == USER) & (b == ASSISTANT)) | ((a == ASSISTANT) & (b == USER)))


def _with_costs_after(chunks: DataFrame) -> DataFrame:
    """Add the costs ``after`` each chunk and the ``place`` at which it starts."""
    end = F.array(*map(F.lit, END))
    in_order = Window.partitionBy("conv_id").orderBy("chunk")
    cut = chunks.where("not (first and last)").select("conv_id", "chunk", "codes", end.alias("after"), _first_pass("codes").alias("before"))
    cut = settle(cut, "cost-vectors")
    while True:
        ahead = cut.withColumn("ahead", F.coalesce(F.lead("before").over(in_order), end))
        if ahead.where("ahead <> after").isEmpty():
            break
        fixed = _fix_up("codes", "after", "ahead", "before")
        cut = settle(ahead.select("conv_id", "chunk", "codes", F.col("ahead").alias("after"), fixed.alias("before")), "cost-vectors")
    exits = cut.select("conv_id", "chunk", _exits("codes", "after").alias("exits"))
    places = exits.groupBy("conv_id").applyInPandas(_stitch, "conv_id long, chunk long, place int")
    known = cut.select("conv_id", "chunk", "after").join(places, ["conv_id", "chunk"])
    return chunks.join(known, ["conv_id", "chunk"], "left").withColumns(
        {"after": F.coalesce("after", end), "place": F.coalesce("place", F.lit(START))}
    )


def repair_conversations(turns: DataFrame, chunk_bits: int = 16) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest edits that put each conversation of ``turns`` in order.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left
    out.  Roles are told apart by their first letter.  Keeping a turn costs nothing,
    another role 2, an inserted empty turn 2 and a deletion 3; a truncated turn that
    stays costs 1.  Blank and duplicate turns must go.  Of equally cheap edits, those
    with the least letters in ASCII order are taken.  See ``ordered_turns`` for nulls,
    ties and repeated rows.

    Returns two tables.  The first has one row for each conversation: the turn numbers
    missing (``gaps``), the ``blank``, ``duplicate`` and ``truncated`` turns, the
    neighbours with roles out of turn (``illegal``), the ``cost`` and the ``audit``,
    one letter for each edit: Keep, Rerole, Delete, Insert.  The second has the turns
    of the repaired conversations: ``conv_id``, ``position``, ``role``, ``text``.
    """
    rows = ordered_turns(turns)
    judged = settle(with_faults(rows), "turn-faults")
    in_order = Window.partitionBy("conv_id").orderBy("chunk")
    neighbours = F.transform(
        F.sequence(F.lit(1), F.size("items") - 1, F.lit(1)), lambda i: _out_of_turn(F.col("items")[i - 1]["code"], F.col("items")[i]["code"])
    )
    inside = F.when(F.size("items") > 1, F.size(F.filter(neighbours, lambda x: x))).otherwise(0)
    border = F.lag(F.element_at("items", -1)["code"]).over(in_order)
    more = F.transform("items", lambda i: i["more"])
    chunks = _chunks(judged, chunk_bits).withColumns(
        {
            "first": F.lag("chunk").over(in_order).isNull(),
            "last": F.lead("chunk").over(in_order).isNull(),
            "more": more,
            "illegal": inside + F.when(_out_of_turn(border, F.col("items")[0]["code"]) & border.isNotNull(), 1).otherwise(0)
            + F.aggregate(more, F.lit(0).cast("long"), lambda a, b: a + b),
        }
    )
    chunks = settle(chunks.withColumn("rows", F.transform("items", lambda i: i["row"])).drop("items"), "chunks")
    found = _with_costs_after(chunks).withColumn("found", _edits("codes", "more", "after", "place", "last"))
    found = settle(found.select("conv_id", "chunk", "rows", "blank", "duplicate", "truncated", "illegal", "found.*"), "edits")

    counts = {c: F.sum(c).cast("long").alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")}
    parts = F.sort_array(F.collect_list(F.struct("chunk", "audit")))
    summary = found.groupBy("conv_id").agg(*counts.values(), F.array_join(F.transform(parts, lambda p: p["audit"]), "").alias("audit"))
    span = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    summary = judged.groupBy("conv_id").agg(span.alias("gaps")).join(summary, "conv_id")

    edits = found.select(F.explode(F.arrays_zip("rows", "edits")).alias("e")).select(F.col("e.rows").alias("row"), "e.edits")
    events = rows.join(edits.where("edits <> 'D'"), "row").select("conv_id", "row", "role", "text", F.posexplode(F.split("edits", "")).alias("at", "edit"))
    role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(F.col("role"))
    text = F.when(F.col("edit").isin("U", "A"), "").otherwise(F.col("text"))
    repaired = events.where("edit not in ('D', '')").select(
        "conv_id", F.struct("row", "at").alias("position"), role.alias("role"), text.alias("text")
    )
    return summary, repaired
