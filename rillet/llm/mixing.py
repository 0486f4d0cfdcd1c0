"""Mixing of overlapping sources to target weights by min-cost flow.

Documents are grouped by the set of sources they belong to.  Each group offers
its words once for free, a second time at a cost and a third time at a higher
cost; each source asks for its quota.  The cheapest flow says how many words of
each group the mix takes.  Whole passes over a group take all its documents,
and the rest is filled with documents picked by a seeded hash.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rillet.llm.storage import settle

_BUCKETS = 4096


def source_targets(sizes: dict, weights: Sequence[float], limit: float) -> dict:
    """Share the sum of ``sizes`` among the sources by weight.

    Sources in code point order, null last, take the weights in turn.  A target
    stops at ``limit`` times its source's size; the excess goes to the others
    by weight until no target is above its limit.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, free, rest = {}, set(order), float(sum(sizes.values()))
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if rest * weight[s] / total > limit * sizes[s]}
        if not over:
            return targets | {s: rest * weight[s] / total for s in free}
        targets |= {s: limit * sizes[s] for s in over}
        rest -= sum(targets[s] for s in over)
        free -= over
    return targets


def route_words(groups: dict[tuple, int], quotas: dict, repeats: int) -> dict[tuple, int]:
    """Words to take of each group (a tuple of sources) at the least repetition.

    Successive shortest paths: every augmentation takes the cheapest way that
    is left, where the n-th pass over a group costs n - 1 a word.
    """
    arcs: list[list] = []  # target, free capacity, cost; an arc's reverse is its neighbour
    leaving: dict = {}

    def connect(a, b, capacity, cost):
        for x, y, room, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            leaving.setdefault(x, []).append(len(arcs))
            arcs.append([y, room, price])

    for group, words in groups.items():
        for n in range(repeats):
            connect("in", ("group", group), words, n)
        for source in set(group):
            connect(("group", group), ("source", source), repeats * words, 0)
    for source, quota in quotas.items():
        connect(("source", source), "out", quota, 0)

    while True:
        costs, via, queue = {"in": 0}, {}, deque(["in"])
        while queue:
            node = queue.popleft()
            for i in leaving.get(node, ()):
                to, room, price = arcs[i]
                if room > 0 and costs[node] + price < costs.get(to, float("inf")):
                    costs[to], via[to] = costs[node] + price, i
                    queue.append(to)
        if "out" not in via:
            break
        path, node = [], "out"
        while node != "in":
            path.append(via[node])
            node = arcs[via[node] ^ 1][0]
        words = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= words
            arcs[i ^ 1][1] += words
    return {g: sum(arcs[i ^ 1][1] for i in leaving["in"] if arcs[i][0] == ("group", g)) for g in groups}


def _fill(sized: DataFrame, gaps: dict[str, int], seed: int, passes: int) -> DataFrame:
    """Pick documents whose sizes add up to each group's gap, almost exactly.

    Each pass deals the unpicked documents that still fit into hash buckets,
    and takes the buckets in order while their sum stays within the gap.
    """
    spark = sized.sparkSession
    gaps, rules = dict(gaps), {k: [] for k in gaps}
    by_rule = F.exists("rules", lambda r: (F.col("size") <= r["gap"]) & (F.pmod(F.xxhash64("doc_id", r["seed"]), F.lit(_BUCKETS)) <= r["last"]))
    for n in range(passes + 1):
        table = spark.createDataFrame(
            [(k, gaps[k], rules[k]) for k in gaps], "sources string, gap long, rules array<struct<gap:long,seed:long,last:long>>"
        )
        judged = sized.join(F.broadcast(table), "sources").withColumn("picked", by_rule)
        if n == passes:
            return judged.select(*sized.columns, "picked")
        bucket = F.pmod(F.xxhash64("doc_id", F.lit(seed + n).cast("long")), F.lit(_BUCKETS)).alias("bucket")
        sums = judged.where(~F.col("picked") & (F.col("size") <= F.col("gap")) & (F.col("size") > 0)).groupBy("sources", "gap", bucket).agg(F.sum("size").alias("words"))
        filled = sums.withColumn("words", F.sum("words").over(Window.partitionBy("sources").orderBy("bucket"))).where("words <= gap")
        for row in filled.groupBy("sources").agg(F.max("bucket").alias("last"), F.max("words").alias("words")).collect():
            rules[row.sources].append((gaps[row.sources], seed + n, row["last"]))
            gaps[row.sources] -= row.words


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), repeats: int = 3, seed: int = 17, passes: int = 6
) -> DataFrame:
    """How often each document goes into a mix with the sources' target weights.

    ``docs`` needs ``doc_id``, ``size`` (its words, 0 or more) and ``sources``,
    an array of the sources it belongs to, in which null is a source of its
    own.  Returns ``doc_id, size, sources, copies``; no document is taken more
    than ``repeats`` times.  The result depends on the ids, sizes and ``seed``
    alone.  Rows that share a ``doc_id`` are decided alike.  The driver holds
    one row for each distinct set of sources, never documents.
    """
    key = F.to_json(F.array_sort(F.array_distinct("sources")))
    sized = settle(docs.select("doc_id", "size", key.alias("sources"), F.col("sources").alias("members")), "sizes")
    groups = {r.sources: (tuple(r.members), r.words) for r in sized.groupBy("sources").agg(F.first("members").alias("members"), F.sum("size").alias("words")).collect()}
    words: dict = {}
    for members, size in groups.values():
        for source in set(members):
            words[source] = words.get(source, 0) + size / len(set(members))
    quotas = {s: round(t) for s, t in source_targets(words, weights, repeats).items()}
    flow = route_words({members: size for members, size in groups.values()}, quotas, repeats)
    taken = {k: divmod(flow[members], size) if size else (0, 0) for k, (members, size) in groups.items()}
    if not groups:
        return sized.select("doc_id", "size", F.col("members").alias("sources"), F.lit(0).alias("copies"))
    whole = docs.sparkSession.createDataFrame([(k, n) for k, (n, _) in taken.items()], "sources string, whole int")
    picked = _fill(sized, {k: rest for k, (_, rest) in taken.items()}, seed, passes)
    return picked.join(F.broadcast(whole), "sources").select(
        "doc_id", "size", F.col("members").alias("sources"), (F.col("whole") + F.col("picked").cast("int")).alias("copies")
    )
