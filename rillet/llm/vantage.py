"""Nearest neighbours by inner product with vantage-point trees.

Vectors are dealt to shards by their nearest centre, and each shard is searched
through a tree that splits its vectors by their distance from a vantage point.
One more coordinate gives all vectors the same length, so that the largest inner
product is the smallest distance and the triangle inequality can rule out
branches and whole shards.  Queries first search the shard nearest to them, and
then only those that may hold something nearer.  The inequality is relaxed by a
factor: at 1 the search is exact, and below 1 it skips branches and shards that
are unlikely to hold a neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rillet.llm.storage import settle
from rillet.llm.vectors import as_matrix, usable_vectors

_ROUNDING = 1e-9
# Distances are roots of differences, so near 0 they are off by about this share of the common length.
_DISTANCE_ROUNDING = 1e-7


@dataclass
class Node:
    members: np.ndarray | None = None  # of a leaf
    vantage: np.ndarray | None = None
    radius: float = 0.0
    inside: "Node | None" = None
    outside: "Node | None" = None


def grow(points: np.ndarray, members: np.ndarray, leaf: int = 256) -> Node:
    """A tree over ``points[members]``; points that no radius separates share a leaf."""
    if len(members) <= leaf:
        return Node(members)
    vantage = points[members[0]]
    distance = np.sqrt(((points[members] - vantage) ** 2).sum(axis=1))
    radius = float(np.median(distance))
    inner = distance < radius
    if not inner.any():
        inner = distance <= radius
    if inner.all():
        return Node(members)
    return Node(None, vantage, float(distance[~inner].min()), grow(points, members[inner], leaf), grow(points, members[~inner], leaf))


def lengthened(vectors: np.ndarray, length: float) -> np.ndarray:
    """The vectors with one more coordinate that gives each the same length."""
    return np.column_stack([vectors, np.sqrt(np.maximum(length**2 - (vectors**2).sum(axis=1), 0))])


class Search:
    """The best candidates of all queries of a block, refined from leaf to leaf.

    ``worst`` holds for each query a score that ``count`` candidates are known to reach.
    """

    def __init__(self, ids, vectors, query_ids, queries, worst, length: float, count: int, factor: float):
        self.ids, self.vectors, self.query_ids, self.queries = ids, vectors, query_ids, queries
        self.count, self.factor, self.slack = count, factor, _DISTANCE_ROUNDING * length
        self.points = lengthened(vectors, length)
        self.squares = (queries**2).sum(axis=1) + length**2
        self.worst = worst.copy()
        self.best = [(np.zeros(0), np.zeros(0, np.int64))] * len(queries)

    def run(self) -> None:
        self.visit(grow(self.points, np.arange(len(self.ids))), np.arange(len(self.queries)))

    def visit(self, node: Node, queries: np.ndarray) -> None:
        if not len(queries):
            return
        if node.members is not None:
            return self.score(node.members, queries)
        from_vantage = np.sqrt(np.maximum(self.squares[queries] - 2 * self.queries[queries] @ node.vantage[:-1], 0))
        gap = from_vantage - node.radius
        self.visit(node.inside, queries[gap < 0])
        self.visit(node.outside, queries[gap >= 0])
        reach = np.sqrt(np.maximum(self.squares[queries] - 2 * self.worst[queries], 0)) * self.factor + self.slack
        self.visit(node.outside, queries[(gap < 0) & (-gap <= reach)])
        self.visit(node.inside, queries[(gap >= 0) & (gap <= reach)])

    def score(self, members: np.ndarray, queries: np.ndarray) -> None:
        rough = self.queries[queries] @ self.vectors[members].T
        hits = rough >= (self.worst[queries] - _ROUNDING * (1 + np.abs(self.worst[queries], where=np.isfinite(self.worst[queries]), out=np.zeros(len(queries)))))[:, None]
        for row in np.flatnonzero(hits.any(axis=1)):
            query = queries[row]
            found = members[hits[row]]
            found = found[self.ids[found] != self.query_ids[query]]
            # Summed in the same order for every pair, so equal vectors get equal scores.
            scores = np.concatenate([self.best[query][0], (self.vectors[found] * self.queries[query]).sum(axis=1)])
            ids = np.concatenate([self.best[query][1], self.ids[found]])
            order = np.lexsort((ids, -scores))[: self.count]
            self.best[query] = scores[order], ids[order]
            if len(order) == self.count:
                self.worst[query] = max(self.worst[query], scores[order[-1]])


@dataclass
class Centres:
    """The centres of the shards, vectors of the table with the common length."""

    points: np.ndarray
    length: float

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centre of each vector and its distance."""
        squares = 2 * self.length**2 - 2 * lengthened(vectors, self.length) @ self.points.T
        shards = squares.argmin(axis=1)
        apart = lengthened(vectors, self.length) - self.points[shards]
        return shards, np.sqrt((apart**2).sum(axis=1))

    def from_queries(self, queries: np.ndarray) -> np.ndarray:
        """The distance of each query, whose further coordinate is 0, from each centre."""
        squares = (queries**2).sum(axis=1)[:, None] + self.length**2 - 2 * queries @ self.points[:, :-1].T
        return np.sqrt(np.maximum(squares, 0))


def _deal(vectors: DataFrame, centres: Centres) -> DataFrame:
    """``vectors`` with their ``shard`` and their distance from its centre."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                shards, away = centres.nearest(as_matrix(part["vector"].to_pylist()))
                yield pa.RecordBatch.from_arrays([part["vec_id"], part["vector"], pa.array(shards), pa.array(away)], ["vec_id", "vector", "shard", "away"])

    return vectors.mapInArrow(run, "vec_id long, vector binary, shard long, away double")


def _choose(queries: DataFrame, centres: Centres, radii: dict[int, float], factor: float) -> DataFrame:
    """The shards that each query has to search.

    Without a ``searched`` shard that is the nearest one, afterwards all others that may
    hold a vector with a score of ``worst`` or more.
    """
    filled = np.array(sorted(radii))
    radius = np.array([radii[x] for x in filled])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                points = as_matrix(part["vector"].to_pylist())
                away = centres.from_queries(points)[:, filled]
                near = np.arange(len(filled)) == away.argmin(axis=1)[:, None]
                if part["searched"].null_count == 0:
                    worst = part["worst"].to_numpy()
                    reach = np.sqrt(np.maximum((points**2).sum(axis=1) + centres.length**2 - 2 * worst, 0)) * factor
                    near = (away - radius <= reach[:, None] + _DISTANCE_ROUNDING * centres.length) & (filled != part["searched"].to_numpy()[:, None])
                shards = pa.array([filled[row] for row in near], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part["vec_id"], part["vector"], part["worst"], shards], ["vec_id", "vector", "worst", "shards"])

    chosen = queries.mapInArrow(run, "vec_id long, vector binary, worst double, shards array<long>")
    return chosen.select("vec_id", "vector", "worst", F.explode("shards").alias("shard"))


def _search(members: DataFrame, asked: DataFrame, length: float, count: int, factor: float, shard: int, block: int) -> DataFrame:
    """``query_id, vec_id, score`` of the best members of the shards that queries ask for.

    A large shard and the queries of a shard that many ask for are dealt to several
    tasks, each of which searches one part for one block.
    """
    sizes = members.groupBy("shard").agg(F.ceil(F.count("*") / F.lit(shard)).alias("parts"))
    visits = asked.groupBy("shard").agg(F.ceil(F.count("*") / F.lit(block)).alias("blocks"))
    plan = F.broadcast(sizes.join(visits, "shard"))  # a row per shard

    def one(number: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(number))

    def every(number: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(number) - 1))

    rows = members.join(plan, "shard").select("shard", one("parts").alias("part"), every("blocks").alias("block"), "vec_id", "vector", F.lit(None).cast("double").alias("worst"), F.lit(False).alias("asked"))
    questions = asked.join(plan, "shard").select("shard", every("parts").alias("part"), one("blocks").alias("block"), "vec_id", "vector", "worst", F.lit(True).alias("asked"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id", kind="stable")
        own, queries = group[~group["asked"]], group[group["asked"]]
        if own.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        worst = queries["worst"].astype(float).fillna(-np.inf).to_numpy()
        work = Search(own["vec_id"].to_numpy(), as_matrix(own["vector"].tolist()), queries["vec_id"].to_numpy(), as_matrix(queries["vector"].tolist()), worst, length, count, factor)
        work.run()
        return pd.DataFrame({
            "query_id": np.repeat(work.query_ids, [len(ids) for _, ids in work.best]),
            "vec_id": np.concatenate([ids for _, ids in work.best]),
            "score": np.concatenate([scores for scores, _ in work.best]),
        })

    return rows.union(questions).groupBy("shard", "part", "block").applyInPandas(search, "query_id long, vec_id long, score double")


def _best(found: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_by_product(
    embeddings: DataFrame, is_query: Column, count: int = 20, factor: float = 1.0, shard: int = 16384, block: int = 16384, most_centres: int = 1024
) -> DataFrame:
    """The ``count`` vectors with the largest inner product for each query.

    ``embeddings`` needs ``vec_id`` and ``embedding``; the rows where
    ``is_query`` holds are searched for among all rows but those with their own
    id.  Returns ``query_id, rank, vec_id, score``, ties by the smaller
    ``vec_id``.  Unusable vectors (see ``usable_vectors``) take no part.  There is
    a centre for about ``shard`` vectors, but ``most_centres`` at most; shards that
    are larger are searched in parts.
    """
    vectors = settle(usable_vectors(embeddings, unit=False), "vectors")

    @F.pandas_udf("double")
    def norm(blobs: pd.Series) -> pd.Series:
        return pd.Series([float(np.linalg.norm(np.frombuffer(x, np.float64))) for x in blobs])

    total, length = vectors.agg(F.count("*"), F.max(norm("vector"))).first()
    if not total:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(most_centres, -(-total // shard))).toPandas()
    centres = Centres(lengthened(as_matrix(chosen["vector"].tolist()), length), length)
    members = settle(_deal(vectors, centres), "shards")
    radii = {r["shard"]: r["radius"] for r in members.groupBy("shard").agg(F.max("away").alias("radius")).collect()}

    queries = vectors.where(is_query)
    unknown = {"worst": F.lit(None).cast("double"), "searched": F.lit(None).cast("long")}
    first = settle(_choose(queries.withColumns(unknown), centres, radii, factor), "nearest-shards")
    near = settle(_best(_search(members, first, length, count, factor, shard, block), count), "nearest-of-one-shard")
    known = near.where(F.col("rank") == count).select(F.col("query_id").alias("vec_id"), F.col("score").alias("worst"))
    # A query with too few candidates so far can't rule out any shard.
    bounded = first.withColumnRenamed("shard", "searched").drop("worst").join(known, "vec_id", "left").select(
        "vec_id", "vector", F.coalesce("worst", F.lit(float("-inf"))).alias("worst"), "searched"
    )
    second = settle(_choose(bounded, centres, radii, factor), "shards-in-reach")
    return _best(near.drop("rank").unionByName(_search(members, second, length, count, factor, shard, block)), count)
