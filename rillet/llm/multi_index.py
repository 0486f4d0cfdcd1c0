"""Near-duplicate vectors by an inverted multi-index.

Vectors are cut into halves, and each half has a codebook of its own.  The two
codes of a vector name its cell in a product grid.  A vector is compared with
the members of the cells nearest to it, which a multi-sequence traversal visits
in order of distance.  How many cells are visited follows from the target
recall: neighbours at just the threshold are made for a sample of vectors, and
the traversal goes on until it meets the cells of nearly all of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.components import connected_components
from rillet.llm.storage import settle
from rillet.llm.vectors import as_matrix, usable_vectors


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1), 0)


def codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``points`` by k-means, started from evenly spaced rows."""
    centres = points[np.linspace(0, len(points) - 1, size).astype(int)]
    for _ in range(rounds):
        codes = _distances(points, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, codes, points)
        counts = np.bincount(codes, minlength=size)[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


class Grid:
    """The product grid of two codebooks."""

    def __init__(self, sample: np.ndarray, size: int):
        self.half = sample.shape[1] // 2
        self.books = [codebook(sample[:, : self.half], size), codebook(sample[:, self.half :], size)]
        self.size = size

    def _to_centres(self, points: np.ndarray) -> list[np.ndarray]:
        return [_distances(p, b) for p, b in zip((points[:, : self.half], points[:, self.half :]), self.books)]

    def home(self, points: np.ndarray) -> np.ndarray:
        first, second = self._to_centres(points)
        return first.argmin(axis=1) * self.size + second.argmin(axis=1)

    def nearest_cells(self, points: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest cells of each point, nearest first."""
        ranks = np.arange(1, self.size + 1)
        # A cell made of the i-th and the j-th nearest centre has i * j - 1 cells that come before it.
        i, j = np.nonzero(np.outer(ranks, ranks) <= count)
        out = np.zeros((len(points), count), np.int64)
        step = max(1, 2**18 // len(i))
        for start in range(0, len(points), step):
            first, second = self._to_centres(points[start : start + step])
            a, b = first.argsort(axis=1, kind="stable"), second.argsort(axis=1, kind="stable")
            sums = np.take_along_axis(first, a, 1)[:, i] + np.take_along_axis(second, b, 1)[:, j]
            best = sums.argsort(axis=1, kind="stable")[:, :count]
            out[start : start + step] = np.take_along_axis(a, i[best], 1) * self.size + np.take_along_axis(b, j[best], 1)
        return out

    def cells_for(self, points: np.ndarray, threshold: float, recall: float) -> int:
        """How many cells to visit to meet neighbours at ``threshold`` with ``recall``."""
        noise = np.random.default_rng(5).standard_normal(points.shape)
        noise -= (noise * points).sum(axis=1, keepdims=True) * points
        length = np.linalg.norm(noise, axis=1, keepdims=True)
        others = threshold * points + np.sqrt(1 - threshold**2) * noise / np.maximum(length, 1e-12)
        first, second = self._to_centres(points)
        homes = self.home(others)
        own = first[np.arange(len(points)), homes // self.size] + second[np.arange(len(points)), homes % self.size]
        # Nearer cells are counted half by half, so that memory does not grow with their number.
        ranks = np.array([np.searchsorted(np.sort(b), mine - a).sum() + 1 for a, b, mine in zip(first, second, own)])
        # Rounding may count a cell itself among the nearer ones.
        return min(int(np.quantile(ranks, recall, method="higher")), self.size**2)


def _linked(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of a cell's visitors with its members: their number, and who hangs together.

    Instead of all links, each vector gets the smallest id that it reaches over
    the links seen here, which connects the same vectors.  A link counts for the
    visitor, and for the member too unless that one visits the visitor's home
    cell, where it counts the link itself.
    """
    members = group[group["member"]]
    if members.empty:
        return pd.DataFrame({"vec_id": [], "n_links": [], "other": []})
    ids, copies = members["vec_id"].to_numpy(), members["copies"].to_numpy()
    matrix = as_matrix(members["vector"].tolist())
    found = []
    for start in range(0, len(group), 1024):
        part = group.iloc[start : start + 1024]
        part = part[~part["member"]]
        if part.empty:
            continue
        near = as_matrix(part["vector"].tolist()) @ matrix.T >= threshold
        # Most visitors are near no member, and the steps below cost more than the product.
        some = near.any(axis=1)
        if not some.any():
            continue
        part, near = part.loc[some, ["vec_id", "copies", "home"]], near[some]
        near &= part["vec_id"].to_numpy()[:, None] != ids
        found.append((part, near))
    names = np.unique(np.concatenate([ids, *(part["vec_id"] for part, _ in found)]))
    smallest = names.copy()
    place = np.searchsorted(names, ids)
    counts = np.zeros(len(names), np.int64)
    homes = np.unique(np.concatenate([np.zeros(0, np.int64), *(part["home"] for part, _ in found)]))
    returns = np.zeros((len(homes), len(ids)), bool)
    if len(homes):
        visited = np.stack(members["cells"].tolist())
        at = np.minimum(np.searchsorted(homes, visited), len(homes) - 1)
        row, column = np.nonzero(homes[at] == visited)
        returns[at[row, column], row] = True
    links = []
    for part, near in found:
        rows = np.searchsorted(names, part["vec_id"].to_numpy())
        counts[rows] += near @ copies
        one_sided = near & ~returns[np.searchsorted(homes, part["home"].to_numpy())]
        if one_sided.any():
            counts[place] += part["copies"].to_numpy() @ one_sided
        links.append((rows, near))
    while True:
        before = smallest.copy()
        for rows, near in links:
            seen = np.where(near, smallest[place], np.iinfo(np.int64).max).min(axis=1)
            smallest[rows] = np.minimum(smallest[rows], seen)
            back = np.where(near, smallest[rows][:, None], np.iinfo(np.int64).max).min(axis=0)
            np.minimum.at(smallest, place, back)
        if (smallest == before).all():
            break
    result = pd.DataFrame({"vec_id": names, "n_links": counts, "other": smallest})
    return result[(result["n_links"] > 0) | (result["other"] != result["vec_id"])]


def near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.9, recall: float = 0.99, sample: int = 20_000, cell: int = 256
) -> DataFrame:
    """Link vectors whose cosine is ``threshold`` or more.

    ``embeddings`` needs ``vec_id`` and ``embedding``.  Returns for each row
    ``vec_id, n_links, component_id, kept``: the number of other vectors linked
    directly, the smallest id reachable over links, and whether it is the row's
    own.  Unusable vectors (see ``usable_vectors``) link with nothing.  The
    codebooks are fitted on about ``sample`` vectors; all vectors are indexed
    and compared.  Equal vectors are compared once and counted as often as they
    occur.  Cells hold about ``cell`` vectors; the members and the visitors of a
    larger one are dealt to several tasks, which compare each part with each.
    """
    units = settle(usable_vectors(embeddings, unit=True), "unit-vectors")
    distinct = units.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    distinct = settle(distinct, "distinct-vectors")
    total = distinct.count()
    size = max(1, int((total / cell) ** 0.5))
    links = None
    if total:
        chosen = distinct.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < max(1, 1_000_000 * sample // total) if total > sample else F.lit(True))
        points = as_matrix(chosen.orderBy("vec_id").select("vector").toPandas()["vector"].tolist())
        grid = Grid(points, min(size, len(points)))
        visits = grid.cells_for(points[:1000], threshold, recall)
        links = settle(_compare(distinct, grid, visits, threshold, cell), "vector-links")

    result = embeddings.select("vec_id")
    if links is None:
        return result.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("found"))
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    firsts = distinct.join(counts, "vec_id", "left").join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left").select(
        "vector",
        (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
    placed = units.join(firsts, "vector").select("vec_id", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return result.join(placed, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def _compare(distinct: DataFrame, grid: Grid, visits: int, threshold: float, cell: int) -> DataFrame:
    def locate(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                points = as_matrix(part["vector"].to_pylist())
                cells = grid.nearest_cells(points, visits)
                yield pa.RecordBatch.from_arrays(
                    [part["vec_id"], part["vector"], part["copies"], pa.array(grid.home(points)), pa.array(list(cells))],
                    ["vec_id", "vector", "copies", "home", "cells"],
                )

    placed = settle(distinct.mapInArrow(locate, "vec_id long, vector binary, copies long, home long, cells array<long>"), "cells")
    sizes = placed.groupBy(F.col("home").alias("cell")).agg(F.count("*").alias("members"))
    visits_of = placed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.count("*").alias("visitors"))
    parts = settle(
        sizes.join(visits_of, "cell").select(
            "cell", F.ceil(F.col("members") / F.lit(16 * cell)).alias("parts"), F.ceil(F.col("visitors") / F.lit(32 * cell)).alias("visitor_parts")
        ),
        "cell-parts",
    )

    def dealt(count: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(count))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    members = placed.withColumn("cell", F.col("home")).join(parts, "cell").select(
        "cell", dealt("parts").alias("part"), every("visitor_parts").alias("visitor_part"),
        "vec_id", "vector", "copies", "home", "cells", F.lit(True).alias("member"),
    )
    # Only members need their cells.  Visitors have an empty list there, not null: for every row handed to
    # Python, Arrow goes through all nulls since the last list again, which grows with the square of a group.
    visitors = placed.withColumn("cell", F.explode("cells")).join(parts, "cell").select(
        "cell", every("parts").alias("part"), dealt("visitor_parts").alias("visitor_part"),
        "vec_id", "vector", "copies", "home", F.array().cast("array<long>").alias("cells"), F.lit(False).alias("member"),
    )
    groups = members.union(visitors).groupBy("cell", "part", "visitor_part")
    return groups.applyInPandas(lambda g: _linked(g, threshold), "vec_id long, n_links long, other long")
