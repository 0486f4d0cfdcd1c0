"""Removal of byte strings that occur more than once, by suffix sorting.

A string of ``length`` bytes is repeated when two suffixes that are neighbours
in sorted order share that many bytes.  Sorting all suffixes of a corpus is
wasteful, since most share little with any other, so the sort is prepared:

* Every string has an anchor, its run of half as many bytes with the smallest
  hash.  Equal strings have equal anchors, and the strings of consecutive starts
  mostly share one; such starts form a run.  Runs whose anchor occurs once hold
  nothing that is repeated.
* Runs with the same text are equal from end to end and need no sorting.
* What remains are the runs at the edges of repeated passages.  Their suffixes
  are sorted deep and shallow: by their first bytes with a multikey quicksort,
  and within the groups that still agree by blind tries, which look at the
  bytes where suffixes branch only.
* The edges of a very common passage are too many for one task to sort.  Their
  strings are counted by 128-bit hashes instead, which any number of tasks share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.storage import settle
from rillet.llm.words import BYTE_VALUES, list_column, mix, prefix_powers, text_slices, utf8_texts

_SHALLOW = 32
_GROUP_BYTES = 8 << 20


def blind_trie(strings: list[bytes]) -> list[list[int]]:
    """Indices of ``strings``, all of one length, in sorted order; equal ones together."""
    root: tuple | list = [0]
    for i, text in enumerate(strings[1:], 1):
        node = root
        while isinstance(node, tuple):
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        other = strings[node[0]]
        if other == text:
            node.append(i)
            continue
        differing = (int.from_bytes(text) ^ int.from_bytes(other)).bit_length()
        branch = len(text) - (differing + 7) // 8
        above, node = None, root
        while isinstance(node, tuple) and node[0] < branch:
            above, node = node, node[1][text[node[0]]]
        if isinstance(node, tuple) and node[0] == branch:
            node[1][text[branch]] = [i]
            continue
        new = (branch, {other[branch]: node, text[branch]: [i]})
        if above is None:
            root = new
        else:
            above[1][text[above[0]]] = new
    leaves, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack += [node[1][b] for b in sorted(node[1], reverse=True)]
        else:
            leaves.append(node)
    return leaves


def repeated_suffixes(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the suffixes share their first ``length`` bytes with another one."""
    repeated = np.zeros(len(starts), bool)
    words = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text + bytes(8), np.uint8), 8)
    left, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(0, min(_SHALLOW, length - 7), 8):
        if not len(left):
            return repeated
        key = np.ascontiguousarray(words[starts[left] + depth]).view(">u8").ravel().astype(np.uint64)
        order = np.lexsort((key, group))
        left, group, key = left[order], group[order], key[order]
        new = np.ones(len(left) + 1, bool)
        new[1:-1] = (group[1:] != group[:-1]) | (key[1:] != key[:-1])
        several = ~(new[:-1] & new[1:])
        group = np.cumsum(new[:-1])[several]
        left = left[several]
    bounds = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True]))) if len(left) else [0]
    for a, b in zip(bounds[:-1], bounds[1:]):
        members = left[a:b]
        for leaf in blind_trie([text[s : s + length] for s in starts[members].tolist()]):
            if len(leaf) > 1:
                repeated[members[leaf]] = True
    return repeated


def _hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function for the hashes of the stretches of ``data`` between two arrays of places."""
    power, inverse = prefix_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * power[:-1], out=sums[1:])
    return lambda start, stop: mix((sums[stop] - sums[start]) * inverse[start])


def anchored_runs(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """First start, number of starts, anchor hash and text hash of each run."""
    data = np.frombuffer(text, np.uint8)
    gram, width = length // 2, length - length // 2 + 1
    hashes = _hasher(data)
    places = np.arange(len(data) - gram + 1)
    grams = hashes(places, places + gram)
    count = len(data) - length + 1
    # The smallest of each window, from running minima of blocks as long as the window.
    ranked = grams & ~np.uint64(0xFFFFFFFF) | np.arange(len(grams), dtype=np.uint64)
    padded = np.full(-(-len(grams) // width) * width, ~np.uint64(0))
    padded[: len(grams)] = ranked
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchors = (np.minimum(behind[:count], ahead[width - 1 : width - 1 + count]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    sizes = np.diff(np.append(first, count))
    whole = mix(hashes(first, first + sizes - 1 + length) ^ (anchors[first] - first).astype(np.uint64) ^ (sizes.astype(np.uint64) << np.uint64(32)))
    return first, sizes, grams[anchors[first]], whole


def _runs(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
        for batch in text_slices(batches):
            texts = utf8_texts(batch["text"])
            found = [anchored_runs(t, length) if len(t) >= length else empty for t in texts]
            offsets = np.cumsum([0] + [len(f[0]) for f in found])
            columns = [np.concatenate(c) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["digest"], *(list_column(c.astype(t), offsets) for c, t in zip(columns, (np.int32, np.int32, np.uint64, np.uint64)))],
                ["doc_id", "digest", "starts", "sizes", "anchors", "texts"],
            )

    digest = F.unhex(F.md5(F.col("text").cast("binary")))
    return docs.select("doc_id", "text", digest.alias("digest")).mapInArrow(
        run, "doc_id long, digest binary, starts array<int>, sizes array<int>, anchors array<long>, texts array<long>"
    )


def _edges(docs: DataFrame, length: int) -> DataFrame:
    """The text of each run in the row's list ``runs``, or hashes of its strings if it is ``common``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for doc_id, text, runs in zip(batch["doc_id"].to_pylist(), utf8_texts(batch["text"]), batch["runs"].to_pylist()):
                hashes = _hasher(np.frombuffer(text, np.uint8)) if any(r["common"] for r in runs) else None
                for r in runs:
                    start, stop = r["start"], r["start"] + r["size"]
                    if r["common"]:
                        at = np.arange(start, stop)
                        middle = at + length // 2
                        rows.append((doc_id, start, r["anchor"], None, hashes(at, middle).view(np.int64), hashes(middle, at + length).view(np.int64)))
                    else:
                        rows.append((doc_id, start, r["anchor"], text[start : stop - 1 + length], None, None))
            columns = zip(*rows) if rows else [[]] * 6
            types = (pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "start", "anchor", "piece", "heads", "tails"])

    return docs.mapInArrow(run, "doc_id long, start int, anchor long, piece binary, heads array<long>, tails array<long>")


def _counted(edges: DataFrame) -> DataFrame:
    """Starts of the strings that occur more than once, by the hashes of their halves."""
    strings = edges.where("piece is null").select("doc_id", "start", F.posexplode(F.arrays_zip("heads", "tails")).alias("at", "s"))
    strings = strings.select("doc_id", (F.col("start") + F.col("at")).alias("start"), F.col("s.heads").alias("head"), F.col("s.tails").alias("tail"))
    several = strings.groupBy("head", "tail").agg(F.count("*").alias("n")).where("n > 1").select("head", "tail")
    return strings.join(several, ["head", "tail"]).select("doc_id", "start", F.lit(1).alias("size"))


def _sorter(length: int):
    def sort(group: pd.DataFrame) -> pd.DataFrame:
        """Ranges of starts whose strings are repeated within the group."""
        pieces = group["piece"].tolist()
        sizes = np.array([len(p) - length + 1 for p in pieces])
        places = np.cumsum([0] + [len(p) for p in pieces[:-1]])
        owners = np.repeat(np.arange(len(pieces)), sizes)
        inside = np.arange(len(owners)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        hit = repeated_suffixes(b"".join(pieces), places[owners] + inside, length)
        owners, inside = owners[hit], inside[hit]
        new = np.concatenate(([True], (owners[1:] != owners[:-1]) | (inside[1:] != inside[:-1] + 1)))[: len(owners)]
        first = np.flatnonzero(new)
        rows = owners[first]
        return pd.DataFrame({
            "doc_id": group["doc_id"].to_numpy()[rows],
            "start": group["start"].to_numpy()[rows] + inside[first],
            "size": np.diff(np.append(first, len(owners))),
        })

    return sort


def repeated_ranges(docs: DataFrame, length: int) -> DataFrame:
    """Starts of the repeated strings of each document.

    Returns ``doc_id, whole, ranges`` for documents that have any: ranges of
    consecutive starts, or ``whole`` if another document has the same text.
    """
    docs = docs.select("doc_id", "text")
    found = settle(_runs(docs, length).where(F.size("starts") > 0), "runs")
    texts = found.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    placed = found.join(texts, "digest")
    copied = placed.where("copies > 1").select("doc_id", F.lit(True).alias("whole"), F.lit(None).cast("array<struct<start:int,size:int>>").alias("ranges")).distinct()
    runs = (
        placed.where("doc_id = first").dropDuplicates(["digest"])
        .select("doc_id", F.explode(F.arrays_zip("starts", "sizes", "anchors", "texts")).alias("r"))
        .select("doc_id", F.col("r.starts").alias("start"), F.col("r.sizes").alias("size"), F.col("r.anchors").alias("anchor"), F.col("r.texts").alias("same"))
    )
    n_bytes = F.sum(F.col("size") + F.lit(length - 1))
    shared = runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("same").alias("p"), F.max("same").alias("q"), n_bytes.alias("n_bytes")).where("n > 1")
    shared = settle(shared, "shared-anchors").select("anchor", (F.col("p") < F.col("q")).alias("edge"), (F.col("n_bytes") > _GROUP_BYTES).alias("common"))
    runs = settle(runs.join(shared, "anchor"), "shared-runs")

    first = F.min(F.struct("doc_id", "start", "size")).alias("one")
    classes = runs.groupBy("anchor", "same", "edge", "common").agg(F.count("*").alias("n"), first)
    equal = runs.join(classes.where("n > 1").select("anchor", "same"), ["anchor", "same"]).select("doc_id", "start", "size")
    edges = classes.where("edge").select("one.*", "anchor", "common").groupBy("doc_id").agg(F.collect_list(F.struct("start", "size", "anchor", "common")).alias("runs"))
    found = settle(_edges(docs.join(edges, "doc_id"), length), "edges")
    pieces = found.where("piece is not null").select("doc_id", "start", "anchor", "piece")
    groups = 1 + (pieces.agg(F.sum(F.length("piece"))).first()[0] or 0) // _GROUP_BYTES
    sorted_edges = pieces.groupBy(F.pmod("anchor", F.lit(groups))).applyInPandas(_sorter(length), "doc_id long, start int, size int")
    ranges = equal.union(sorted_edges).union(_counted(found)).groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("ranges"))
    own = ranges.join(copied.select("doc_id"), "doc_id", "left_anti")
    return settle(copied.union(own.select("doc_id", F.lit(False), "ranges")), "ranges")


def remove_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that occurs again.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id, kept, n_bytes,
    n_removed, n_spans``: the remaining UTF-8 bytes, the counts of bytes, and
    the number of removed stretches.  Occurrences may overlap and lie in one
    document, and all of them are removed.  A null text is empty.  Ids should
    be unique; rows that share one get the same stretches removed.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for text, whole, ranges in zip(utf8_texts(batch["text"]), batch["whole"].to_pylist(), batch["ranges"].to_pylist()):
                edges = np.zeros(len(text) + 1, np.int32)
                if whole:
                    edges[0] = 1
                elif ranges:
                    np.add.at(edges, [r["start"] for r in ranges], 1)
                    np.add.at(edges, [r["start"] + r["size"] - 1 + length for r in ranges], -1)
                kept = np.cumsum(edges[:-1]) == 0
                spans = np.count_nonzero(~kept & np.concatenate(([True], kept[:-1]))[: len(kept)])
                left = np.frombuffer(text, np.uint8)[kept].tobytes()
                rows.append((left, len(text), len(text) - len(left), spans))
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64(), pa.int64())))],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    marks = repeated_ranges(docs, length)
    return docs.select("doc_id", "text").join(marks, "doc_id", "left").mapInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )
