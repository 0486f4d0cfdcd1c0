"""Removal of benchmark passages from training texts, by a shared set of their n-grams.

Words are runs of letters and digits (every character beyond ASCII counts as a
letter), with A-Z taken as a-z.  The hashes of all runs of ``window`` benchmark
words are sent to every executor, which looks up each window of each text.  A hit
counts once the words themselves, by a digest of 128 bits, are those of the item.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.storage import settle, small_batches
from rillet.llm.words import grams, text_slices, utf8_texts, word_hashes

HITS = "struct<n_words: long, n_hit: long, items: array<string>, spans: array<struct<start: long, stop: long>>>"

# Bytes of a text as they are compared: lower-case letters, digits and all beyond ASCII; the rest separates words.
_FOLDED = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def _digest(words: bytes) -> bytes:
    return hashlib.blake2b(b" ".join(words.split()), digest_size=16).digest()


def _word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a folded text start and stop."""
    edges = np.diff(np.frombuffer(b" " + text + b" ", np.uint8) != 32)
    places = np.flatnonzero(edges)
    return places[::2], places[1::2]


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Every run of ``window`` words of ``benchmark(item_id, text)``, once for each item.

    An item with fewer words is one window.  Rows: ``length`` in words, ``hash``,
    ``digest`` and ``item``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for item, raw in zip(batch["item"].to_pylist(), utf8_texts(batch["text"])):
                text = raw.translate(_FOLDED)
                starts, stops = _word_bounds(text)
                length = min(window, len(starts))
                if length:
                    hashes = grams(word_hashes([text])[0], length).view(np.int64).tolist()
                    rows += [(length, h, _digest(text[a:b]), item) for h, a, b in zip(hashes, starts, stops[length - 1 :])]
            columns = zip(*rows) if rows else [[]] * 4
            types = [pa.int32(), pa.int64(), pa.binary(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["length", "hash", "digest", "item"])

    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    return items.mapInArrow(run, "length int, hash long, digest binary, item string").distinct()


class _Known:
    """Benchmark windows in order of their hashes, as every executor holds them."""

    def __init__(self, table: pa.Table):
        order = np.argsort(table["hash"].to_numpy().view(np.uint64), kind="stable")
        table = table.take(order).combine_chunks()
        self.hashes = table["hash"].to_numpy().view(np.uint64)
        self.digests, self.items = table["digest"], table["item"]
        self.lengths = np.unique(table["length"].to_numpy()).tolist()

    def holds(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, keys), len(self.hashes) - 1)
        return self.hashes[at] == keys

    def items_of(self, key: np.uint64, digest: bytes) -> list[str | None]:
        """The items that have the window; empty for other words with the same hash."""
        first, last = np.searchsorted(self.hashes, key), np.searchsorted(self.hashes, key, "right")
        return [self.items[i].as_py() for i in range(first, last) if self.digests[i].as_py() == digest]


def _search(known: _Known, texts: list[bytes], earlier: list[dict | None]) -> list[dict]:
    texts = [text.translate(_FOLDED) for text in texts]
    hashes, offsets = word_hashes(texts)
    owners = np.repeat(np.arange(len(texts)), np.diff(offsets))
    hits: dict[int, list[tuple[int, int, np.uint64]]] = {}
    for length in known.lengths:
        keys = grams(hashes, length)
        for at in np.flatnonzero(known.holds(keys)).tolist():
            if at + length <= offsets[owners[at] + 1]:
                hits.setdefault(int(owners[at]), []).append((int(at - offsets[owners[at]]), length, keys[at]))
    found = []
    for i, (count, before) in enumerate(zip(np.diff(offsets).tolist(), earlier)):
        row = before or {"n_words": count, "n_hit": 0, "items": [], "spans": []}
        if i in hits:
            row = _merge(known, texts[i], hits[i], row)
        found.append(row)
    return found


def _merge(known: _Known, text: bytes, hits: list[tuple[int, int, np.uint64]], row: dict) -> dict:
    """Add the confirmed hits of one text to what earlier blocks of windows found in it."""
    starts, stops = _word_bounds(text)
    edges = np.zeros(len(starts) + 1, np.int64)
    for span in row["spans"]:
        edges[np.searchsorted(starts, span["start"])] += 1
        edges[np.searchsorted(starts, span["stop"])] -= 1
    items, seen = set(row["items"]), {}
    for at, length, key in hits:
        digest = _digest(text[starts[at] : stops[at + length - 1]])
        if digest not in seen:
            seen[digest] = known.items_of(key, digest)
            items.update(item for item in seen[digest] if item is not None)
        if seen[digest]:
            edges[at] += 1
            edges[at + length] -= 1
    covered = np.cumsum(edges)[:-1] > 0
    turns = np.flatnonzero(np.diff(np.concatenate(([False], covered, [False]))))
    spans = [{"start": int(starts[a]), "stop": int(stops[b - 1])} for a, b in zip(turns[::2], turns[1::2])]
    return {"n_words": row["n_words"], "n_hit": int(covered.sum()), "items": sorted(items), "spans": spans}


def _searcher(shared: Broadcast):
    @F.arrow_udf(HITS)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        found = []
        for batch in text_slices([pa.RecordBatch.from_arrays([texts, earlier], ["text", "earlier"])]):
            found += _search(shared.value, utf8_texts(batch["text"]), batch["earlier"].to_pylist())
        span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        kinds = [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(span))]
        return pa.array(found, pa.struct(kinds))

    return search


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, into: str = "benchmark_hits", block: int = 2_000_000
) -> DataFrame:
    """Find the words of ``docs.text`` inside any window that a benchmark item has.

    Adds the struct ``into`` (replacing a column of that name) with ``n_words``,
    ``n_hit``, the ``items`` found as text in ascending order, and the ``spans`` to
    remove as byte ranges of the UTF-8 text.  Null, empty and wordless texts have no
    words and no hits; rows are judged one by one, repeated or not.  A null
    ``item_id`` marks words but is not listed.

    At most about ``block`` windows are sent to the executors at a time.  A larger
    benchmark is searched in several blocks, with the findings written in between.
    """
    small_batches(docs.sparkSession)
    windows = settle(benchmark_windows(benchmark, window), "benchmark-windows")
    blocks = 1 + windows.count() // block
    part = F.pmod(F.xxhash64("hash", "item"), F.lit(blocks))
    found = docs.withColumn(into, F.lit(None).cast(HITS))
    for i in range(blocks):
        table = windows.where(part == i).toArrow()
        if i:
            found = settle(found, "benchmark-hits")
        if table.num_rows or not i:
            search = _searcher(docs.sparkSession.sparkContext.broadcast(_Known(table)))
            found = found.withColumn(into, search("text", into))
    return found


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the byte ranges ``spans``, which are in order and apart from each other."""
    data = text.cast("binary")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["stop"]))
    stops = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length(data).cast("long")))
    pieces = F.zip_with(starts, stops, lambda a, b: F.substring(data, (a + 1).cast("int"), (b - a).cast("int")).cast("string"))
    return F.when(F.size(spans) == 0, text).otherwise(F.array_join(pieces, ""))


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10, most: float = 0.5) -> DataFrame:
    """Remove benchmark passages from texts, and documents that mostly consist of them.

    A document of which more than the share ``most`` of words is hit goes; the others
    lose just the hit passages and keep everything else to the letter.  The columns
    are those of ``docs``.
    """
    hits = "_benchmark_hits"
    found = find_benchmark_passages(docs, benchmark, window, hits)
    kept = found.where(F.col(hits)["n_hit"] <= most * F.col(hits)["n_words"])
    return kept.withColumn("text", without_spans(F.col("text"), F.col(hits)["spans"])).select(docs.columns)
