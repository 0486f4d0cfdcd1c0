"""Removal of passages that an earlier document already has, by seeds and window hashes.

Every window of ``window`` words has a seed: its run of ``seed`` words with the
smallest hash.  Neighbouring windows mostly share a seed, so a text has far
fewer seeds than words, and equal windows have equal seeds.  Seeds that several
documents have only select the windows to compare.  Matches are not extended
from them word by word: a window is repeated when an earlier document has one
with the same 64-bit hash, and every word that such a window covers is removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.storage import settle, small_batches
from rillet.llm.words import SMALL_SLICE, grams, list_column, text_slices, utf8_texts, word_hashes


def _least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each ``width`` neighbouring hashes is, by their upper halves.

    Takes memory for a few arrays as long as ``hashes``, whatever the width.
    """
    low = np.uint64(0xFFFFFFFF)
    ranked = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
    count = len(hashes) - width + 1
    least = ranked[:count].copy()
    for i in range(1, width):
        np.minimum(least, ranked[i : i + count], out=least)
    return (least & low).astype(np.int64)


def _seeded(hashes: np.ndarray, offsets: np.ndarray, window: int, seed: int):
    """Window starts, the text each belongs to, its seed's position and its seed's hash."""
    owners = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(np.arange(len(hashes)) + window <= offsets[1:][owners])
    seeds = grams(hashes, seed)
    if not len(starts):
        return starts, owners[:0], starts, seeds[:0]
    places = _least_places(seeds, window - seed + 1)[starts]
    return starts, owners[starts], places, seeds[places]


def _seeds(docs: DataFrame, window: int, seed: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SMALL_SLICE):
            hashes, offsets = word_hashes(utf8_texts(batch["text"]))
            _, owners, places, keys = _seeded(hashes, offsets, window, seed)
            new = np.ones(len(places), bool)
            new[1:] = places[1:] != places[:-1]
            digests = [
                hashlib.blake2b(hashes[a:b].tobytes(), digest_size=16).digest()
                for a, b in zip(offsets[:-1], offsets[1:])
            ]
            bounds = np.searchsorted(owners[new], np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(offsets)), pa.array(digests, pa.binary()), list_column(keys[new], bounds)],
                ["doc_id", "n_words", "digest", "seeds"],
            )

    return docs.mapInArrow(run, "doc_id long, n_words long, digest binary, seeds array<long>")


def _windows(docs: DataFrame, window: int, seed: int) -> DataFrame:
    """Start and hash of every window whose seed is in the row's ``shared`` list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SMALL_SLICE):
            hashes, offsets = word_hashes(utf8_texts(batch["text"]))
            starts, owners, _, keys = _seeded(hashes, offsets, window, seed)
            bounds = np.searchsorted(owners, np.arange(batch.num_rows + 1))
            keep = np.zeros(len(starts), bool)
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                keep[a:b] = np.isin(keys[a:b].view(np.int64), batch["shared"][i].values.to_numpy())
            bounds = np.searchsorted(owners[keep], np.arange(batch.num_rows + 1))
            at = (starts - offsets[:-1][owners])[keep].astype(np.int32) if len(starts) else starts.astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], list_column(at, bounds), list_column(grams(hashes, window)[starts[keep]], bounds)],
                ["doc_id", "starts", "hashes"],
            )

    return docs.mapInArrow(run, "doc_id long, starts array<int>, hashes array<long>")


def repeated_windows(docs: DataFrame, window: int, seed: int = 5) -> DataFrame:
    """Where each document repeats a window of a document with a smaller id.

    Returns ``doc_id, whole, starts`` for the documents that do: the word
    positions of those windows, or ``whole`` for a copy of a whole earlier
    document, which needs no list.
    """
    small_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    seeded = settle(_seeds(docs, window, seed).where(F.col("n_words") >= window), "seeds")
    firsts = seeded.groupBy("digest").agg(F.min("doc_id").alias("first"))
    placed = seeded.join(firsts, "digest")
    copies = placed.where("doc_id > first").select("doc_id", F.lit(True).alias("whole"), F.lit(None).cast("array<int>").alias("starts"))

    entries = placed.where("doc_id = first").select("doc_id", F.explode("seeds").alias("key"))
    shared = entries.groupBy("key").agg(F.min("doc_id").alias("p"), F.max("doc_id").alias("q")).where("p < q").select("key")
    shared = settle(shared, "shared-keys")
    lists = settle(entries.join(shared, "key").groupBy("doc_id").agg(F.collect_set("key").alias("shared")), "shared-seeds")

    found = settle(_windows(docs.join(lists, "doc_id"), window, seed), "windows")
    rows = found.select("doc_id", F.explode(F.arrays_zip("starts", "hashes")).alias("w")).select("doc_id", "w.starts", "w.hashes")
    first = rows.groupBy("hashes").agg(F.min("doc_id").alias("p"), F.max("doc_id").alias("q")).where("p < q")
    repeats = rows.join(first, "hashes").where("doc_id > p").groupBy("doc_id").agg(F.collect_list("starts").alias("starts"))
    return settle(copies.union(repeats.select("doc_id", F.lit(False), "starts")), "repeats")


def _spans(text: bytes, gone: np.ndarray) -> list[tuple[int, int]]:
    """Byte ranges from each run of removed words up to the next word that stays."""
    space = np.isin(np.frombuffer(b" " + text, np.uint8), (32, 9, 10, 11, 12, 13))
    starts = np.append(np.flatnonzero(space[:-1] & ~space[1:]), len(text))
    turns = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False]))))
    return list(zip(starts[turns[::2]].tolist(), starts[turns[1::2]].tolist()))


def _cutter(window: int):
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
    kinds = [("kept", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("spans", pa.list_(span))]

    @F.arrow_udf("kept string, n_words long, n_removed long, spans array<struct<start: long, stop: long>>")
    def cut(texts: pa.Array, whole: pa.Array, starts: pa.Array) -> pa.Array:
        parts = []
        for batch in text_slices([pa.RecordBatch.from_arrays([texts, whole, starts], ["text", "whole", "starts"])], limit=SMALL_SLICE):
            rows = []
            for i, (data, all_words) in enumerate(zip(utf8_texts(batch["text"]), batch["whole"].to_pylist())):
                words, spans = data.split(), []
                count, at = len(words), batch["starts"][i].values
                if all_words or at is not None:
                    edges = np.zeros(count + 1, np.int64)
                    np.add.at(edges, [0] if all_words else at.to_numpy(), 1)
                    np.add.at(edges, [count] if all_words else at.to_numpy() + window, -1)
                    gone = np.cumsum(edges)[:-1] > 0
                    words, spans = [w for w, covered in zip(words, gone) if not covered], _spans(data, gone)
                rows.append((b" ".join(words), count, count - len(words), [{"start": a, "stop": b} for a, b in spans]))
            parts.append(pa.StructArray.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), kinds)], [n for n, _ in kinds]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(kinds))

    # Spark repeats a deterministic function in every filter on its result, with Python workers for each.
    return cut.asNondeterministic()


def remove_repeated_passages(docs: DataFrame, window: int = 50, seed: int = 5, into: str = "passages") -> DataFrame:
    """Remove every word covered by a window that an earlier document also has.

    ``docs`` needs ``doc_id`` and ``text``; other columns are kept as they are.
    Adds the struct ``into`` (replacing a column of that name) with ``kept`` (the words
    that stay, joined by one space), ``n_words``, ``n_removed`` and ``spans``, the byte
    ranges to cut from the UTF-8 text where its white space should stay.  Texts are
    compared as given, not as they are after the removal, so the order of work has no
    influence.  Null and blank texts have no words.  Rows that share a ``doc_id`` count
    as one document and do not repeat each other.
    """
    marks = repeated_windows(docs, window, seed).toDF("_passage_doc", "_passage_whole", "_passage_starts")
    found = docs.drop(into).join(marks, F.col("doc_id") == F.col("_passage_doc"), "left")
    cut = _cutter(window)("text", "_passage_whole", "_passage_starts")
    return found.withColumn(into, cut).drop(*marks.columns)
