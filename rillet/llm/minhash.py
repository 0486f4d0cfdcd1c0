"""Near-duplicate documents by MinHash signatures and a multi-index join.

A document's set holds its distinct word shingles.  Its signature has one
16-bit value for each of ``chunks * width`` hash functions; two sets of Jaccard
similarity s differ in a share 1 - s of them.  The signature is split into
chunks.  By the pigeonhole principle two signatures that differ in fewer than
``2 * chunks`` places have a chunk with at most one difference, so every chunk
is indexed once for each place that may be wrong, with that place left out.
Documents that share an index key are candidates; links are confirmed on the
full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.components import connected_components
from rillet.llm.storage import settle, small_batches
from rillet.llm.words import SMALL_SLICE, grams, list_column, mix, powers, text_slices, utf8_texts, word_hashes

# 64-bit words of a set's parity sketch.
SKETCH = 16


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer than ``size`` words has one shingle, all its words; one
    without words has none.
    """
    hashes, offsets = word_hashes(texts, fold_case=True)
    shingles = grams(hashes, size)
    sets = []
    for start, stop in zip(offsets[:-1], offsets[1:]):
        if stop - start >= size:
            sets.append(np.unique(shingles[start : stop - size + 1]))
        else:
            sets.append(grams(hashes[start:stop], stop - start) if stop > start else hashes[:0])
    return sets


def index_keys(shingles: np.ndarray, chunks: int, width: int) -> np.ndarray:
    """One key per chunk and place left out of it."""
    factors = mix(np.arange(1, chunks * width + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(len(factors), ~np.uint64(0))
    for start in range(0, len(shingles), 4096):
        part = shingles[start : start + 4096]
        np.minimum(least, (factors[:, None] * part).min(axis=1), out=least)
    signature = (mix(least) & np.uint64(0xFFFF)).reshape(chunks, width)
    terms = (signature + np.uint64(1)) * powers(0xD1342543DE82EF95, width + 1)[1:]
    places = np.arange(chunks * width, dtype=np.uint64).reshape(chunks, width)
    return mix((terms.sum(axis=1, keepdims=True, dtype=np.uint64) - terms) ^ mix(places + np.uint64(1))).ravel()


def _signatures(docs: DataFrame, shingle: int, chunks: int, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SMALL_SLICE):
            sets = shingle_sets(utf8_texts(batch["text"]), shingle)
            keys = [index_keys(x, chunks, width) for x in sets if len(x)]
            offsets = np.cumsum([0] + [chunks * width * bool(len(x)) for x in sets])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets], pa.binary()),
                    list_column(np.concatenate(keys) if keys else np.zeros(0, np.uint64), offsets),
                ],
                ["doc_id", "n_shingles", "digest", "keys"],
            )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, digest binary, keys array<long>")


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether each of the hash buckets holds an odd number of shingles, as bits.

    Each shingle that only one of two sets has flips one bit, so the sketches
    of two sets differ in no more bits than the sets differ in shingles.
    """
    odd = np.bincount((shingles & np.uint64(64 * SKETCH - 1)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _sets(docs: DataFrame, shingle: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SMALL_SLICE):
            sets = shingle_sets(utf8_texts(batch["text"]), shingle)
            offsets = np.cumsum([0] + [len(x) for x in sets])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], list_column(np.concatenate(sets), offsets), pa.array([parity_sketch(x) for x in sets])],
                ["id", "shingles", "sketch"],
            )

    return docs.mapInArrow(run, "id long, shingles array<long>, sketch array<long>")


def _typical(sets: DataFrame) -> DataFrame:
    """Size of each set and how many of its shingles no other set has."""
    single = sets.select("id", F.explode("shingles").alias("s")).groupBy("s").agg(F.min("id").alias("id"), F.count("*").alias("n")).where("n = 1")
    return sets.select("id", F.size("shingles").alias("size"), "sketch").join(single.groupBy("id").agg(F.count("*").alias("own")), "id", "left").fillna(0, ["own"])


def _may_link(percent: int) -> Column:
    """Whether sets ``a`` and ``b`` can be similar enough, given their sketches.

    Sets of Jaccard similarity s differ in (1 - s) / (1 + s) of their sizes' sum.
    """
    differing = sum(F.bit_count(F.get("a_sketch", F.lit(i)).bitwiseXOR(F.get("b_sketch", F.lit(i)))) for i in range(SKETCH))
    return (100 + percent) * differing <= (100 - percent) * (F.col("a_size") + F.col("b_size"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    similar = 100 * shared >= percent * (F.size("x") + F.size("y") - shared)
    return pairs.join(left, "a").join(right, "b").where(similar).select("a", "b")


def near_duplicates(
    docs: DataFrame, percent: int = 80, shingle: int = 5, chunks: int = 6, width: int = 5
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, n_shingles, component_id, kept`` for each row, where
    ``component_id`` is the smallest id reachable over links and ``kept`` marks
    the document that has it.  Null, empty and blank texts have no shingles and
    link with nothing.

    Documents with equal sets form a class and only its smallest id goes on.
    Candidates with too many shingles that no other has drop out, and sketches of
    the sets rule out most pairs without a comparison.  Within an index
    bucket every class is first compared with the most typical one, the hub,
    which connects large groups with few comparisons.  After that only pairs of
    a bucket that are not yet connected are compared.
    """
    small_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    signed = settle(_signatures(docs, shingle, chunks, width), "signatures")
    classes = signed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"))
    firsts = classes.select(F.col("first").alias("doc_id"))
    entries = signed.join(firsts, "doc_id", "left_semi").select(F.col("doc_id").alias("id"), F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.min("id").alias("p"), F.max("id").alias("q")).where("p < q").select("key")
    members = settle(entries.join(shared, "key"), "bucket-members")

    ids = members.select(F.col("id").alias("doc_id")).distinct()
    sets = settle(_sets(docs.join(ids, "doc_id", "left_semi"), shingle), "shingle-sets")
    typical = settle(_typical(sets).where(100 * (F.col("size") - F.col("own")) >= percent * F.col("size")), "typical")
    members = settle(members.join(typical, "id").select("key", "id", F.col("size").alias("b_size"), F.col("sketch").alias("b_sketch"), (F.col("own") / F.col("size")).alias("rare")), "bucket-members")
    hubs = members.groupBy("key").agg(F.min(F.struct("rare", "id", "b_size", "b_sketch")).alias("h")).select(
        "key", F.col("h.id").alias("hub"), F.col("h.b_size").alias("a_size"), F.col("h.b_sketch").alias("a_sketch")
    )
    to_hubs = members.join(hubs, "key").where("id <> hub").where(_may_link(percent)).select(
        F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")
    )
    to_hubs = settle(to_hubs.distinct(), "hub-pairs")
    links = settle(_confirmed(to_hubs, sets, percent), "hub-links")

    groups = connected_components(links)
    placed = members.join(groups, "id", "left").withColumn("part", F.coalesce("component_id", "id")).drop("component_id")
    mixed = placed.groupBy("key").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p < q").select("key")
    placed = settle(placed.join(mixed, "key", "left_semi").select("id", "key", "b_size", "b_sketch", "part"), "unconnected-members")
    one, other = placed.toDF("id", "key", "a_size", "a_sketch", "part"), placed.toDF("id_b", "key_b", "b_size", "b_sketch", "part_b")
    open_pairs = (F.col("key") == F.col("key_b")) & (F.col("part") < F.col("part_b")) & _may_link(percent)
    rest = one.join(other, open_pairs).select(F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b")).distinct()
    links = links.union(settle(_confirmed(rest.join(to_hubs, ["a", "b"], "left_anti"), sets, percent), "cross-links"))

    groups = connected_components(links)
    by_class = classes.join(groups, F.col("first") == F.col("id"), "left").select("digest", F.coalesce("component_id", "first").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return signed.join(by_class, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )
