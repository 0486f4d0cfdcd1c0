"""Languages of a document as a mixture, inferred by expectation maximisation.

Each language has a distribution of byte trigrams.  The words of a document are
drawn from a mixture of languages; its proportions follow from the words'
likelihoods by expectation maximisation.  Which languages take part is chosen
by the likelihood less a penalty for each further language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.storage import small_batches
from rillet.llm.words import SMALL_SLICE, text_slices, utf8_texts

_FEATURES = 1 << 16
_BLOCK_WORDS = 1 << 15
# Bytes as the model sees them: small letters and bytes of other scripts; all else is a space.
_LETTERS = np.full(256, 32, np.uint32)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_chances: np.ndarray  # one row per trigram bucket, one column per language


def _trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all texts, each after a space, and a bucket for each trigram."""
    data = _LETTERS[np.frombuffer(b" " + b" ".join(texts) + b"  ", np.uint8)]
    packed = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    return data, packed * np.uint32(0x9E3779B1) >> np.uint32(16)


def fit(docs: DataFrame, sample: int = 4000) -> LanguageModel:
    """Learn trigram distributions from ``docs(doc_id, text, lang)``.

    Uses about ``sample`` documents of each language, chosen by a hash of their
    ids, with their whole texts; rows without text or language are left out.
    The driver receives sums per language and bucket only.
    """
    small_batches(docs.sparkSession)
    labelled = docs.where("lang is not null and text is not null")
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("languages")), F.lit(1_000_000)) * F.col("n") < 1_000_000 * sample
    chosen = labelled.join(F.broadcast(counts), "lang").where(chance).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in text_slices(batches, limit=SMALL_SLICE):
            for lang, text in zip(batch["lang"].to_pylist(), utf8_texts(batch["text"])):
                found = np.bincount(_trigrams([text])[1], minlength=_FEATURES)
                sums[lang] = sums.get(lang, 0) + found
        for lang, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(total[at])], ["lang", "bucket", "n"])

    rows = chosen.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    table = np.full((_FEATURES, max(1, len(languages))), 0.5)
    for i, lang in enumerate(languages):
        own = rows[rows["lang"] == lang]
        table[own["bucket"], i] += own["n"]
    logs = np.log(table / table.sum(axis=0))
    blank = _trigrams([b""])[1][0]
    logs[blank] = 0
    return LanguageModel(languages, logs.astype(np.float32))


def mixtures(texts: list[bytes], model: LanguageModel, penalty: float, rounds: int = 6) -> np.ndarray:
    """Proportions of the languages in each text; all zero in a text without words."""
    out = np.zeros((len(texts), len(model.languages)))
    data, buckets = _trigrams(texts)
    starts = np.flatnonzero((data[:-2] == 32) & (data[1:-1] != 32))
    if not len(starts) or not model.languages:
        return out
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, bounds))
    some = np.flatnonzero(counts)
    counts = counts[some]
    first = np.cumsum(counts) - counts
    likely = np.empty((len(starts), len(model.languages)), np.float32)
    for i in range(0, len(starts), _BLOCK_WORDS):
        own = starts[i : i + _BLOCK_WORDS]
        stop = starts[i + _BLOCK_WORDS] if i + _BLOCK_WORDS < len(starts) else len(buckets)
        likely[i : i + _BLOCK_WORDS] = np.add.reduceat(model.log_chances[buckets[own[0] : stop]], own - own[0], axis=0)
    likely = np.exp(np.maximum(likely - likely.max(axis=1, keepdims=True), -30))

    def refine(shares: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(rounds):
            parts = likely * np.repeat(shares, counts, axis=0)
            total = parts.sum(axis=1, keepdims=True)
            shares = np.add.reduceat(parts / total, first, axis=0) / counts[:, None]
        return shares, np.add.reduceat(np.log(total[:, 0]), first)

    full, _ = refine(np.full((len(some), len(model.languages)), 1 / len(model.languages), np.float32), rounds)
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    best, chosen = np.full(len(some), -np.inf), full
    for size in range(1, len(model.languages) + 1):
        shares = np.where(rank < size, full + np.float32(1e-6), 0)
        shares, fit_of = refine(shares / shares.sum(axis=1, keepdims=True), 2)
        value = fit_of - penalty * (size - 1) * np.log1p(counts)
        chosen = np.where((value > best)[:, None], shares, chosen)
        if not (value > best).any():
            break
        best = np.maximum(best, value)
    out[some] = chosen
    return out


def language_shares(text: Column, model: LanguageModel, penalty: float = 2.0) -> Column:
    """The languages of ``text``, the largest first: ``array<struct<lang, share>>``.

    Empty for null and for texts without any letter.  The whole text counts.
    """

    @F.arrow_udf("array<struct<lang:string,share:double>>")
    def infer(column: pa.Array) -> pa.Array:
        rows = []
        for part in text_slices([pa.RecordBatch.from_arrays([column], ["text"])], limit=SMALL_SLICE):
            texts = part["text"].to_pylist()
            shares = mixtures(utf8_texts(part["text"]), model, penalty)
            for text, row in zip(texts, shares):
                if not any(map(str.isalpha, text or "")):
                    rows.append([])
                    continue
                order = np.argsort(-row, kind="stable")
                rows.append([{"lang": model.languages[i], "share": min(1.0, float(row[i]))} for i in order if row[i] > 0 or i == order[0]])
        return pa.array(rows, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))

    return infer(text)
