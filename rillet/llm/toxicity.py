"""Toxicity scores from boosted trees over dense features of the text.

A lexicon of words that mark toxic documents is learnt from labelled ones.  The
features are densities: of lexicon words, of those near a second-person
pronoun, of disguised ones, and of capitals and punctuation.  An isotonic
regression turns the trees' output into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log, log1p

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.storage import settle
from rillet.llm.words import text_slices

SECOND_PERSON = frozenset(
    "you your yours yourself u du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros".split()
)
_EDGES = ".,;:!?\"'()[]{}<>*_-…«»¿¡"
_DISGUISED = re.compile(r"(?<!\S)[^\W\d_]+[0-9@$*!|._-]+[^\W\d_][^\s]*")
_PLAIN = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "@": "a", "$": "s", "!": "i", "|": "l", "*": None, ".": None, "_": None, "-": None})
_CAPITALS = bytes(range(65, 91))
_SHOUTED = re.compile(r"\b[A-Z]{3,}\b")
_NEAR = 4


@dataclass
class ToxicityModel:
    share: float  # of toxic documents among the labelled ones
    lexicon: dict[str, float] = field(default_factory=dict)
    trees: GBTClassificationModel | None = None
    steps: IsotonicRegressionModel | None = None


def plain_words(text: str) -> list[str]:
    return [w.strip(_EDGES) for w in text.lower().split()]


def features(text: str, lexicon: dict[str, float]) -> list[float]:
    words = plain_words(text)
    hits = [i for i, w in enumerate(words) if w in lexicon]
    count = len(words) or 1
    addressed = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - _NEAR) : i + _NEAR + 1]) for i in hits)
    disguised = [w.lower().translate(_PLAIN) for w in _DISGUISED.findall(text)]
    data = text.encode()
    length = len(data) or 1
    return [
        len(hits) / count,
        log1p(len(hits)),
        len({words[i] for i in hits}),
        sum(lexicon[words[i]] for i in hits) / count,
        max((lexicon[words[i]] for i in hits), default=0.0),
        addressed / count,
        sum(w in lexicon for w in disguised) / count,
        len(disguised) / count,
        (len(data) - len(data.translate(None, _CAPITALS))) / length,
        len(_SHOUTED.findall(text)) / count,
        (text.count("!") + text.count("?")) / count,
        log(count),
    ]


def _feature_column(text: Column, lexicon: dict[str, float]) -> Column:
    @F.arrow_udf("array<double>")
    def measure(column: pa.Array) -> pa.Array:
        return pa.array([features(x.as_py() or "", lexicon) for x in column], pa.list_(pa.float64()))

    return array_to_vector(measure(text))


def learn_lexicon(labelled: DataFrame, size: int, least: int = 3) -> dict[str, float]:
    """The ``size`` words that set toxic documents apart most surely, with their log-odds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            seen: tuple[Counter, Counter] = Counter(), Counter()
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                seen[int(label)].update(set(plain_words(text or "")))
            words = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in seen)], ["word", "clean", "toxic"])

    totals = {bool(r.label): r["count"] for r in labelled.groupBy("label").count().collect()}
    clean, toxic = totals.get(False, 0) + 1, totals.get(True, 0) + 1
    words = labelled.select("text", "label").mapInArrow(count, "word string, clean long, toxic long").groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    p, q = F.col("toxic") / toxic, F.col("clean") / clean
    mean = (F.col("toxic") + F.col("clean")) / (toxic + clean)
    surely = (p - q) / F.sqrt(mean * (1 - mean) * (1 / toxic + 1 / clean) + 1e-12)
    odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    best = words.where((F.col("toxic") >= least) & (F.col("word") != "")).select("word", odds.alias("odds"), surely.alias("surely")).where("surely > 4 and odds > 0.5")
    return {r.word: r.odds for r in best.orderBy(F.desc("surely"), "word").limit(size).collect()}


def fit(docs: DataFrame, labels: DataFrame, sample: int = 24_000, lexicon_size: int = 500) -> ToxicityModel:
    """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, label)``, label 0 or 1.

    Uses about ``sample`` labelled documents, chosen by a hash of their ids:
    two fifths for the lexicon, two fifths for the trees and the rest for the
    calibration.  Each label is drawn and dealt by itself; a rare one is drawn
    more often and weighs less.  Fewer than four documents of a label serve all
    three purposes.  Rows with a null label are left out.  With one kind of
    label only, every score is that kind's.
    """
    labels = labels.where("label is not null").join(docs.select("doc_id"), "doc_id", "left_semi").select("doc_id", F.col("label").cast("double").alias("label"))
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    total = sum(counts.values())
    share = counts.get(1.0, 0) / max(1, total)
    if len(counts) < 2:
        return ToxicityModel(share)
    drawn = {x: min(n, max(sample * n // total, sample // 10)) for x, n in counts.items()}
    proportional = min(1.0, sample / total)
    toxic = F.col("label") == 1
    chance = F.when(toxic, drawn[1.0] / counts[1.0]).otherwise(drawn[0.0] / counts[0.0])
    dealt = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1_000_000))
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("doc_id", F.lit("part")), "doc_id"))
    few = F.when(toxic, counts[1.0] < 4).otherwise(counts[0.0] < 4)
    chosen = labels.where(dealt < 1_000_000 * chance).select(
        "doc_id", "label", (F.lit(proportional) / chance).alias("weight"), (place % 5).alias("part"), few.alias("few")
    )
    rows = settle(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-texts")
    parts = [rows.where(F.col("few") | F.col("part").isin(own)) for own in ([0, 1], [2, 3], [4])]
    lexicon = learn_lexicon(parts[0], lexicon_size)
    measured = [settle(p.select("label", "weight", _feature_column(F.col("text"), lexicon).alias("features")), "features") for p in parts[1:]]
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=3, weightCol="weight").fit(measured[0])
    steps = IsotonicRegression(featuresCol="raw", weightCol="weight").fit(_raw(trees, measured[1]))
    return ToxicityModel(share, lexicon, trees, steps)


def _raw(trees: GBTClassificationModel, measured: DataFrame) -> DataFrame:
    return trees.transform(measured).withColumn("raw", vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction")


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for each row; null counts as an empty text."""
    if model.trees is None:
        return docs.select("doc_id", F.lit(float(model.share)).alias("score"))
    measured = docs.select("doc_id", _feature_column(F.col("text"), model.lexicon).alias("features"))
    scored = model.steps.transform(_raw(model.trees, measured))
    # The calibration is a step function; a trace of the raw value keeps the order within a step.
    return scored.select("doc_id", (0.99 * F.col("prediction") + 0.01 * F.col("raw")).alias("score"))
