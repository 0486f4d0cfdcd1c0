"""Preparation of a training corpus: from raw documents to packed sequences.

Each stage takes the documents that the one before kept, as a DataFrame with
the columns of the table ``documents``, and the folder of all tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import languages, minhash, mixing, packing, queries, substrings
from rillet.llm.decontamination import without_spans
from rillet.llm.storage import settle
from rillet.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language, such as those that have no letters.

    A document may mix any number of languages.  One in a language that the
    table has no labels for counts as the most similar known ones and stays.
    """
    model = languages.fit(docs)
    return docs.where(F.size(languages.language_shares(F.col("text"), model)) > 0)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    kept = minhash.near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document has.

    Everything else stays to the letter, line breaks and indentation included.
    Documents of which no word stays are dropped.
    """
    found = substrings.remove_repeated_passages(docs, window=50, into="_passages")
    cut, spans = F.col("_passages.n_removed") > 0, F.col("_passages.spans")
    text = F.when(cut, without_spans(F.col("text"), spans)).otherwise(F.col("text"))
    n_chars = F.when(cut, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    kept = found.where("_passages.n_removed = 0 or _passages.n_removed < _passages.n_words")
    return kept.withColumn("text", text).withColumn("n_chars", n_chars).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their weights."""
    sized = docs.select("doc_id", queries.word_count(F.col("text")).alias("size"), F.array("source").alias("sources"))
    taken = mixing.mix_sources(sized).where("copies > 0").select("doc_id", F.array_repeat(F.lit(0), F.col("copies").cast("int")).alias("_copies"))
    return docs.join(taken, "doc_id").withColumn("_copy", F.explode("_copies")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    return packing.pack(docs, queries.byte_pair_ranks(), queries.added_tokens())


STAGES = [
    ("language ID", identify_language),
    ("MinHash near-dedup", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("mixing sources", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each to the written result of the last."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
