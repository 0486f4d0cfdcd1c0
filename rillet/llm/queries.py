"""The operators applied to the tables of a folder, one function for each job."""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import decontamination, languages, minhash, mixing, multi_index, packing, substrings, suffixes, toxicity, url_templates, vantage
from rillet.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def for_learning(doc_id: Column) -> Column:
    """True for three quarters of the documents; the rest is held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 != 2


def byte_pair_ranks(folder: str | None = None) -> bytes:
    """The byte-pair vocabulary in ``folder``, by default that of TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def added_tokens(folder: str | None = None) -> dict[str, int]:
    """The tokens that the tokenizer in ``folder`` has besides its byte-pair vocabulary."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose sets of 3-word shingles overlap by 85% or more."""
    return minhash.near_duplicates(read_table(spark, tables_dir, "documents"), percent=85, shingle=3)


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove words in 13-word windows that an earlier document already has."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = substrings.remove_repeated_passages(docs, window=13).select("doc_id", "passages.*")
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of each document, learnt from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = languages.fit(docs.where(for_learning(F.col("doc_id"))))
    found = docs.select("doc_id", languages.language_shares(F.col("text"), model).alias("found"))
    top = F.try_element_at("found", F.lit(1))
    return found.select(
        "doc_id",
        (~for_learning(F.col("doc_id"))).alias("held_out"),
        F.coalesce(top["lang"], F.lit("und")).alias("lang_pred"),
        F.coalesce(top["share"], F.lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the documents' sources with weights 5, 2 and 1, each at most three times."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", word_count(F.col("text")).alias("size"), F.array("source").alias("sources"))
    mixed = mixing.mix_sources(docs).withColumn("source", F.col("sources")[0])
    sizes = {r["source"]: r["size"] for r in mixed.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = mixing.source_targets(sizes, (5, 2, 1), 3)
    table = spark.createDataFrame([(s, sizes[s], float(targets[s])) for s in sizes], "name string, source_size long, target double")
    return mixed.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), byte_pair_ranks(), added_tokens())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def vector_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link all vectors with a cosine of 0.9 or more."""
    return multi_index.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), threshold=0.9)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest inner products of every 20th vector with all others."""
    return vantage.nearest_by_product(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, count=20)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by rule or by its URL's template."""
    judged = url_templates.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "template")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labels of three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit(docs, labels.where(for_learning(F.col("doc_id"))))
    scored = toxicity.toxicity_scores(docs, model)
    return scored.select(
        "doc_id", (~for_learning(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def repeated_string_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every byte of a 400-byte string that occurs more than once."""
    found = suffixes.remove_repeated_strings(read_table(spark, tables_dir, "documents"), length=400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with passages of 10 or more words that a benchmark item has."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"), window=10)
    hits = found.select("doc_id", "benchmark_hits.*")
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
