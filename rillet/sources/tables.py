"""Readers for the workload tables, one Parquet file (or folder) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The workload's own tables, in the order a schema listing shows them.
WORKLOAD_TABLES = [
    "text_lines",
    "word_ticks",
    "json_events",
    "log_lines",
    "person_lines",
    "route_tuples",
    "row_changes",
    "topic_records",
    "offset_ledger",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch scan of one table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = 100,
) -> DataFrame:
    """Streaming scan of one table, a single file or a folder of part files.

    A file stream wants a folder or a pattern; the pattern here matches just
    the table's own name, whichever of the two it is.  Each micro-batch takes
    at most ``max_files_per_trigger`` files, so a failure repeats a bounded
    amount of work.
    """
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(table_path(tables_dir, name)[:-1] + "[t]")
