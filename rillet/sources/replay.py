"""Stored tables played back as files that arrive one after another."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.ordered import even_cuts, with_bucket
from rillet.session import work_path

# Small enough that the one file of a micro-batch is read by many tasks.
ROW_GROUP_BYTES = 4 * 1024 * 1024


def replay(table: DataFrame, order_col: str, folder: str, least: int = 4, rows_per_file: int = 1_000_000) -> Iterator[int]:
    """Write ``table`` to ``folder`` in the order of a number column, one file after another.

    Each file holds the next stretch of rows, at most about ``rows_per_file`` of them;
    there are ``least`` files or more.  A stream that takes one file per micro-batch
    sees the rows in order.  Yields the number of each file once it is there, so that
    the caller may run its stream in between.  The table is first split into its
    stretches in one pass, so no file needs another scan of the whole table.
    """
    spark = table.sparkSession
    files = max(least, -(-table.count() // rows_per_file))
    cuts = even_cuts(table, order_col, files)
    staged = work_path(spark, "stretches")
    numbered = with_bucket(table, order_col, cuts, "_stretch").withColumn("_stretch", F.col("_stretch").cast("int"))
    numbered.repartitionByRange(order_col).write.partitionBy("_stretch").parquet(staged)
    stretches = spark.read.schema(numbered.schema).parquet(staged)
    for i in range(len(cuts) + 1):
        rows = stretches.where(F.col("_stretch") == i).drop("_stretch").repartition(1).sortWithinPartitions(order_col)
        rows.write.mode("append").option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)
        yield i


def stream_files(spark: SparkSession, folder: str, like: DataFrame, files_per_batch: int = 1) -> DataFrame:
    """The Parquet files of ``folder`` with the columns of ``like``, oldest first."""
    reader = spark.readStream.schema(like.schema).option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)
