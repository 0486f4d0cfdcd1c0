"""Written intermediate tables of the multi-step operators."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from rillet.session import work_path


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in Arrow batches of 4 MB instead of Spark's default of 64 MB.

    Each running task holds a few batches outside the heap.  The setting stays
    with the session; a value that the user chose is left alone.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key) == "67108864b":
        spark.conf.set(key, "4m")


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage, so that a lost executor costs one step and not the
    whole job.  Shuffle files of finished steps stay on the executors' disks
    until the JVM notices that nothing refers to them; collecting garbage here
    frees them before the next step fills its own.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    schema = df.schema
    del df
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(schema).parquet(path)
