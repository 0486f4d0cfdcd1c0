"""Line-oriented text sources: files in batch, folders and feeds as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import is_blank


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of the files: ``value`` and the ``file_name`` it came from.

    Lines end at ``\\n``; a carriage return before it stays in the line.
    """
    df = spark.read.option("lineSep", "\n").text(paths)
    return df.select("value", F.col("_metadata.file_path").alias("file_name"))


def write_lines(lines: DataFrame, folder: str, part_col: str | None = None) -> None:
    """Write ``value`` as text files, a line feed after each; ``part_col`` gets files of its own."""
    columns = ["value"] if part_col is None else ["value", part_col]
    writer = lines.select(*columns).write.option("lineSep", "\n")
    (writer if part_col is None else writer.partitionBy(part_col)).text(folder)


def read_parted_lines(spark: SparkSession, folder: str, part_col: str) -> DataFrame:
    """One row per line of files split by ``part_col``, as text.

    Lines end at a line feed, a carriage return or both together.
    """
    if part_col not in spark.read.text(folder).columns:  # no files, so no parts
        return spark.createDataFrame([], f"value string, {part_col} string")
    lines = spark.read.schema(f"value string, {part_col} string").text(folder)
    return lines.fillna("", [part_col])  # an empty name has no folder name of its own


def stream_lines(
    spark: SparkSession,
    source_dir: str,
    max_files_per_trigger: int = 1,
    skip_blank: bool = True,
) -> DataFrame:
    """New text files of a folder as a stream of lines, a bounded number of
    files per micro-batch; blank lines are skipped unless asked otherwise."""
    df = (
        spark.readStream.option("maxFilesPerTrigger", str(max_files_per_trigger))
        .option("lineSep", "\n")
        .text(source_dir)
    )
    df = df.select("value", F.col("_metadata.file_path").alias("file_name"))
    return df.where(~is_blank("value")) if skip_blank else df


def stream_feed(spark: SparkSession, fmt: str, options: dict[str, str]) -> DataFrame:
    """Lines from any streaming source that yields a ``value`` column.

    The transport is an option: ``kafka``, files, or ``socket`` for a quick
    look at a local feed (not fault tolerant, so not for production).
    """
    reader = spark.readStream.format(fmt)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(F.col("value").cast("string").alias("value"))
