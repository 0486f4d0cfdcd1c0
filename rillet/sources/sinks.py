"""Sinks with per-partition side effects, text files and catalog tables.

``foreach_partition_write`` runs a user writer on the executors: the writer
is opened once per partition, receives the partition's rows as Arrow record
batches (the fast path; ``process`` per row is also supported), and is
closed with the error, if any.  ``FileStoreWriter`` is a ready-made writer
that stores each partition as one Parquet file through ``pyarrow.fs``, so
the store may be any file system pyarrow reaches; a retried task replaces
its partition's file, so the store never holds a partition twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class PartitionWriter:
    """Writer interface: ``open``, then ``write_batch`` or ``process``, then ``close``.

    It matches Spark's streaming ``foreach`` writer (``open(partition_id,
    epoch_id)``, ``process(row)``, ``close(error)``), so one class serves
    batch and streaming sinks.
    """

    def open(self, partition_id: int, epoch_id: int) -> bool:
        return True

    def process(self, row) -> None:
        raise NotImplementedError

    def write_batch(self, batch: pa.RecordBatch) -> None:
        for row in batch.to_pylist():
            self.process(row)

    def close(self, error: BaseException | None) -> None:
        return None


class FileStoreWriter(PartitionWriter):
    """Stores each partition as ``part-<id>.parquet`` under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._writer = None
        self._stream = None
        self._fs = None
        self._tmp = None
        self._final = None
        self._schema = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        import uuid

        import pyarrow.fs as pafs

        self._fs, base = pafs.FileSystem.from_uri(self.root)
        self._fs.create_dir(base, recursive=True)
        self._final = f"{base}/part-{epoch_id:05d}-{partition_id:05d}.parquet"
        self._tmp = f"{base}/.tmp-{partition_id:05d}-{uuid.uuid4().hex}"
        return True

    def write_batch(self, batch: pa.RecordBatch) -> None:
        import pyarrow.parquet as pq

        if self._writer is None:
            self._schema = batch.schema
            self._stream = self._fs.open_output_stream(self._tmp)
            self._writer = pq.ParquetWriter(self._stream, batch.schema)
        self._writer.write_batch(batch)

    def process(self, row) -> None:
        d = row.asDict() if hasattr(row, "asDict") else dict(row)
        self.write_batch(pa.RecordBatch.from_pylist([d]))

    def close(self, error: BaseException | None) -> None:
        if self._writer is not None:
            self._writer.close()
            self._stream.close()  # an object store has the file only from here on
            if error is None:
                self._fs.move(self._tmp, self._final)
            else:
                self._fs.delete_file(self._tmp)

    @staticmethod
    def read(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
        return spark.read.schema(schema).option("pathGlobFilter", "part-*.parquet").parquet(root)


def foreach_partition_write(df: DataFrame, writer: PartitionWriter, epoch_id: int = 0) -> int:
    """Run ``writer`` over every partition of ``df`` on the executors.

    Returns the number of rows written; only one small status row per
    partition comes back to the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        writer.open(pid, epoch_id)
        rows = 0
        try:
            for batch in batches:
                if batch.num_rows:
                    writer.write_batch(batch)
                    rows += batch.num_rows
        except BaseException as err:
            writer.close(err)
            raise
        writer.close(None)
        yield pa.RecordBatch.from_pydict({"rows": [rows]})

    status = df.mapInArrow(run, "rows long")
    return int(status.agg(F.sum("rows")).first()[0] or 0)


def write_single_text_file(df: DataFrame, col: str, path: str) -> None:
    """Write one text column as exactly one file of ``\\n``-ended lines.

    The work upstream stays parallel; only the final write runs as one task.
    """
    df.select(col).repartition(1).write.mode("overwrite").option("lineSep", "\n").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per ``\\n``-ended line (a carriage return
    inside a line stays in the line)."""
    return spark.read.option("lineSep", "\n").text(path)


def replace_catalog_table(df: DataFrame, name: str) -> DataFrame:
    """Save ``df`` as the named catalog table, replacing it, and read it back by name."""
    df.write.mode("overwrite").saveAsTable(name)
    return df.sparkSession.table(name)
