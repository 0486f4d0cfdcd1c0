"""A user-supplied source plugged into Spark through the Python data source API.

``TableRowsSource`` reads a Parquet file or folder with pyarrow.  Every row
group becomes one input partition, so the read is spread over the executors
and each task streams Arrow record batches straight into Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SOURCE_NAME = "rillet_table_rows"


def _spark_type(t: pa.DataType) -> str:
    """Spark SQL type name of a flat Arrow type."""
    if pa.types.is_int64(t):
        return "bigint"
    if pa.types.is_int32(t):
        return "int"
    if pa.types.is_int16(t):
        return "smallint"
    if pa.types.is_int8(t):
        return "tinyint"
    if pa.types.is_floating(t):
        return "double" if t.bit_width == 64 else "float"
    if pa.types.is_boolean(t):
        return "boolean"
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return "string"
    if pa.types.is_binary(t) or pa.types.is_large_binary(t):
        return "binary"
    if pa.types.is_timestamp(t):
        return "timestamp" if t.tz is not None else "timestamp_ntz"
    if pa.types.is_date32(t):
        return "date"
    raise TypeError(f"unsupported column type {t}")


class RowGroupPartition(InputPartition):
    def __init__(self, path: str, row_group: int):
        super().__init__((path, row_group))
        self.path = path
        self.row_group = row_group


class TableRowsReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path = path
        self.columns = columns

    def partitions(self) -> list[InputPartition]:
        import pyarrow.dataset as ds

        parts = []
        for fragment in ds.dataset(self.path, format="parquet").get_fragments():
            for rg in range(fragment.metadata.num_row_groups):
                parts.append(RowGroupPartition(fragment.path, rg))
        return parts

    def read(self, partition: RowGroupPartition) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq

        f = pq.ParquetFile(partition.path)
        table = f.read_row_group(partition.row_group, columns=self.columns)
        for batch in table.to_batches():
            arrays = [
                batch.column(i).cast(pa.timestamp("us", tz=batch.schema.field(i).type.tz))
                if pa.types.is_timestamp(batch.schema.field(i).type) else batch.column(i)
                for i in range(batch.num_columns)
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=batch.schema.names)


class TableRowsSource(DataSource):
    """Reads the Parquet table named by the ``path`` option, row group by row group."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def _arrow_schema(self) -> pa.Schema:
        import pyarrow.dataset as ds

        return ds.dataset(self.options["path"], format="parquet").schema

    def schema(self) -> str:
        return ", ".join(f"`{f.name}` {_spark_type(f.type)}" for f in self._arrow_schema())

    def reader(self, schema) -> DataSourceReader:
        return TableRowsReader(self.options["path"], [f.name for f in schema.fields])


def register_table_rows_source(spark: SparkSession) -> str:
    """Register the source with the session and return its format name."""
    spark.dataSource.register(TableRowsSource)
    return SOURCE_NAME
