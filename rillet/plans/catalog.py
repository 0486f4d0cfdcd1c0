"""Catalog and source jobs: schema listing and a user-supplied source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.session import use_utc
from rillet.sources.custom import register_table_rows_source
from rillet.sources.tables import WORKLOAD_TABLES, read_table, table_path

SCHEMA_COLUMNS = "table_name string, pos int, column_name string, data_type string"


def table_schema_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns and SQL types of every workload table, as read.

    Only the schemas (footer metadata) are read; the listing is a handful
    of rows per table.
    """
    use_utc(spark)
    rows = []
    for name in WORKLOAD_TABLES:
        for pos, field in enumerate(read_table(spark, tables_dir, name).schema.fields, start=1):
            rows.append((name, pos, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, SCHEMA_COLUMNS)


def custom_source_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word tuples read through a user-supplied Python data source.

    The source splits the table's Parquet file into row groups, one input
    partition each, and reads them as Arrow batches on the executors.
    """
    use_utc(spark)
    fmt = register_table_rows_source(spark)
    return spark.read.format(fmt).option("path", table_path(tables_dir, "word_ticks")).load()
