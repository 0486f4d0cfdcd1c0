"""Jobs over integer routing tuples ``(tuple_id, f0, f1, f2)``.

Each job is a function of ``(spark, tables_dir)`` returning a DataFrame.
The SQL constants state the same results for DuckDB over the same tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.records import tuple_line
from rillet.operators import aggregates, layout, ordered, relational, routing
from rillet.session import use_utc, work_path
from rillet.sources.tables import read_table


def _tuples(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "route_tuples")


# Route names by first field: 0 goes to zero, 1 to one, anything else
# (null included) to other.
ROUTE_CASES = [(0, "zero"), (1, "one")]
ROUTE_DEFAULT = "other"


def route_by_f0(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split tuples into the zero, one and other routes; each route is written
    to its own output folder and the main output stays empty."""
    df = _tuples(spark, tables_dir)
    route = routing.route_column([(F.col("f0") == v, n) for v, n in ROUTE_CASES], ROUTE_DEFAULT)
    routed = df.select("tuple_id", route.alias("route"), "f0", "f1", "f2")
    path = work_path(spark, "routes")
    routing.write_routes(routed, "route", path)
    return routing.read_routes(routed, "route", path).select("tuple_id", "route", "f0", "f1", "f2")


ROUTES_SQL = """
SELECT tuple_id,
       CASE WHEN f0 = 0 THEN 'zero' WHEN f0 = 1 THEN 'one' ELSE 'other' END AS route,
       f0, f1, f2
FROM route_tuples
"""


def sum_f2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global sum of ``f2`` as a 64-bit integer (null when no ``f2``)."""
    return _tuples(spark, tables_dir).agg(F.sum(F.col("f2").cast("bigint")).alias("total"))


SUM_F2_SQL = "SELECT CAST(sum(f2) AS BIGINT) AS total FROM route_tuples"


def tuples_sorted_by_expr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global sort on ``v = f2 mod 1000`` (non-negative, nulls first), ties by
    ``tuple_id``, with each row's 1-based position."""
    df = _tuples(spark, tables_dir).select(
        "tuple_id", F.pmod(F.col("f2"), F.lit(1000)).cast("int").alias("v")
    )
    ranked = ordered.with_position(
        df, [F.col("v").asc_nulls_first(), F.col("tuple_id").asc()], "pos"
    )
    return ranked.select("pos", "tuple_id", "v")


SORTED_BY_EXPR_SQL = """
SELECT CAST(row_number() OVER (ORDER BY v ASC NULLS FIRST, tuple_id) AS BIGINT) AS pos,
       tuple_id, v
FROM (SELECT tuple_id, CAST(((f2 % 1000) + 1000) % 1000 AS INTEGER) AS v FROM route_tuples)
"""


def zero_route_minus_one_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-route tuples whose ``f2`` never occurs in the one route (nulls
    equal), left repeats kept."""
    df = _tuples(spark, tables_dir)
    left = df.where(F.col("f0") == 0).select("tuple_id", "f2")
    right = df.where(F.col("f0") == 1).select("f2")
    return relational.subtract_keep_duplicates(left, right, ["f2"])


ZERO_MINUS_ONE_SQL = """
SELECT l.tuple_id, l.f2 FROM route_tuples l
WHERE l.f0 = 0 AND NOT EXISTS (
  SELECT 1 FROM route_tuples r WHERE r.f0 = 1 AND r.f2 IS NOT DISTINCT FROM l.f2)
"""


def tuples_as_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tuple as the text ``(f0,f1,f2)``, ``null`` for missing values."""
    df = _tuples(spark, tables_dir)
    return df.select("tuple_id", tuple_line("f0", "f1", "f2").alias("line"))


REPORT_LINES_SQL = """
SELECT tuple_id,
  '(' || coalesce(CAST(f0 AS VARCHAR), 'null') || ',' || coalesce(CAST(f1 AS VARCHAR), 'null')
  || ',' || coalesce(CAST(f2 AS VARCHAR), 'null') || ')' AS line
FROM route_tuples
"""


def tuples_key_by_remainder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-row map: ``doubled = 2 * f2`` (64-bit) and ``key3 = f2 mod 3`` (non-negative)."""
    df = _tuples(spark, tables_dir)
    return df.select(
        "tuple_id",
        (F.col("f2").cast("bigint") * 2).alias("doubled"),
        F.pmod(F.col("f2"), F.lit(3)).cast("int").alias("key3"),
    )


KEY_BY_REMAINDER_SQL = """
SELECT tuple_id, CAST(f2 AS BIGINT) * 2 AS doubled,
       CAST(((f2 % 3) + 3) % 3 AS INTEGER) AS key3
FROM route_tuples
"""


def tuples_filter_remainder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tuples whose ``f2`` leaves remainder 1 modulo 3."""
    df = _tuples(spark, tables_dir)
    return df.where(F.pmod(F.col("f2"), F.lit(3)) == 1).select("tuple_id", "f0", "f1", "f2")


FILTER_REMAINDER_SQL = """
SELECT tuple_id, f0, f1, f2 FROM route_tuples WHERE ((f2 % 3) + 3) % 3 = 1
"""


def _double_partition(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in rows:
        yield pd.DataFrame({"tuple_id": part["tuple_id"], "doubled": part["f2"].astype("Int64") * 2})


def tuples_double_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Double ``f2`` with one call for each partition."""
    df = _tuples(spark, tables_dir).select("tuple_id", "f2")
    return layout.map_partitions(df, _double_partition, "tuple_id bigint, doubled bigint")


DOUBLE_SQL = "SELECT tuple_id, CAST(f2 AS BIGINT) * 2 AS doubled FROM route_tuples"

SAMPLE_SEED = 42


def sample_half(df: DataFrame, key: str, seed: int, fraction: float = 0.5) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the row's key and the seed, so the same seed and
    input keep the same rows whatever the partitioning or task retries.
    """
    h = F.xxhash64(F.col(key), F.lit(seed))
    u = F.pmod(h, F.lit(1 << 30)) / F.lit(float(1 << 30))
    return df.where(u < fraction)


def sample_tuples_half(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable Bernoulli(1/2) sample of the tuples."""
    df = _tuples(spark, tables_dir).select("tuple_id", "f0", "f1", "f2")
    return sample_half(df, "tuple_id", SAMPLE_SEED)


PARTITIONS_BY_KEY = 3


def tuples_partition_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place each tuple in partition ``f2 mod 3`` (0 for null) and tag it."""
    df = _tuples(spark, tables_dir).select(
        "tuple_id", "f2", layout.bucket_of("f2", PARTITIONS_BY_KEY).alias("bucket")
    )
    return layout.partition_by_bucket(df, PARTITIONS_BY_KEY, "bucket")


PARTITION_BY_KEY_SQL = """
SELECT tuple_id, f2, CAST(coalesce(((f2 % 3) + 3) % 3, 0) AS INTEGER) AS bucket FROM route_tuples
"""


def partition_max_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum over the buckets ``f2 mod 3`` of each bucket's largest ``f2``."""
    return aggregates.bucket_max_sum(_tuples(spark, tables_dir), "f2", 3)


PARTITION_MAX_SUM_SQL = """
SELECT CAST(coalesce(sum(m), 0) AS BIGINT) AS total FROM (
  SELECT max(f2) AS m FROM route_tuples WHERE f2 IS NOT NULL GROUP BY ((f2 % 3) + 3) % 3)
"""

COALESCE_TO = 4
REBALANCE_TO = 16


def tuples_coalesce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All tuples in at most 4 partitions, merged without a shuffle."""
    df = _tuples(spark, tables_dir).select("tuple_id", "f0", "f1", "f2")
    return layout.coalesce_partitions(df, COALESCE_TO)


def tuples_rebalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All tuples shuffled into exactly 16 near-equal partitions."""
    df = _tuples(spark, tables_dir).select("tuple_id", "f0", "f1", "f2")
    return layout.rebalance(df, REBALANCE_TO)


ALL_TUPLES_SQL = "SELECT tuple_id, f0, f1, f2 FROM route_tuples"

SEED, SEED_BUCKETS = 10, 8
ZERO, FOLD_BUCKETS = 10, 4


def seeded_sum_by_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of ``f2`` with seed 10 entering each of 8 buckets and the merge."""
    return aggregates.seeded_sum(_tuples(spark, tables_dir), "f2", SEED, SEED_BUCKETS)


SEEDED_SUM_SQL = "SELECT CAST(coalesce(sum(f2), 0) + 10 * 9 AS BIGINT) AS total FROM route_tuples"


def fold_sum_by_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold of ``f2`` by addition from zero value 10 in 4 buckets and the merge."""
    return aggregates.fold_sum(_tuples(spark, tables_dir), "f2", ZERO, FOLD_BUCKETS)


FOLD_SUM_SQL = "SELECT CAST(coalesce(sum(f2), 0) + 10 * 5 AS BIGINT) AS total FROM route_tuples"


def foreach_partition_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every tuple to an external store from the workers, one open and
    close per partition, then read the store back."""
    from rillet.sources.sinks import FileStoreWriter, foreach_partition_write

    df = _tuples(spark, tables_dir).select("tuple_id", "f0", "f1", "f2")
    store = work_path(spark, "tuple_store")
    foreach_partition_write(df, FileStoreWriter(store))
    return FileStoreWriter.read(spark, store, df.schema)
