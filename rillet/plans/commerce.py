"""Joins over the customer, orders, part and supplier tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import relational
from rillet.session import use_utc
from rillet.sources.tables import read_table


def orders_customer_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with their customers (inner equi-join; null keys match nothing)."""
    use_utc(spark)
    o = read_table(spark, tables_dir, "orders").select("o_orderkey", "o_custkey", "o_totalprice")
    c = read_table(spark, tables_dir, "customer").select("c_custkey", "c_name")
    joined = relational.equi_join(o, c, ["o_custkey"], ["c_custkey"], "inner")
    return joined.select("o_orderkey", "c_custkey", "c_name", "o_totalprice")


ORDERS_CUSTOMER_SQL = """
SELECT o.o_orderkey, c.c_custkey, c.c_name, o.o_totalprice
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
"""


def customer_orders_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with their orders, keeping customers that have none."""
    use_utc(spark)
    c = read_table(spark, tables_dir, "customer").select("c_custkey", "c_name")
    o = read_table(spark, tables_dir, "orders").select("o_orderkey", "o_custkey", "o_totalprice")
    joined = relational.equi_join(c, o, ["c_custkey"], ["o_custkey"], "left")
    return joined.select("c_custkey", "c_name", "o_orderkey", "o_totalprice")


CUSTOMER_ORDERS_SQL = """
SELECT c.c_custkey, c.c_name, o.o_orderkey, o.o_totalprice
FROM customer c LEFT JOIN orders o ON o.o_custkey = c.c_custkey
"""


def nation_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per nation key of either side, the sorted customer and supplier keys."""
    use_utc(spark)
    c = read_table(spark, tables_dir, "customer")
    s = read_table(spark, tables_dir, "supplier")
    return relational.cogroup(
        c, s, "c_nationkey", "s_nationkey", "c_custkey", "s_suppkey",
        key_name="nationkey", left_name="custkeys", right_name="suppkeys",
    )


NATION_COGROUP_SQL = """
WITH k AS (SELECT c_nationkey AS nationkey FROM customer
           UNION SELECT s_nationkey FROM supplier)
SELECT k.nationkey,
  coalesce((SELECT list(c_custkey ORDER BY c_custkey) FROM customer
            WHERE c_nationkey IS NOT DISTINCT FROM k.nationkey), []) AS custkeys,
  coalesce((SELECT list(s_suppkey ORDER BY s_suppkey) FROM supplier
            WHERE s_nationkey IS NOT DISTINCT FROM k.nationkey), []) AS suppkeys
FROM k
"""


def customer_part_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k-th customer by key paired with the k-th part by key."""
    use_utc(spark)
    c = read_table(spark, tables_dir, "customer").select("c_custkey")
    p = read_table(spark, tables_dir, "part").select("p_partkey")
    zipped = relational.zip_by_position(c, p, [F.col("c_custkey")], [F.col("p_partkey")], "k")
    return zipped.select("k", "c_custkey", "p_partkey")


CUSTOMER_PART_ZIP_SQL = """
SELECT c.k, c.c_custkey, p.p_partkey
FROM (SELECT CAST(row_number() OVER (ORDER BY c_custkey) AS BIGINT) AS k, c_custkey FROM customer) c
JOIN (SELECT CAST(row_number() OVER (ORDER BY p_partkey) AS BIGINT) AS k, p_partkey FROM part) p
ON c.k = p.k
"""


def trade_between_nations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly revenue that suppliers of each nation make with customers of each nation.

    The large tables are joined by their own keys; a side is broadcast only where Spark
    finds it small enough.
    """
    names = read_table(spark, tables_dir, "nation").select("n_nationkey", "n_name")
    customers = read_table(spark, tables_dir, "customer").join(names, F.col("c_nationkey") == F.col("n_nationkey"))
    suppliers = read_table(spark, tables_dir, "supplier").join(names, F.col("s_nationkey") == F.col("n_nationkey"))
    lines = read_table(spark, tables_dir, "lineitem").select(
        "l_orderkey", "l_suppkey", (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue")
    )
    orders = read_table(spark, tables_dir, "orders").select("o_orderkey", "o_custkey", F.year("o_orderdate").alias("year"))
    trade = (
        lines.where("revenue is not null")
        .join(orders.where("year is not null"), F.col("l_orderkey") == F.col("o_orderkey"))
        .join(customers.select("c_custkey", F.col("n_name").alias("customer_nation")), F.col("o_custkey") == F.col("c_custkey"))
        .join(suppliers.select("s_suppkey", F.col("n_name").alias("supplier_nation")), F.col("l_suppkey") == F.col("s_suppkey"))
    )
    return trade.groupBy("supplier_nation", "customer_nation", "year").agg(
        F.count("*").alias("lines"), F.sum("revenue").cast("double").alias("revenue")
    )


TRADE_SQL = """
SELECT s.n_name AS supplier_nation, c.n_name AS customer_nation, CAST(year(o_orderdate) AS INTEGER) AS year,
       count(*) AS lines, CAST(sum(l_extendedprice * (1 - l_discount)) AS DOUBLE) AS revenue
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
JOIN supplier ON l_suppkey = s_suppkey
JOIN nation s ON s_nationkey = s.n_nationkey JOIN nation c ON c_nationkey = c.n_nationkey
WHERE l_extendedprice * (1 - l_discount) IS NOT NULL AND o_orderdate IS NOT NULL
GROUP BY ALL
"""
