"""Jobs over ``name,age`` person lines ``(line_id, file_name, value)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.records import parse_persons
from rillet.operators import ordered, relational, routing
from rillet.plans.changes import MIRROR_SQL
from rillet.session import use_utc, work_path
from rillet.sources import sinks
from rillet.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "person_lines")


def persons(lines: DataFrame) -> DataFrame:
    """Typed persons ``(line_id, name, age)`` of the lines that parse."""
    parsed = parse_persons(lines.select("line_id", "value"), "value")
    return relational.keep_where(parsed, "ok", ["line_id", "name", "age"])


def person_file_load(spark: SparkSession, tables_dir: str, rejects_folder: str | None = None) -> DataFrame:
    """Typed person table; lines that do not parse go to ``rejects_folder``, a new one by default."""
    parsed = parse_persons(_lines(spark, tables_dir).select("line_id", "value"), "value")
    rejects = parsed.where(~F.col("ok")).select("line_id", "value")
    rejects.write.parquet(rejects_folder or work_path(spark, "person_rejects"))
    return relational.keep_where(parsed, "ok", ["line_id", "name", "age"])


PERSONS_SQL = """
WITH p AS (
  SELECT line_id, value,
    CASE WHEN value <> '' AND regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS pc
  FROM person_lines)
SELECT line_id, pc[1] AS name, TRY_CAST(pc[2] AS INTEGER) AS age FROM p
WHERE len(pc) >= 2 AND regexp_full_match(pc[2], '[+-]?[0-9]+')
  AND TRY_CAST(pc[2] AS INTEGER) IS NOT NULL
"""

# The side output marks persons of this age.
TEE_AGE = 28


def person_tee_age_28(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person passes on; persons aged 28 also get a marked side line.

    One pass writes both outputs, each to its own folder ``output=<name>``.
    """
    people = persons(_lines(spark, tables_dir))
    side = F.format_string("%s is %d years old ==============", F.col("name"), F.col("age"))
    teed = routing.tee(people, F.col("age") == TEE_AGE, side)
    outputs = F.when(F.col("side").isNotNull(), F.array(F.lit("main"), F.lit("side"))).otherwise(F.array(F.lit("main")))
    path = work_path(spark, "person_tee")
    copied = teed.withColumn("output", F.explode(outputs))
    routing.write_routes(copied, "output", path)
    return routing.read_routes(copied, "output", path).where("output = 'main'").select("line_id", "name", "age", "side")


PERSONS_VIEW = "persons"


def people_max_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest age, by SQL over a registered view of the persons."""
    persons(_lines(spark, tables_dir)).createOrReplaceTempView(PERSONS_VIEW)
    return spark.sql(f"SELECT max(age) AS age FROM {PERSONS_VIEW}")


MAX_AGE_SQL = f"SELECT max(age) AS age FROM ({PERSONS_SQL})"

UPPER_FUNCTION = "upper_name"


def register_upper_function(spark: SparkSession, name: str = UPPER_FUNCTION) -> str:
    """Register a SQL function that upper-cases text by full Unicode rules.

    It is a SQL function, so calls are inlined into the plan and run in the
    JVM with code generation; null in gives null out.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING RETURN upper(s)")
    return name


def people_upper_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person names upper-cased by a registered function called from SQL."""
    persons(_lines(spark, tables_dir)).createOrReplaceTempView(PERSONS_VIEW)
    fn = register_upper_function(spark)
    return spark.sql(f"SELECT line_id, {fn}(name) AS name_upper, age FROM {PERSONS_VIEW}")


UPPER_NAMES_SQL = f"""
SELECT line_id, upper(replace(name, 'ß', 'SS')) AS name_upper, age FROM ({PERSONS_SQL})
"""


def people_sorted_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All persons in binary name order (ties by ``line_id``) with positions."""
    people = persons(_lines(spark, tables_dir))
    ranked = ordered.with_position(people, [F.col("name"), F.col("line_id")], "pos")
    return ranked.select("pos", "line_id", "name", "age")


SORTED_BY_NAME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY name COLLATE C, line_id) AS BIGINT) AS pos,
       line_id, name, age FROM ({PERSONS_SQL})
"""


def mean_age_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean age per exact name from a mergeable sum and count."""
    people = persons(_lines(spark, tables_dir))
    return people.groupBy("name").agg(
        F.count(F.lit(1)).alias("cnt"),
        (F.sum(F.col("age").cast("bigint")) / F.count(F.lit(1))).cast("double").alias("avg_age"),
    )


MEAN_AGE_SQL = f"""
SELECT name, CAST(count(*) AS BIGINT) AS cnt, sum(age) / count(*) AS avg_age
FROM ({PERSONS_SQL}) GROUP BY name
"""


def ages_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every age of each name in ascending order, repeats kept.

    Equal ages are counted before they meet, so a name with very many rows
    sends one row for each of its ages and the list is expanded at the end.
    """
    ages = persons(_lines(spark, tables_dir)).groupBy("name", "age").agg(F.count("*").cast("int").alias("n"))
    listed = F.sort_array(F.collect_list(F.struct("age", "n")))
    repeated = F.transform(listed, lambda x: F.array_repeat(x["age"], x["n"]))
    return ages.groupBy("name").agg(F.flatten(repeated).alias("ages"))


AGES_SQL = f"SELECT name, list(age ORDER BY age) AS ages FROM ({PERSONS_SQL}) GROUP BY name"


def distinct_person_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct line text once, compared byte for byte."""
    return _lines(spark, tables_dir).select("value").distinct()


DISTINCT_LINES_SQL = "SELECT DISTINCT value FROM person_lines"

CATALOG_TABLE = "rillet_persons"


def people_catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons saved as a named catalog table (replaced on rerun) and read back."""
    people = persons(_lines(spark, tables_dir))
    return sinks.replace_catalog_table(people, CATALOG_TABLE)


def people_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each name occurs in the person files and in the replicated table.

    Names match without their outer spaces and in lower case; empty ones take no part.
    """
    from rillet.streaming.changes import person_mirror_upsert

    def counted(df: DataFrame, count: str, other: str) -> DataFrame:
        names = df.select(F.lower(F.trim("name")).alias("name")).where("name <> ''")
        return names.groupBy("name").agg(F.count("*").alias(count)).withColumn(other, F.lit(0).cast("long"))

    files = counted(persons(_lines(spark, tables_dir)), "file_lines", "replica_ids")
    replica = counted(person_mirror_upsert(spark, tables_dir), "replica_ids", "file_lines")
    return files.unionByName(replica).groupBy("name").agg(F.sum("file_lines").alias("file_lines"), F.sum("replica_ids").alias("replica_ids"))


RECONCILIATION_SQL = f"""
SELECT name, count(*) FILTER (side = 1) AS file_lines, count(*) FILTER (side = 2) AS replica_ids
FROM (SELECT lower(trim(name, ' ')) AS name, 1 AS side FROM ({PERSONS_SQL})
      UNION ALL SELECT lower(trim(name, ' ')), 2 FROM ({MIRROR_SQL}))
WHERE name <> '' GROUP BY name
"""
