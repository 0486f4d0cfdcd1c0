"""Sources, sinks, sampling, schemas and streams against their batch forms."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from rillet.plans import catalog, people, records, text, tuples, words
from rillet.sources.tables import read_table


def test_sample_is_repeatable_and_near_half(spark, sf001):
    a = {r.tuple_id for r in tuples.sample_tuples_half(spark, sf001).collect()}
    b = {r.tuple_id for r in tuples.sample_tuples_half(spark, sf001).collect()}
    n = read_table(spark, sf001, "route_tuples").count()
    assert a == b
    assert abs(len(a) - n / 2) <= 3 * math.sqrt(n) / 2


def test_partition_counts(spark, sf001):
    assert tuples.tuples_coalesce(spark, sf001).rdd.getNumPartitions() <= tuples.COALESCE_TO
    reb = tuples.tuples_rebalance(spark, sf001)
    sizes = reb.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert reb.rdd.getNumPartitions() == tuples.REBALANCE_TO
    mean = sum(r["count"] for r in sizes) / len(sizes)
    assert all(abs(r["count"] - mean) <= 0.1 * mean for r in sizes)


def test_tee_side_rows_are_exactly_age_28(spark, sf001):
    rows = people.person_tee_age_28(spark, sf001).collect()
    assert all((r.side is not None) == (r.age == 28) for r in rows)
    assert all(r.side.endswith("=" * 14) and not r.side.endswith("=" * 15) for r in rows if r.side)


def test_resume_decodes_like_python(spark, sf001):
    got = {(r.topic, r.partition, r.offset): r.value
           for r in records.records_resume_from_ledger(spark, sf001).collect()}
    starts = {(r.topic, r.partition): r.start_offset
              for r in records.ledger_offsets_restore(spark, sf001).collect()}
    raw = read_table(spark, sf001, "topic_records").collect()
    want = {(r.topic, r.partition, r.offset): None if r.value is None else bytes(r.value).decode("utf-8", "replace")
            for r in raw if (r.topic, r.partition) in starts and r.offset >= starts[(r.topic, r.partition)]}
    assert got == want


def test_record_word_counts_equal_batch_count(spark, sf001):
    got = {r.word: r.cnt for r in records.record_word_counts_with_offsets(spark, sf001).collect()}
    raw = read_table(spark, sf001, "topic_records").dropDuplicates(["topic", "partition", "offset"]).collect()
    want: dict[str, int] = {}
    for r in raw:
        if r.value is None:
            continue
        s = bytes(r.value).decode("utf-8", "replace")
        stripped = s.rstrip(" ")
        toks = [] if s and not stripped else stripped.split(" ")
        for t in toks:
            want[t] = want.get(t, 0) + 1
    assert got == want


def test_union_keeps_every_row(spark, sf001):
    n = text.text_and_record_lines_union(spark, sf001).count()
    assert n == read_table(spark, sf001, "text_lines").count() + read_table(spark, sf001, "topic_records").count()


def test_schema_listing(spark, sf001):
    rows = {(r.table_name, r.column_name): r.data_type for r in catalog.table_schema_listing(spark, sf001).collect()}
    assert rows[("row_changes", "after")] == "struct<id:bigint,name:string,created_at:timestamp_ntz>"
    assert rows[("topic_records", "key")] == "binary"


def test_custom_source_reads_whole_table(spark, sf001):
    got = catalog.custom_source_rows(spark, sf001)
    assert got.exceptAll(read_table(spark, sf001, "word_ticks")).count() == 0
    assert got.count() == read_table(spark, sf001, "word_ticks").count()


def test_catalog_table_is_replaced(spark, sf001):
    first = people.people_catalog_table(spark, sf001).count()
    assert people.people_catalog_table(spark, sf001).count() == first


def test_approximate_counts_within_bounds(spark, sf001):
    exact = {r.hour_start: r.n for r in read_table(spark, sf001, "word_ticks").groupBy(
        (F.unix_seconds("arrived_at") - F.pmod(F.unix_seconds("arrived_at"), F.lit(3600))).cast("timestamp").alias("hour_start")
    ).agg(F.countDistinct("word").alias("n")).collect()}
    for r in words.distinct_words_approx_per_hour(spark, sf001).collect():
        assert abs(r.distinct_words - exact[r.hour_start]) <= 0.05 * exact[r.hour_start]
