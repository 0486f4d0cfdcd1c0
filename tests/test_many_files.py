"""Jobs over tables of several files, records out of order, and exact JSON."""

from __future__ import annotations

import time

import pytest
from compare import spark_rows, rows_key

from rillet.functions.events import parse_json_events
from rillet.functions.text import tokens
from rillet.operators import offsets
from rillet.plans import changes, people, records, text, words
from rillet.session import work_path
from rillet.sources.tables import stream_table
from rillet.streaming import records as record_streams
from rillet.streaming import runner

STREAMED = [
    (words.word_totals_stateful, "word_ticks"),
    (words.word_running_totals, "word_ticks"),
    (text.word_count_per_batch_interval, "text_lines"),
    (changes.person_mirror_upsert, "row_changes"),
    (changes.user_mutations_apply, "row_changes"),
    (records.record_word_counts_with_offsets, "topic_records"),
]


@pytest.mark.parametrize("job,table", STREAMED, ids=[j.__name__ for j, _ in STREAMED])
def test_same_result_from_a_folder_of_files(spark, sf001, job, table):
    folder = work_path(spark, "several-files")
    spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    assert sorted(spark_rows(job(spark, folder)), key=rows_key) == sorted(spark_rows(job(spark, sf001)), key=rows_key)


def test_records_out_of_order_count_once(spark):
    """Made-up records: the second file fills a gap and repeats one record."""
    folder = work_path(spark, "gaps")
    schema = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
    for part in ([0, 1, 5], [2, 3, 4, 5]):
        rows = [("t", 0, o, None, None, bytearray(b"word")) for o in part]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/topic_records.parquet")
        time.sleep(1.1)
    stream = stream_table(spark, folder, "topic_records", max_files_per_trigger=1)
    store, checkpoint = runner.new_run_paths(spark, "gaps")
    record_streams.run_word_counts_with_offsets(stream, store, checkpoint)
    assert spark.read.parquet(store).select("batch").distinct().count() == 2
    assert [tuple(r) for r in record_streams.committed_word_counts(spark, store).collect()] == [("word", 6)]


def test_unreadable_earlier_state_is_an_error(spark):
    from rillet.streaming.jobs import RunningTotalsWriter

    folder = work_path(spark, "lost-state")
    batch = spark.createDataFrame([(1, "a", 2)], "seq long, word string, n int")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        RunningTotalsWriter(f"{folder}/store", f"{folder}/state")(batch, 1)


def test_payload_is_exactly_one_object(spark):
    cases = {
        '{"name":"a","time":1}': True,
        ' {"time":"12","name":"a","x":[1]} ': True,
        '{"name":"a","time":300000000000000}': True,
        '{"name":"a","time":1} junk': False,
        '{"name":"a","time":1},5': False,
        '{"name":"a","time":1}],[1': False,
        '{"name":"a","time":123.0000000001}': False,
        '{"name":"a","time":123.0}': True,
        '[{"name":"a","time":1}]': False,
        "": False,
    }
    df = parse_json_events(spark.createDataFrame([(k,) for k in cases], "payload string"))
    assert {r.payload: r.valid for r in df.select("payload", "valid").collect()} == cases


def test_long_line_of_delimiters_splits_quickly(spark):
    line = "字" * 100_000 + "a"
    df = spark.createDataFrame([(line,)], "value string").select(tokens("value", "nonword").alias("t"))
    df.collect()
    started = time.time()
    assert df.first().t == ["", "a"]
    assert time.time() - started < 3


def test_ledger_grows_from_run_to_run(spark, sf001):
    folder = work_path(spark, "captured")
    given = spark.read.parquet(f"{sf001}/offset_ledger.parquet")
    before = given.agg({"id": "max"}).first()[0]
    for _ in range(2):
        records.record_offsets_capture(spark, sf001, folder)
    records.record_offsets_capture(spark, sf001)  # another caller's ledger
    ledger = records.saved_ledger(given, folder)
    assert ledger.agg({"id": "max"}).first()[0] == before + 2
    newest = ledger.where(f"id = {before + 2}")
    captured = offsets.capture_offsets(spark.read.parquet(f"{sf001}/topic_records.parquet"))
    restored = {(r.topic, r.partition): r.start_offset for r in offsets.restore_offsets(newest).collect()}
    assert all(restored[r.topic, r.partition] == r.until_offset for r in captured.collect())


def test_tee_writes_both_outputs(spark, sf001):
    rows = people.person_tee_age_28(spark, sf001).collect()
    assert all((r.age == 28) == (r.side is not None) for r in rows)
