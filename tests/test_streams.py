"""Streaming jobs and file sources against their batch forms."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from compare import duck_rows, spark_rows

from rillet.plans import events, logs
from rillet.session import work_path
from rillet.sources.replay import replay, stream_files
from rillet.sources.text import read_lines, stream_lines
from rillet.streaming import runner
from rillet.streaming.events import (
    closed_windows,
    count_closed_windows,
    json_event_window_counts_stream,
    log_level_window_counts_stream,
    rejected_rows,
)
from rillet.streaming.unmatched import unmatched_within


def test_read_lines_keeps_carriage_returns(spark):
    folder = tempfile.mkdtemp(prefix="rillet-lines-")
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as f:
        f.write("one\r\n\ntwo words\n   \n")
    got = [r.value for r in read_lines(spark, folder).collect()]
    assert got == ["one\r", "", "two words", "   "]


def test_stream_lines_skips_blank_lines(spark):
    folder = tempfile.mkdtemp(prefix="rillet-feed-")
    for i, body in enumerate(["a b\n\n", "  \nc\n"]):
        with open(os.path.join(folder, f"f{i}.txt"), "w", encoding="utf-8") as f:
            f.write(body)
    store, checkpoint = runner.new_run_paths(spark, "feed_test")
    runner.run_stream(stream_lines(spark, folder), "append", store, checkpoint)
    assert sorted(r.value for r in runner.read_store(spark, store).collect()) == ["a b", "c"]


@pytest.mark.parametrize("job,marked,rejects,key", [
    (json_event_window_counts_stream, events.MARKED_EVENTS_SQL, "SELECT recv_seq FROM json_events ANTI JOIN ({valid}) v USING (recv_seq)", "name"),
    (log_level_window_counts_stream, logs.MARKED_LINES_SQL, "SELECT line_id FROM ({checks}) WHERE reason <> 'blank'", "level"),
], ids=["events", "logs"])
def test_watermarked_windows_close_once(spark, sf001, job, marked, rejects, key):
    """Over several batches and a stop, each closed window comes once and holds what is not late."""
    folder = work_path(spark, "closed_windows")
    rows = job(spark, sf001, folder)
    assert spark.read.parquet(f"{folder}/windows").select("batch").distinct().count() >= 3
    got = {r[:2]: r[3] for r in spark_rows(rows)}
    assert len(got) == rows.count()
    sums = duck_rows(f"""
        WITH m AS ({marked}) SELECT {key}, window_start, count(*) FILTER (NOT late), count(*) FROM m
        WHERE window_end <= (SELECT max(event_time) FROM m) - INTERVAL 5 SECOND GROUP BY ALL""", sf001)
    bounds = {row[:2]: row[2:] for row in sums}
    assert {k for k, (in_time, _) in bounds.items() if in_time} <= set(got) <= set(bounds)
    assert all(bounds[k][0] <= cnt <= bounds[k][1] for k, cnt in got.items())
    kept = spark.read.parquet(f"{folder}/rejected")
    want = duck_rows(rejects.format(valid=events.VALID_EVENTS_SQL, checks=logs.LOG_CHECKS_SQL), sf001)
    assert sorted(spark_rows(kept.select(kept.columns[0]))) == sorted(want)


def test_rejected_lines_are_parsed_once(spark):
    lines = spark.range(9).selectExpr("id AS line_id", "'f' AS file_name", "id AS line_no", "concat(id, ',b') AS value")
    rejected = rejected_rows(logs.check_arrivals(lines))
    assert rejected.count() == 9
    assert rejected._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson") == 1


def test_rows_of_one_file_are_checked_by_several_tasks(spark):
    folder = work_path(spark, "one_file")
    rows = spark.range(1000).selectExpr("id AS seq", "CAST(NULL AS TIMESTAMP) AS event_time", "'a' AS name", "false AS accepted")
    rows.coalesce(1).write.parquet(f"{folder}/in")
    count_closed_windows(lambda: stream_files(spark, f"{folder}/in", rows), lambda df: df, "name", folder)
    rejected = spark.read.parquet(f"{folder}/rejected")
    assert rejected.count() == 1000
    assert len(rejected.inputFiles()) > 1


def test_watermarked_windows_survive_failures(spark):
    """A made-up failure between two files changes nothing; rows that are late by then are dropped."""
    folder = work_path(spark, "failing_windows")
    schema = "seq int, event_time timestamp, name string, accepted boolean"
    seconds = [[1, 2, 7], [30, 3, 31], [4, 12, 60], [90]]
    like = spark.createDataFrame([], schema)
    failures = iter([False, False, True, False, True])

    def open_stream():
        if next(failures, False):
            raise OSError("made-up failure of the store")
        return stream_files(spark, f"{folder}/in", like)

    for i, batch in enumerate(seconds):
        rows = [(i, dt.datetime(2026, 3, 2, 0, s // 60, s % 60), "a", True) for s in batch] + [(i, None, None, False)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        count_closed_windows(open_stream, lambda df: df, "name", folder, restart_delay_seconds=0)
    got = sorted((r.window_start.minute * 60 + r.window_start.second, r.cnt) for r in closed_windows(spark, folder).collect())
    assert got == [(0, 3), (5, 1), (30, 2), (60, 1)]
    assert spark.read.parquet(f"{folder}/rejected").count() == 4


def test_running_totals_streams_over_several_batches(spark, sf001):
    from pyspark.sql import functions as F

    from rillet.sources.tables import read_table
    from rillet.streaming.jobs import running_totals_stream, running_totals_versioned_stream

    ticks = read_table(spark, sf001, "word_ticks")
    folder = tempfile.mkdtemp(prefix="rillet-ticks-")
    lo, hi = ticks.agg(F.min("seq"), F.max("seq")).first()
    third = (hi - lo) // 3 + 1
    for r in range(3):
        part = ticks.where((F.col("seq") - lo) / third >= r).where((F.col("seq") - lo) / third < r + 1)
        part.coalesce(1).write.parquet(f"{folder}/part{r}")
    want = {r.seq: r.t for r in spark.sql(
        "SELECT seq, sum(n) OVER (PARTITION BY word ORDER BY seq) AS t FROM ticks_view"
    ).collect()} if ticks.createOrReplaceTempView("ticks_view") is None else {}
    for job, extra in [(running_totals_versioned_stream, True), (running_totals_stream, False)]:
        stream = spark.readStream.schema(ticks.schema).option("maxFilesPerTrigger", "1").parquet(
            f"{folder}/part*")
        store, checkpoint = runner.new_run_paths(spark, "running_test")
        if extra:
            job(stream, store, f"{checkpoint}-state", checkpoint)
        else:
            job(stream, store, checkpoint)
        rows = runner.read_store(spark, store)
        assert rows.select("batch").distinct().count() == 3
        assert {r.seq: r.running_total for r in rows.collect()} == want


def test_state_has_no_more_partitions_than_can_run_at_once(spark):
    from rillet.streaming.jobs import word_totals_stream

    store, checkpoint = runner.new_run_paths(spark, "few_states")
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], "word string, n int")
    rows.coalesce(1).write.parquet(f"{store}-in")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        word_totals_stream(spark, stream_files(spark, f"{store}-in", rows), store, checkpoint)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert sorted(map(tuple, runner.last_batch(spark, store).collect())) == [("a", 4), ("b", 2)]
    states = [name for name in os.listdir(f"{checkpoint}/state/0") if name.isdigit()]
    assert len(states) == max(8, spark.sparkContext.defaultParallelism)


def test_replay_reads_the_table_equally_often_for_any_number_of_files(spark):
    from pyspark.sql import functions as F

    def rows_read(files):
        seen = spark.sparkContext.accumulator(0)

        def number(i):
            seen.add(1)
            return i

        table = spark.range(600).select(F.udf(number, "long")("id").alias("seq"))
        folder = work_path(spark, "replayed")
        assert list(replay(table, "seq", folder, least=files)) == list(range(files))
        stretches = spark.read.parquet(folder).groupBy(F.input_file_name()).agg(F.min("seq"), F.max("seq"), F.count("*")).collect()
        bounds = sorted(r[1:] for r in stretches)
        assert len(bounds) == files and sum(b[2] for b in bounds) == 600
        assert all(a[1] < b[0] for a, b in zip(bounds, bounds[1:]))
        return seen.value

    assert rows_read(12) == rows_read(3)


def test_unmatched_rows_of_a_frequent_key(spark):
    """However many followers a key has, few records of them are kept; made-up rows in three batches, one with copies."""
    folder = work_path(spark, "unmatched_rows")
    start = dt.datetime(2026, 3, 2)
    left, right = [], []
    for i in range(0, 36000, 20):
        left.append((i, start + dt.timedelta(seconds=i), "often" if i % 40 else None if i % 400 == 0 else "rare"))
        if not 9000 <= i < 20000:
            right.append((None, start + dt.timedelta(seconds=i + 1), "often"))
    right += [(None, start + dt.timedelta(seconds=s), "rare") for s in (3600, 7200, 30000)]
    schema = "id int, timestamp timestamp, key string"
    like = spark.createDataFrame([], schema)
    for low in (0, 12000, 24000):
        for name, rows in (("left", left), ("right", right)):
            some = [r for r in rows if low <= (r[1] - start).total_seconds() < low + 12000]
            copies = some[-5:] if name == "left" else []
            spark.createDataFrame(some + copies, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")
        streams = [stream_files(spark, f"{folder}/{name}", like) for name in ("left", "right")]
        got = unmatched_within(streams[0], streams[1].drop("id"), ["id"], "key", 3600, 5, folder + "/state")
    end = min(left[-1][1], max(r[1] for r in right)) - dt.timedelta(seconds=5)
    hour = dt.timedelta(hours=1)
    want = [i for i, t, k in left if t + hour < end and not any(k == f[2] and t <= f[1] <= t + hour for f in right)]
    assert sorted(r.id for r in got.collect()) == want
    assert spark.read.parquet(f"{folder}/state/followers").groupBy("batch").count().agg({"count": "max"}).first()[0] <= 8
