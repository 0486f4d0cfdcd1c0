"""Stored targets, quarantines, even buckets and ledger ranges on small inputs."""

from __future__ import annotations

import json
import os
import random

import pytest
from change_models import CHANGE_SCHEMA, change_rows, mutations_model

from rillet.operators import cdc, offsets, ordered
from rillet.plans import events, logs, people
from rillet.session import work_path
from rillet.sources.kafka import resume_options
from rillet.sources.tables import stream_table
from rillet.streaming import changes
from rillet.streaming.keyed_table import KeyedTable
from rillet.streaming.quarantine import ingest_checked


def random_changes(seed: int, count: int = 60):
    rnd = random.Random(seed)
    ops = []
    for _ in range(count):
        op = rnd.choice("cuud")
        ops.append((op, None if op == "c" else rnd.choice([1, 2, 3, None]), None if op == "d" else rnd.choice([1, 2, 3])))
    return change_rows(ops)


@pytest.mark.parametrize("seed", range(3))
def test_batches_merge_into_stored_targets(spark, seed):
    """Batches out of order, with changes that came before and one batch replayed."""
    rows = random_changes(seed)
    batches = [rows[:20], rows[40:] + rows[5:15], rows[10:45]]
    users = changes.TargetWriter(work_path(spark, "users"), "user", changes.merge_users)
    mirror = changes.TargetWriter(work_path(spark, "mirror"), "user", changes.merge_persons)
    for batch_id, batch in [(0, batches[0]), (1, batches[1]), (1, batches[1]), (2, batches[2])]:
        for writer in (users, mirror):
            writer(spark.createDataFrame(batch, CHANGE_SCHEMA), batch_id)
    got = changes.read_target(spark, users.target).where(f"kind = {cdc.INSERT}").collect()
    assert sorted((r.id, r.created_at) for r in got) == mutations_model(rows)
    log = cdc.changelog(spark.createDataFrame(rows, CHANGE_SCHEMA))
    want = cdc.mirror(log, "id", "change_seq", ["name"]).collect()
    got = changes.read_target(spark, mirror.target).where(f"kind <> {cdc.DELETE}").select("id", "name").collect()
    assert sorted(got) == sorted(want)


def versions_model(rows):
    """Versions and contradictions of changes taken one by one."""
    live, ended, problems = {}, [], []
    for seq, _, op, before, after in rows:
        images = {"c": [(0, after)], "d": [(3, before)]}.get(op)
        if images is None:
            same = (before and before[0]) == (after and after[0])
            images = [(1, before), (2, after)] if same else [(3, before), (0, after)]
        for kind, image in images:
            if image is None or image[0] is None:
                continue
            old = live.get(image[0])
            if kind == 0 and old:
                problems.append((seq, kind, image[0], "insert_live"))
            elif kind in (1, 3) and old is None:
                problems.append((seq, kind, image[0], "absent"))
            elif kind in (1, 3) and old[1:] != image[1:]:
                problems.append((seq, kind, image[0], "stale"))
            if kind == 1:
                continue
            if old:
                ended.append((image[0], old[0], seq, *old[1:]))
            live[image[0]] = None if kind == 3 else (seq, *image[1:])
    return sorted(ended + [(i, v[0], None, *v[1:]) for i, v in live.items() if v], key=str), sorted(problems)


@pytest.mark.parametrize("seed", range(4))
def test_late_and_repeated_changes_leave_the_same_history(spark, seed):
    rows = random_changes(seed)
    want, problems = versions_model(rows)
    writer = changes.TargetWriter(work_path(spark, "versions"), None, changes.merge_history, tuple(cdc.ROW_KEY))
    for batch_id, batch in [(0, rows[30:50]), (1, rows[:20]), (2, rows[10:35]), (2, rows[10:35]), (3, []), (4, rows[45:])]:
        writer(spark.createDataFrame(batch, CHANGE_SCHEMA), batch_id)
    versions = changes.read_target(spark, writer.target).where(f"kind <> {cdc.DELETE}")
    got = versions.select("id", "from_seq", "to_seq", "name", "created_at").collect()
    assert sorted(map(tuple, got), key=str) == want
    log = cdc.changelog(spark.createDataFrame(rows, CHANGE_SCHEMA))
    found = cdc.contradictions(log, "change_seq", ["name", "created_at"]).drop("source_table").collect()
    assert sorted(map(tuple, found)) == problems


def test_contradictions_shuffle_no_copies_of_values(spark):
    rows = random_changes(5)
    log = cdc.changelog(spark.createDataFrame(rows + rows[:20], CHANGE_SCHEMA))
    few = spark.createDataFrame([("user", 1, 1)], "source_table string, id long, change_seq long")
    for like in (None, few, few.where("false")):
        found = cdc.contradictions(log, "change_seq", ["name", "created_at"], like)
        assert sorted(map(tuple, found.drop("source_table").collect())) == versions_model(rows)[1]
    plan = found._jdf.queryExecution().executedPlan().toString()
    shuffled = plan[plan.index("REPARTITION_BY_COL"):]
    assert "AS _state" in plan and "AS _state" not in shuffled


def test_batches_rewrite_only_the_parts_they_touch(spark):
    table = KeyedTable(spark, work_path(spark, "parts"), ["id"], parts=8)

    def add(stored, rows):
        return rows if stored is None else stored.unionByName(rows)

    table.merge(spark.range(100), 0, add)
    table.merge(spark.range(100, 101), 1, add)
    table.merge(spark.range(100, 101), 1, add)
    written = spark.read.parquet(f"{table.path}/commits")
    assert written.where("batch = 0").count() == 8 and written.where("batch = 1").count() == 1
    assert sorted(r.id for r in table.read().collect()) == list(range(101))
    table.merge(spark.range(101), 2, lambda stored, rows: rows.limit(0))
    assert table.read().count() == 0


def test_log_days_are_replaced_not_doubled(spark):
    def line(i, day, level):
        return (i, f'2026-03-0{day} 07:05:09.325,n,1,t,m,,f,{{"level":"{level}","p":1,"q":2,"r":3}}')

    folder, schema = work_path(spark, "log_days"), "line_id long, value string"
    logs.store_log_days(spark.createDataFrame([line(1, 2, "A"), line(2, 3, "B"), (3, "bad"), (4, " ")], schema), folder)
    untouched = sorted(os.listdir(f"{folder}/days/log_date=2026-03-02"))
    logs.store_log_days(spark.createDataFrame([line(2, 3, "C"), line(5, 3, "D"), (3, "bad")], schema), folder)
    days = spark.read.parquet(f"{folder}/days")
    assert sorted((r.line_id, r.level, r["class"]) for r in days.collect()) == [(1, "A", ""), (2, "C", ""), (5, "D", "")]
    assert sorted(os.listdir(f"{folder}/days/log_date=2026-03-02")) == untouched
    assert sorted((r.line_id, r.reason) for r in spark.read.parquet(f"{folder}/rejected").collect()) == [(3, "arity"), (4, "blank")]


def test_lost_target_is_an_error(spark):
    writer = changes.TargetWriter(work_path(spark, "lost"), "user", changes.merge_users)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        writer(spark.createDataFrame(random_changes(0), CHANGE_SCHEMA), 1)


def test_malformed_log_lines_are_kept_apart(spark, sf001):
    folder = work_path(spark, "log-quarantine")
    first = logs.log_level_window_counts(spark, sf001, folder).collect()
    rejected = spark.read.parquet(f"{folder}/rows").where("outcome = 'rejected'").select("line_id", "reason")
    listed = logs.log_line_validation(spark, sf001).where("reason <> 'blank'").select("line_id", "reason")
    assert sorted(rejected.collect()) == sorted(listed.collect())
    assert sorted(logs.log_level_window_counts(spark, sf001, folder).collect()) == sorted(first)


@pytest.mark.parametrize("job,table", [(events.json_events_parse, "json_events"), (people.person_file_load, "person_lines")])
def test_rejects_go_to_the_callers_folder(spark, odd, job, table):
    folder = work_path(spark, "rejects")
    typed = job(spark, odd, folder).count()
    rejected = spark.read.parquet(folder).count()
    assert rejected and typed + rejected == spark.read.parquet(f"{odd}/{table}.parquet").count()


def test_ingest_restarts_after_failures(spark, sf001):
    failures = iter([True, True])

    def open_stream():
        return stream_table(spark, sf001, "log_lines")

    def check(lines):
        if not lines.isStreaming and next(failures, False):
            raise OSError("made-up failure of the store")
        return logs.check_arrivals(lines)

    rows = ingest_checked(open_stream, check, work_path(spark, "restarts"), restart_delay_seconds=0)
    assert rows.count() == rows.select("line_id").distinct().count()
    assert rows.where("outcome = 'accepted'").count() == logs.accepted_lines(spark.read.parquet(f"{sf001}/log_lines.parquet")).count()


def test_one_far_number_leaves_buckets_even(spark):
    df = spark.range(1000).union(spark.createDataFrame([(10**15,)], "id long"))
    cuts = ordered.even_cuts(df, "id", 10)
    sizes = [r["count"] for r in ordered.with_bucket(df, "id", cuts, "b").groupBy("b").count().collect()]
    assert len(sizes) == 10 and max(sizes) <= 160


def test_long_and_short_ranges_cover_records(spark):
    bounds = [(0, 1), (1, 3), (3, 1_000_003), (1_000_003, 1_000_020), (1_000_025, 1_000_026)]
    ledger = spark.createDataFrame(
        [(i, json.dumps([{"partition": 0, "topic": "t", "untilOffset": b, "fromOffset": a}])) for i, (a, b) in enumerate(bounds)],
        "id long, offset string",
    )
    numbers = [0, 1, 2, 3, 500_000, 1_000_002, 1_000_003, 1_000_019, 1_000_020, 1_000_025, 1_000_026]
    recs = spark.createDataFrame([("t", 0, o) for o in numbers], "topic string, partition int, offset long")
    want = {o: next((i for i, (a, b) in enumerate(bounds) if a <= o < b), None) for o in numbers}
    assert {r.offset: r.batch_id for r in offsets.covering_batch(recs, ledger).collect()} == want


def test_resume_names_every_partition(spark):
    ledger = spark.createDataFrame(
        [(1, '[{"partition":1,"topic":"t","untilOffset":7,"fromOffset":0},{"partition":0,"topic":"old","untilOffset":2,"fromOffset":0}]')],
        "id long, offset string",
    )
    options = resume_options(ledger, {"t": 3, "u": 1})
    assert json.loads(options["startingOffsets"]) == {"t": {"0": -1, "1": 7, "2": -1}, "u": {"0": -1}}
