"""Operators against row-by-row models on small inputs, odd rows included."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from change_models import CHANGE_SCHEMA, change_rows, mutations_model
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.operators import aggregates, cdc, layout, offsets, ordered, relational, windows


def test_subtract_keeps_left_repeats_and_matches_nulls(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "x int")
    right = spark.createDataFrame([(2,), (None,)], "x int")
    got = sorted(r.x for r in relational.subtract_keep_duplicates(left, right, ["x"]).collect())
    assert got == [1, 1]


def test_seeded_sum_matches_recorded_total(spark):
    df = spark.range(1, 11).withColumnRenamed("id", "x")
    assert aggregates.seeded_sum(df, "x", 10, 8).first().total == 145
    empty = df.where("x < 0")
    assert aggregates.seeded_sum(empty, "x", 10, 8).first().total == 90


def test_bucket_max_sum(spark):
    df = spark.range(1, 11).withColumnRenamed("id", "x")
    assert aggregates.bucket_max_sum(df, "x", 3).first().total == 27
    assert aggregates.bucket_max_sum(df.where("x < 0"), "x", 3).first().total == 0


def test_partition_by_bucket_places_rows(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([3, -1, 7, None, 9, 4])], "id int, v int")
    placed = layout.partition_by_bucket(df.withColumn("b", layout.bucket_of("v", 3)), 3, "b")
    assert placed.rdd.getNumPartitions() == 3
    tagged = layout.tag_partition(placed).collect()
    assert all(r.b == r.partition_id for r in tagged)


def test_with_position_is_total_order(spark):
    rows = [(i, random.Random(i).choice(["b", "a", " a", "Z", None])) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, name string").repartition(7)
    got = ordered.with_position(df, [F.col("name").asc_nulls_first(), F.col("id")], "pos").collect()
    want = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0]))
    assert [(r.id, r.name) for r in sorted(got, key=lambda r: r.pos)] == want
    assert sorted(r.pos for r in got) == list(range(1, 201))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(0, 50), min_size=1, max_size=60))
def test_exclusive_running_max(spark, values):
    df = spark.createDataFrame([(i * 3 + 1, v) for i, v in enumerate(values)], "seq long, v int")
    got = {r.seq: r.m for r in ordered.exclusive_running_max(df, "seq", "v", "m", buckets=4).collect()}
    best = None
    for i, v in enumerate(values):
        assert got[i * 3 + 1] == best
        best = v if best is None else max(best, v)


@pytest.mark.parametrize("share", [0.0, 0.3, 1.0])
def test_running_max_by_keys(spark, share):
    """Keys with few rows, and one that holds a share of all rows."""
    rnd = random.Random(7)
    rows = [(i, "x" if rnd.random() < share else f"k{rnd.randrange(100)}", rnd.choice([None, rnd.randrange(50)])) for i in range(1000)]
    df = spark.createDataFrame(rows, "seq long, k string, v int").repartition(5)
    best, want = {}, {}
    for seq, k, v in rows:
        want[seq] = best.get(k)
        best[k] = max((x for x in (best.get(k), v) if x is not None), default=None)
    got = ordered.exclusive_running_max(df, "seq", "v", "m", buckets=16, keys=("k",)).collect()
    assert {r.seq: r.m for r in got} == want and len(got) == len(rows)
    placed = ordered.place_by_keys(df, ("k",), "seq", "part", buckets=16)
    sizes = placed.groupBy("k", "part").count().collect()
    assert max(r["count"] for r in sizes) < 2 * len(rows) / 16
    assert {r.k for r in sizes if r.part is not None} == ({"x"} if share else set())


def test_windows_over_placed_rows_share_one_shuffle(spark):
    df = spark.range(1000).select("id", (F.col("id") % 100).alias("k"))
    rows = ordered.place_by_keys(df, ("k",), "id", "part", buckets=16)
    for name in ("first", "second"):
        rows = ordered.exclusive_running_max(rows.withColumn("v", -F.col("id")), "id", "v", name, keys=("k",), slice_col="part")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Sort ") == 1


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", ""]), st.integers(0, 5)), min_size=1, max_size=60))
def test_running_sum_by_key(spark, rows):
    df = spark.createDataFrame([(i, w, n) for i, (w, n) in enumerate(rows)], "seq long, w string, n int")
    got = {r.seq: r.t for r in aggregates.running_sum_by_key(df, "w", "seq", "n", "t", 5).collect()}
    totals: dict[str, int] = {}
    for i, (w, n) in enumerate(rows):
        totals[w] = totals.get(w, 0) + n
        assert got[i] == totals[w]


def sessions_model(rows, gap):
    out = []
    for word in {w for w, _, _ in rows}:
        times = sorted((t, n) for w, t, n in rows if w == word)
        cur = None
        for t, n in times:
            if cur is None or t - cur[1] > gap:
                cur = [t, t, 0, 0]
                out.append((word, cur))
            cur[1] = t
            cur[2] += 1
            cur[3] += n
    return sorted((w, s, e + gap, c, tot) for w, (s, e, c, tot) in out)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 120), st.integers(0, 3)),
                min_size=1, max_size=40))
def test_sessions_across_chunks(spark, rows):
    base = dt.datetime(2026, 3, 2)
    df = spark.createDataFrame(
        [(w, base + dt.timedelta(seconds=t), n) for w, t, n in rows], "w string, t timestamp, n int"
    )
    got = windows.session_agg(df, "t", 10, "w", "cnt", "n", "total", chunk_seconds=30).collect()
    want = [(w, base + dt.timedelta(seconds=s), base + dt.timedelta(seconds=e), c, tot)
            for w, s, e, c, tot in sessions_model(rows, 10)]
    assert sorted((r.w, r.session_start, r.session_end, r.cnt, r.total) for r in got) == want


def test_mark_late_per_row_rule(spark):
    # one name, five arrivals as in the late-data example: 2000 and 3000 arrive late
    times = [1000, 4000, 11000, 2000, 3000, 5500, 30000]
    df = spark.createDataFrame(
        [(i, dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=t)) for i, t in enumerate(times)],
        "seq long, t timestamp",
    )
    got = {r.seq: r.late for r in windows.mark_late(df, "seq", "t", 5, 5).collect()}
    assert [got[i] for i in range(len(times))] == [False, False, False, True, True, False, False]


op_strategy = st.tuples(
    st.sampled_from(["c", "u", "d"]), st.sampled_from([1, 2, 3, None]), st.sampled_from([1, 2, 3])
).map(lambda t: (t[0], None if t[0] == "c" else t[1], None if t[0] == "d" else t[2]))


@settings(max_examples=25, deadline=None)
@given(st.lists(op_strategy, min_size=1, max_size=30))
def test_set_based_mutations_equal_row_by_row(spark, ops):
    rows = change_rows(ops)
    rows = rows + rows[: len(rows) // 3]  # redelivered copies count once
    log = cdc.changelog(spark.createDataFrame(rows, CHANGE_SCHEMA))
    got = cdc.apply_mutations(None, log, "id", "change_seq", "created_at").collect()
    assert sorted((r.id, r.created_at) for r in got) == mutations_model(rows[: len(ops)])


@settings(max_examples=25, deadline=None)
@given(st.lists(op_strategy, min_size=1, max_size=30))
def test_mirror_equal_row_by_row(spark, ops):
    rows = change_rows(ops)
    log = cdc.changelog(spark.createDataFrame(rows, CHANGE_SCHEMA))
    got = sorted((r.id, r.name) for r in cdc.mirror(log, "id", "change_seq", ["name"]).collect())
    replica: dict[int, str] = {}
    for seq, _, op, before, after in rows:
        same = (before and before[0]) == (after and after[0])
        if op in ("u", "d") and before is not None and before[0] is not None and not (op == "u" and same):
            replica.pop(before[0], None)
        if op in ("c", "u") and after is not None and after[0] is not None:
            replica[after[0]] = after[1]
    assert got == sorted(replica.items())


def test_ledger_restore_and_cover(spark):
    ledger = spark.createDataFrame([
        (1, '[{"partition":0,"topic":"t","untilOffset":5,"fromOffset":0},'
            '{"partition":1,"topic":"t","untilOffset":2,"fromOffset":0}]'),
        (2, '[{"partition":0,"topic":"t","untilOffset":9,"fromOffset":5}]'),
    ], "id long, offset string")
    starts = {(r.topic, r.partition): r.start_offset for r in offsets.restore_offsets(ledger).collect()}
    assert starts == {("t", 0): 9, ("t", 1): 2}
    recs = spark.createDataFrame(
        [("t", 0, o) for o in [0, 4, 4, 5, 8, 9, 12]] + [("t", 1, 1), ("u", 0, 0)],
        "topic string, partition int, offset long",
    )
    got = sorted((r.topic, r.partition, r.offset, r.batch_id)
                 for r in offsets.covering_batch(recs, ledger).collect())
    assert got == [("t", 0, 0, 1), ("t", 0, 4, 1), ("t", 0, 5, 2), ("t", 0, 8, 2), ("t", 0, 9, None),
                   ("t", 0, 12, None), ("t", 1, 1, 1), ("u", 0, 0, None)]
    entry = offsets.ledger_entry(offsets.capture_offsets(recs.where("topic = 't' AND partition = 0")),
                                 ledger).first()
    assert entry.id == 3
    assert '"partition":1,"topic":"t","untilOffset":2,"fromOffset":2' in entry.offset


def test_cogroup_empty_sides(spark):
    a = spark.createDataFrame([(1, 10), (1, 11), (None, 12)], "k int, v long")
    b = spark.createDataFrame([(2, 20), (None, 21)], "k int, v long")
    got = {r.key: (r.left_values, r.right_values) for r in relational.cogroup(a, b, "k", "k", "v", "v").collect()}
    assert got == {1: ([10, 11], []), 2: ([], [20]), None: ([12], [21])}


def test_zip_by_position_stops_at_shorter_side(spark):
    a = spark.createDataFrame([(x,) for x in [5, 3, 9]], "a int")
    b = spark.createDataFrame([(x,) for x in [40, 10, 30, 20]], "b int")
    got = sorted((r.k, r.a, r.b) for r in relational.zip_by_position(a, b, ["a"], ["b"]).collect())
    assert got == [(1, 3, 10), (2, 5, 20), (3, 9, 30)]
