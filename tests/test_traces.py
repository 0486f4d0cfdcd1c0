"""Moved rows, reposts, error cascades and unusual hours of made-up rows, against plain models."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from change_models import CHANGE_SCHEMA, change_rows

from rillet.operators import aggregates, cascades, lineage, rates

START = dt.datetime(2026, 3, 2)


def origins_model(rows):
    live = {}
    for seq, _, op, before, after in rows:
        old, new = (before or [None])[0], (after or [None])[0]
        if op == "u" and old is not None and new is not None and old != new:
            first_id, first_seq, moves = live.pop(old, (old, seq, 0))
            live[new] = (first_id, first_seq, moves + 1)
        elif op in "cu" and new is not None:
            live.setdefault(new, (new, seq, 0))
        elif op in "du" and old is not None:
            live.pop(old, None)
    return sorted((i, *start) for i, start in live.items())


@pytest.mark.parametrize("seed", range(4))
def test_moved_rows_keep_their_start(spark, seed):
    rnd = random.Random(seed)
    ops = []
    for _ in range(80):
        op = rnd.choice("cuuuuud")
        ops.append((op, None if op == "c" else rnd.choice([1, 2, 3, 4, None]), None if op == "d" else rnd.choice([1, 2, 3, 4, None])))
    rows = change_rows(ops)
    got = lineage.row_origins(spark.createDataFrame(rows + rows[10:20], CHANGE_SCHEMA)).drop("source_table").collect()
    assert sorted(map(tuple, got)) == origins_model(rows)


def test_long_chain_of_moves(spark):
    rows = change_rows([("c", None, 0), *[("u", i, i + 1) for i in range(100)]])
    got = lineage.row_origins(spark.createDataFrame(rows, CHANGE_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [("user", 100, 0, 1, 100)]


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_median_is_exact(spark, width):
    rnd = random.Random(width)
    rows = [(rnd.choice("abc"), rnd.choice([-5, 0, 3, rnd.randint(-50, 50)]), rnd.randint(1, 3)) for _ in range(60)] + [("d", -4, 1), ("d", 9, 1)]
    df = spark.createDataFrame(rows, "k string, v long, n long")
    got = {r.k: r.m for r in aggregates.exact_median(df, ["k"], "v", "n", width, "m").collect()}
    assert got == {k: statistics.median([v for o, v, n in rows if o == k for _ in range(n)]) for k in {r[0] for r in rows}}


def test_followers_at_the_edges_of_the_span(spark):
    times = [("h", "a", 0), ("h", "b", 0), ("h", "b", 600), ("h", "b", 601), ("g", "b", 5), ("h", "c", 599), ("h", "c", 599), ("h", "a", 1200)]
    rows = [(h, m, START + dt.timedelta(seconds=s)) for h, m, s in times]
    got = cascades.followers(spark.createDataFrame(rows, "host string, module string, at timestamp"), "host", "module", "at", 600).collect()
    # b follows a at 600 but neither at 0 nor at 601; both c follow a and b.
    assert {(r.cause, r.module): (r.events, r.followed) for r in got} == {
        ("a", "b"): (4, 1), ("a", "c"): (2, 2), ("b", "c"): (2, 2), ("b", "a"): (2, 1), ("c", "b"): (4, 2),
    }


def test_floods_and_silences(spark):
    counts = {("x", h): 2 + h % 2 for h in range(40) if h != 30} | {("x", 35): 9, ("y", 3): 5, ("y", 60): 1}
    rows = [(k, START + dt.timedelta(hours=h, minutes=i)) for (k, h), n in counts.items() for i in range(n)]
    want = set()
    for key, first in (("x", 0), ("y", 3)):
        for hour in range(first + 24, 61):
            before, n = [counts.get((key, h), 0) for h in range(hour - 24, hour)], counts.get((key, hour), 0)
            if abs(n - statistics.mean(before)) > 3 * statistics.pstdev(before):
                want.add((key, hour, n))
    got = rates.unusual_hours(spark.createDataFrame(rows, "name string, at timestamp"), "name", "at").collect()
    assert {(r.name, int((r.hour_start - START).total_seconds() // 3600), r.cnt) for r in got} == want
    assert ("x", 30, 0) in want and ("x", 35, 9) in want and ("y", 60, 1) in want
