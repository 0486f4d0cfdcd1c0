"""Catching up on a made-up message log, and the saved offsets' lag, against plain models."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from rillet.operators import offsets
from rillet.session import work_path
from rillet.streaming.catch_up import LogConsumer, catch_up, records_read

LEDGER = "id long, saved_at timestamp, offset string"
RECORDS = "topic string, partition int, offset long, timestamp timestamp"
START = dt.datetime(2026, 3, 2)


def made_up_log(seed):
    """Partitions with gaps and redelivered records; the ledger lists some of them, and one that has no records."""
    rng = random.Random(seed)
    log = {p: sorted(rng.sample(range(300), rng.randint(1, 80))) for p in range(5)}
    rows = [("t", p, o, START + dt.timedelta(seconds=o + rng.randint(-2, 2))) for p, own in log.items() for o in own]
    entries, at = [], {p: 0 for p in (0, 1, 2, 9)}
    for i in range(1, 5):
        moved = {p: rng.randint(0, 60) for p in at if rng.random() < 0.7}
        ranges = [{"partition": p, "topic": "t", "untilOffset": at[p] + n, "fromOffset": at[p]} for p, n in moved.items()]
        at |= {p: at[p] + n for p, n in moved.items()}
        entries.append((i, START + dt.timedelta(seconds=40 * i), json.dumps(ranges)))
    return log, rows + rng.sample(rows, len(rows) // 4), entries


def saved(entries):
    return {r["partition"]: r["untilOffset"] for _, _, offset in entries for r in json.loads(offset)}


@pytest.mark.parametrize("seed,limit", [(0, 13), (1, 50), (2, 1000)])
def test_runs_resume_from_the_ledger(spark, seed, limit):
    log, rows, entries = made_up_log(seed)
    records, ledger = spark.createDataFrame(rows, RECORDS), spark.createDataFrame(entries, LEDGER)
    folder = work_path(spark, "catch_up_test")
    got = {r.partition: (r.start_offset, r.end_offset, r.records) for r in catch_up(records, ledger, folder, limit).collect()}
    starts = {p: own[-1] + 1 for p, own in log.items()} | saved(entries)
    assert got == {
        p: (start, max([start, *[o + 1 for o in log.get(p, [])]]), sum(o >= start for o in log.get(p, []))) for p, start in starts.items()
    }
    appended = spark.read.parquet(f"{folder}/ledger").orderBy("id").collect()
    assert [r.id for r in appended] == list(range(5, 5 + len(appended)))
    for before, after in zip(appended, appended[1:]):
        until = {r["partition"]: r["untilOffset"] for r in json.loads(before.offset)}
        assert until == {r["partition"]: r["fromOffset"] for r in json.loads(after.offset)}


def test_results_without_their_ledger_row_do_not_count(spark):
    _, rows, entries = made_up_log(3)
    records, ledger = spark.createDataFrame(rows, RECORDS), spark.createDataFrame(entries, LEDGER)
    failures = iter([False, True])

    def process(batch):
        if next(failures, False):
            raise OSError("made-up failure of the store")
        return records_read(batch)

    consumer = LogConsumer(records, ledger, work_path(spark, "failing_consumer"), process, 20)
    with pytest.raises(OSError):
        consumer.run(5)
    spark.createDataFrame([("t", 0, 10**6)], "topic string, partition int, records long").write.parquet(f"{consumer.folder}/results/batch=99")
    while not consumer.run(1):
        pass
    total = sum(r.records for r in consumer.results().collect())
    assert total == sum(r.records for r in catch_up(records, ledger, work_path(spark, "whole"), 10**6).collect())


@pytest.mark.parametrize("seed", range(3))
def test_lag_uses_the_records_stamped_by_then(spark, seed):
    _, rows, entries = made_up_log(seed)
    got = offsets.lag_history(spark.createDataFrame(rows, RECORDS), spark.createDataFrame(entries, LEDGER)).collect()
    want = []
    for i, at, offset in entries:
        for r in json.loads(offset):
            end = max((o + 1 for _, p, o, t in rows if p == r["partition"] and t <= at), default=None)
            want.append((i, r["partition"], r["untilOffset"], end, None if end is None else end - r["untilOffset"]))
    assert sorted(((r.id, r.partition, r.until_offset, r.end_offset, r.lag) for r in got), key=str) == sorted(want, key=str)
