"""User-defined aggregates and table functions on made-up rows."""

from __future__ import annotations

import random

import pytest

from rillet.functions.pairs import register_word_pairs
from rillet.operators import user_aggregates
from rillet.operators.user_aggregates import FadingSum, aggregate_by_key


@pytest.mark.parametrize("parts,held", [(1, 100_000), (7, 100_000), (7, 3)])
def test_fading_sums_do_not_depend_on_partitions(spark, monkeypatch, parts, held):
    monkeypatch.setattr(user_aggregates, "_STATES_HELD", held)
    rng = random.Random(5)
    rows = [(rng.choice(["hot", "hot", "", "a", "é", "A"]), rng.randint(0, 10_000), rng.randint(0, 4)) for _ in range(3000)] + [("none", 5, 0)]
    df = spark.createDataFrame(rows, "word string, time long, value int").repartition(parts)
    got = {r.word: (r.time, r.score) for r in aggregate_by_key(df, "word", FadingSum(1000)).collect()}
    assert set(got) == {w for w, _, _ in rows}
    for word, (time, score) in got.items():
        own = [(t, n) for w, t, n in rows if w == word]
        assert time == max(t for t, _ in own)
        assert score == pytest.approx(sum(n * 0.5 ** ((time - t) / 1000) for t, n in own))


def test_word_pairs_in_sql(spark):
    register_word_pairs(spark)
    lines = [("a a  a",), (" b\tc d ",), ("one",), ("",), (None,)]
    spark.createDataFrame(lines, "line string").createOrReplaceTempView("made_up_lines")
    got = spark.sql("SELECT p.* FROM made_up_lines, LATERAL word_pairs(line) p").collect()
    assert sorted(map(tuple, got)) == [("a", "a"), ("a", "a"), ("b\tc", "d")]
