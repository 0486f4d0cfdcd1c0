"""Conversation repair and prefix trie against plain versions of themselves on made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from functools import lru_cache

import pytest

from rillet.llm import prefix_trie, turn_repair
from rillet.llm.digests import joined_sha256

TURNS = "conv_id long, turn int, role string, text string, cost string, path string"
SPACE = " \t\n\x0b\f\r"


@pytest.fixture(scope="module")
def talks() -> dict[int, list[tuple]]:
    """Made-up conversations: sound, damaged, long, repeated, and of null or blank turns only."""
    rng = random.Random(11)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    found = {i: [(t, rng.choice(roles), rng.choice(["Yes.", "No", "Why?", " ", None, "Text %d." % t])) for t in range(rng.randint(1, 7))] for i in range(40)}
    for i in range(40, 60):
        found[i] = [(t, ("system", "user", "assistant", "user", "assistant")[t], f"Turn {t} of {i % 3}.") for t in range(i % 6)] or [(None, None, None)]
    found[60] = [(t, "user" if t % 2 else "assistant", f"Turn {t}{'.' if t % 7 else ''}") for t in range(300)]
    found[61] = [(1, "user", "Same.")] * 9 + [(None, "assistant", "Same."), (None, "user", "Same."), (1, "user", "Cut\n")]
    return found


@pytest.fixture(scope="module")
def turns(spark, talks):
    rows = [(i, *turn, "x", None) for i, talk in talks.items() for turn in talk]
    return spark.createDataFrame(rows, TURNS).repartition(3)


def in_order(talk, missing):
    rows = [(t, missing if r is None else r, missing if x is None else x) for t, r, x in talk]
    return sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))


def cheapest(rows, faults):
    """Cost, letters and turns of the best edits, by trying all of them."""
    follows, names = {"": "u", "s": "u", "u": "a", "a": "u"}, {"u": "user", "a": "assistant"}

    @lru_cache(maxsize=None)
    def best(i, place, inserted):
        found = []
        if i == len(rows) and place in ("", "a"):
            found.append((0, "", ()))

        def add(cost, letter, turn, rest):
            found.append((cost + rest[0], letter + rest[1], turn + rest[2]))

        new = follows[place]
        if i < len(rows):
            _, role, text = rows[i]
            add(3, "D", (), best(i + 1, place, 0))
            if faults[i] not in ("blank", "duplicate"):
                cut = int(faults[i] == "truncated")
                add(2 + cut, "R", ((names[new], text),), best(i + 1, new, 0))
                if role[:1] == new or (place, role[:1]) == ("", "s"):
                    add(cut, "K", ((role, text),), best(i + 1, role[:1], 0))
        if inserted < 2:
            add(2, "I", ((names[new], ""),), best(i, new, inserted + 1))
        return min(found, default=(10**9, "", ()))

    return best(0, "", 0)


@pytest.mark.parametrize("bits", [1, 4, 16])
def test_repair_is_the_cheapest(turns, talks, bits):
    summary, repaired = turn_repair.repair_conversations(turns, bits)
    texts = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.position)):
        texts[r.conv_id].append((r.role, r.text))
    got = {r.conv_id: r for r in summary.collect()}
    assert set(got) == set(talks)
    for i, talk in talks.items():
        rows, faults, seen = in_order(talk, " "), [], set()
        for _, role, text in rows:
            whole = text.rstrip(SPACE)
            faults.append("blank" if not whole else "duplicate" if (role, text) in seen else None if whole[-1] in ".!?" else "truncated")
            seen.add((role, text))
        cost, audit, turns_left = cheapest(tuple(rows), tuple(faults))
        numbers = [t for t, _, _ in rows if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        assert (got[i].cost, got[i].audit, got[i].gaps, got[i].illegal) == (cost, audit, gaps, illegal)
        assert [got[i][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert texts[i] == list(turns_left)


def test_repair_of_an_empty_table(turns):
    summary, repaired = turn_repair.repair_conversations(turns.limit(0))
    assert summary.count() == repaired.count() == 0


@pytest.mark.parametrize("shard", [1024, 5])
def test_trie_counts(spark, turns, talks, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD", shard)
    without_turns = spark.createDataFrame([(i,) for i in (3, 900, 901)], "conv_id long")
    chosen = {i: [t for t in talk if t[0] is not None] for i, talk in talks.items() if i < 61} | {900: [], 901: []}
    nodes, ends = prefix_trie.prefix_trie(turns.where("turn is not null and conv_id < 61"), without_turns.union(turns.where("conv_id < 61").select("conv_id")))
    paths = {i: tuple((r, x) for _, r, x in in_order(talk, "")) for i, talk in chosen.items()}
    members, children = defaultdict(set), defaultdict(set)
    for i, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].add(i)
            if depth:
                children[path[: depth - 1]].add(path[:depth])

    leaves, saved = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        words = (len(own) - 1) * len(node[-1][1].encode().split()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += words
    want = {
        (min(own), len(n), min(members[n[:-1]]) if n else None, len(own), len(children[n]), leaves[n], saved[n], tuple(i for i in sorted(own) if paths[i] == n))
        for n, own in members.items()
    }
    listed = defaultdict(list)
    for r in ends.collect():
        listed[bytes(r.path)] += r.ends
    fields = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    got = [(*(r[f] for f in fields), tuple(sorted(listed[bytes(r.path)]))) for r in nodes.collect()]
    assert len(got) == len(want) and set(got) == want


def test_trie_of_an_empty_table(turns):
    nodes, ends = prefix_trie.prefix_trie(turns.limit(0), turns.limit(0))
    assert nodes.count() == ends.count() == 0


def test_joined_digest_spans_batches(spark):
    rows = spark.range(30_000).selectExpr("id % 3 as k", "id", "cast(id as string) as line").repartition(5)
    got = {r.k: r.sha256 for r in joined_sha256(rows, "k", "id", "line", ",").collect()}
    assert got == {k: hashlib.sha256(",".join(map(str, range(k, 30_000, 3))).encode()).hexdigest() for k in range(3)}
