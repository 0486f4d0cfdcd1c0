"""Benchmark passages against a plain search on made-up texts."""

from __future__ import annotations

import re

import pytest

from rillet.llm import decontamination

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


@pytest.fixture(scope="module")
def items(texts) -> list[tuple]:
    """Made-up test items: passages of the documents in other case and punctuation, short, empty and repeated ones."""
    quoted = (texts[40] or "").split()
    return [
        (1, " ".join(quoted[50:75]).upper()), (2, "--".join(quoted[60:70])), (3, "Two... WORDS"), (4, None), (5, "?!"),
        (6, "é ß 字"), (7, "again and " * 8), (7, "again and " * 8), (None, " ".join(quoted[900:930])), (8, "never seen in any text at all by anyone who reads it"),
    ]


@pytest.mark.parametrize("block", [2_000_000, 9])
def test_passages_are_found(spark, docs, texts, items, block):
    windows = {}
    for item, text in items:
        words = words_of(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item)
    found = decontamination.find_benchmark_passages(docs, spark.createDataFrame(items, "item_id int, text string"), into="key", block=block)
    assert found.columns == docs.columns
    got = {r.doc_id: r.key for r in found.collect()}
    for i, text in texts.items():
        words, hit, known = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    known |= windows[tuple(words[at : at + size])]
        assert (got[i]["n_words"], got[i]["n_hit"]) == (len(words), len(hit))
        assert got[i]["items"] == sorted(str(k) for k in known if k is not None)
        spans = [(text or "").encode()[s.start : s.stop].decode() for s in got[i]["spans"]]
        assert [w for s in spans for w in words_of(s)] == [w for k, w in enumerate(words) if k in hit]


def test_only_the_passages_go(spark, docs, texts, items):
    kept = decontamination.decontaminate(docs, spark.createDataFrame(items, "item_id int, text string"))
    got = {r.doc_id: r.text for r in kept.collect()}
    assert kept.columns == docs.columns
    assert set(texts) - set(got) == {6, 7, 42}
    quoted = texts[40].split()
    assert got[40] == " ".join(quoted[:50]) + "  " + " ".join(quoted[75:900]) + "  " + " ".join(quoted[930:])
    assert all(got[i] == texts[i] for i in got if i != 40)


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], "item_id int, text string")
    assert {r.benchmark_hits.n_hit for r in decontamination.find_benchmark_passages(docs, none).collect()} == {0}
    assert decontamination.find_benchmark_passages(docs.limit(0), none).count() == 0
