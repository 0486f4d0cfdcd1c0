"""Made-up documents with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, component_id string, key string"


def sentence(rng: random.Random, count: int, letters: str = "abcdefgh") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(count)]


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Null, empty, blank, short, long, equal, nearly equal and overlapping texts."""
    rng = random.Random(4)
    base, shared = sentence(rng, 200), " ".join(sentence(rng, 90))
    found: dict[int, str | None] = {0: None, 1: "", 2: " \t\n", 3: "One", 4: "one", 5: "... 123 !?", 6: "é ß 字", 7: "two words"}
    for i in range(10, 22):
        words = list(base)
        for at in rng.sample(range(200), i - 10):
            words[at] = "changed" + str(i)
        found[i] = " ".join(words)
    found[22] = found[23] = found[10].upper()
    for i in range(30, 36):
        found[i] = " ".join(sentence(rng, 40)) + "\n" + shared + "  " + " ".join(sentence(rng, 40))
    found[40] = " ".join(sentence(rng, 30_000))
    found[41] = "x" * 300_000
    found[42] = "again and " * 200
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with other columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 7 == 0 else ("aa", "bb")[i % 2], None if i % 5 == 0 else f"s{i % 3}", None, "x", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
