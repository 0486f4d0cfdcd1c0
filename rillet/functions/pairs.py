"""A table function for SQL: the pairs of neighbouring words in a line."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf

WORD_PAIRS = "word_pairs"


class WordPairs:
    """One row for each two neighbouring words; words are what stands between spaces."""

    def eval(self, line: str) -> Iterator[tuple[str, str]]:
        yield from pairwise(word for word in (line or "").split(" ") if word)


def register_word_pairs(spark: SparkSession) -> None:
    """Make ``word_pairs(line)`` known to SQL; call it with a lateral join."""
    spark.udtf.register(WORD_PAIRS, udtf(WordPairs, returnType="word string, next_word string", useArrow=True))
