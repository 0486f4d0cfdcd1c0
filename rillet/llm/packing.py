"""Packing of tokenised documents into sequences of one length.

Each partition keeps a fixed number of open windows.  A document's tokens go to
the window where they fit best.  When they fit nowhere, the fullest window is
topped up with the document's next tokens and emitted, and the rest is placed
anew.  What is left open at the end of all partitions is merged at last.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.storage import settle, small_batches
from rillet.llm.words import text_slices

# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_MERGED = 1 << 62
# White space as SPLIT has it.  A long run is one piece of its own, less the last character before a word.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


@lru_cache(maxsize=1)
def _encodings(ranks: bytes, added: tuple[tuple[str, int], ...]):
    """The tokeniser, and one with the same vocabulary that takes white space as a single piece."""
    import tiktoken

    tokens = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return [tiktoken.Encoding("bpe", pat_str=split, mergeable_ranks=tokens, special_tokens=dict(added)) for split in (SPLIT, r"\s+")]


def encode(text: str, ranks: bytes, added: tuple[tuple[str, int], ...]) -> list[int]:
    """Token ids of a text.

    The look-ahead in ``SPLIT`` fails on runs of very many spaces, so these are cut out
    at the place where it would split them.
    """
    words, spaces = _encodings(ranks, added)
    ids, start = [], 0
    for run in _LONG_SPACE.finditer(text):
        ids += words.encode(text[start : run.start()], allowed_special="all")
        start = run.end() - (run.end() < len(text))
        ids += spaces.encode(text[run.start() : start])
    return ids + words.encode(text[start:], allowed_special="all")


class Windows:
    """Open windows of one partition, found by the room that is left in them."""

    def __init__(self, length: int, count: int, first_sequence: int):
        self.length, self.count, self.sequence = length, count, first_sequence
        self.rooms: list[tuple[int, int]] = []
        self.content: dict[int, list] = {}
        self.done: list[tuple] = []

    def place(self, doc_id: int, ids: np.ndarray, start: int, total: int) -> None:
        at = 0
        while at < len(ids):
            rest = len(ids) - at
            i = bisect_left(self.rooms, (rest, -1)) if rest < self.length else len(self.rooms)
            if i < len(self.rooms):
                room, window = self.rooms.pop(i)
            elif len(self.rooms) < self.count or rest >= self.length:
                room, window = self.length, self.sequence
                self.sequence += 1
                self.content[window] = []
            else:
                room, window = self.rooms.pop(0)
            taken = min(room, rest)
            self.content[window].append((doc_id, start + at, taken, ids[at : at + taken].tobytes(), total, window, self.length - room))
            at += taken
            if room > taken:
                insort(self.rooms, (room - taken, window))
            else:
                self.done += self.content.pop(window)

    def rows(self, open_too: bool = False) -> pa.RecordBatch:
        rows = self.done
        if open_too:
            rows = rows + [(*x[:5], None, None) for pieces in self.content.values() for x in pieces]
        self.done = []
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = zip(*rows) if rows else [[]] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [x.split()[0] for x in PIECES.split(", ")])


def pack(
    docs: DataFrame, ranks: bytes, added: Mapping[str, int], length: int = 2048, end_id: int = 1, open_windows: int = 64
) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` and pack them into sequences of ``length`` ids.

    ``ranks`` is the content of a byte-pair vocabulary file (a token in base64
    and its id on each line); ``added`` holds the tokens outside it, which are
    found in a text before it is split.  Each document is followed by ``end_id``; null and
    empty texts consist of that id alone.  Returns one row per piece: its
    document, where it starts there, its length and ids (little-endian 32-bit
    integers), the document's number of ids, and its sequence and offset in it.
    Sequences are full except for the last one of each merging task.  Rows
    with the same ``doc_id`` are packed one by one.
    """
    small_batches(docs.sparkSession)
    spread = docs.sparkSession.sparkContext.broadcast(ranks)
    whole = tuple(added.items())

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(length, open_windows, TaskContext.get().partitionId() << 32)
        for batch in text_slices(batches):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.array([*encode(text or "", spread.value, whole), end_id], "<u4")
                windows.place(doc_id, ids, 0, len(ids))
            yield windows.rows()
        yield windows.rows(open_too=True)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(length, 1, _MERGED | TaskContext.get().partitionId() << 32)
        for batch in batches:
            for row in batch.to_pylist():
                windows.place(row["doc_id"], np.frombuffer(row["ids"], "<u4"), row["start"], row["doc_tokens"])
            yield windows.rows()
        windows.done = [x for pieces in windows.content.values() for x in pieces]
        yield windows.rows()

    packed = settle(docs.select("doc_id", "text").mapInArrow(first, PIECES), "packed")
    left = packed.where("sequence_id is null")
    tokens = left.agg(F.sum("length")).first()[0] or 0
    tasks = 1 + tokens // (4096 * length)
    merged = left.repartition(tasks, "doc_id").sortWithinPartitions("doc_id", "start").mapInArrow(merge, PIECES)
    return packed.where("sequence_id is not null").union(settle(merged, "merged"))
