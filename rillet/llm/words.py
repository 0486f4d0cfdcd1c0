"""Words of texts as 64-bit hashes, computed for whole Arrow batches.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, the same split as ``bytes.split()``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = re.compile(rb"[ \t-\r]")
_BLOCK_BYTES = 1 << 20
# Bytes of text at a time where several arrays are as long as the text.
SMALL_SLICE = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64."""
    out = np.full(count, base % (1 << 64), np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED_VALUES = BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_cached_powers = (powers(_BASE, 1), powers(_INVERSE, 1))


def prefix_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, kept between calls."""
    global _cached_powers
    if len(_cached_powers[0]) < count:
        _cached_powers = (powers(_BASE, 2 * count), powers(_INVERSE, 2 * count))
    return _cached_powers[0][:count], _cached_powers[1][:count]


def _blocks(texts: list[bytes]) -> Iterator[tuple[list[bytes], list[int]]]:
    """Texts in blocks of about a megabyte; long ones are cut at white space."""
    block, owners, size = [], [], 0
    for i, text in enumerate(texts):
        start = 0
        while start < len(text):
            stop = len(text)
            if stop - start > _BLOCK_BYTES:
                cut = _SPACE.search(text, start + _BLOCK_BYTES)
                stop = cut.start() if cut else stop
            block.append(text[start:stop])
            owners.append(i)
            size += stop - start
            start = stop
            if size >= _BLOCK_BYTES:
                yield block, owners
                block, owners, size = [], [], 0
    if block:
        yield block, owners


def word_hashes(texts: list[bytes], fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and where each text's words start.

    Text ``i`` has the hashes ``offsets[i]:offsets[i + 1]``.  ``fold_case``
    treats A-Z as a-z.
    """
    values = _FOLDED_VALUES if fold_case else BYTE_VALUES
    counts = np.zeros(len(texts) + 1, np.int64)
    found = []
    for block, owners in _blocks(texts):
        data = np.frombuffer(b"\n".join(block) + b"\n", np.uint8)
        space = _IS_SPACE[data]
        before = np.concatenate(([True], space[:-1]))
        starts = np.flatnonzero(before & ~space)
        ends = np.flatnonzero(space & ~before)
        power, inverse = prefix_powers(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * power[:-1], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * inverse[starts]))
        bounds = np.cumsum([0] + [len(x) + 1 for x in block])
        np.add.at(counts, np.array(owners) + 1, np.diff(np.searchsorted(starts, bounds)))
    return np.concatenate(found) if found else np.zeros(0, np.uint64), np.cumsum(counts)


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words (over text borders too)."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    for i, factor in enumerate(powers(0xD1342543DE82EF95, size + 1)[1:]):
        out += hashes[i : i + count] * factor
    return mix(out)


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, to bound a task's memory."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(lengths, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts[:-1], cuts[1:]):
            if stop > start:
                yield batch.slice(start, stop - start)


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes, null as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Row ``i`` holds ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64) if values.dtype == np.uint64 else values))
