"""Digests of long runs of rows, computed as the rows stream through a task."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from rillet.llm.storage import small_batches


def joined_sha256(rows: DataFrame, key: str, order: str, line: str, separator: str) -> DataFrame:
    """SHA-256 of each key's ``line`` values in ``order``, joined by ``separator``.

    Returns ``key`` and ``sha256`` in lower-case hex.  A key's rows pass
    through one task in order, since the digest allows nothing else, but they are
    sorted by Spark and never held together.
    """
    small_batches(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done, kind = [], batch.schema.field(key).type
            for owner, text in zip(batch[key].to_pylist(), batch[line].cast(pa.binary()).to_pylist()):
                if digest is None or owner != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = owner, hashlib.sha256(text)
                else:
                    digest.update(separator.encode())
                    digest.update(text)
            yield as_batch(done, kind)
        if digest is not None:
            yield as_batch([(current, digest.hexdigest())], kind)

    def as_batch(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        keys, values = zip(*done) if done else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(values, pa.string())], [key, "sha256"])

    in_order = rows.select(key, order, line).repartition(key).sortWithinPartitions(key, order).select(key, line)
    return in_order.mapInArrow(run, f"{key} {rows.schema[key].dataType.simpleString()}, sha256 string")
