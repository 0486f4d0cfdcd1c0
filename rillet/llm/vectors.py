"""Vectors of a table as rows of double precision numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_matrix(blobs) -> np.ndarray:
    """One row per blob of doubles."""
    return np.frombuffer(b"".join(blobs), np.float64).reshape(len(blobs), -1)


def usable_vectors(embeddings: DataFrame, unit: bool) -> DataFrame:
    """``vec_id`` and the vector as a blob of doubles, scaled to length 1 if ``unit``.

    Vectors that are null, empty or zero or that hold null or non-finite
    components are left out, and so are those that have not the most common number of
    components (the smaller one of two equally common), as they compare with no other.
    """
    sizes = embeddings.groupBy(F.size("embedding").alias("size")).count().where("size > 0")
    common = sizes.orderBy(F.desc("count"), "size").first()
    embeddings = embeddings.where(F.size("embedding") == (common["size"] if common else 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, blobs = [], []
            for vec_id, vector in zip(batch["vec_id"].to_pylist(), batch["embedding"]):
                values = None if vector.values is None else vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                if values is None or not len(values) or not np.isfinite(values).all() or not values.any():
                    continue
                if unit:
                    values = values / np.abs(values).max()
                    values = values / np.sqrt(values @ values)
                ids.append(vec_id)
                blobs.append(values.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(blobs, pa.binary())], ["vec_id", "vector"])

    return embeddings.select("vec_id", "embedding").mapInArrow(run, "vec_id long, vector binary")
