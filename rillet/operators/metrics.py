"""Metrics computed as a by-product of a pass that writes data elsewhere."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation


def write_observed(df: DataFrame, path: str, metrics: list[Column]) -> dict:
    """Write ``df`` to ``path`` as Parquet and return ``metrics`` of that same pass.

    The metrics ride along the write as an observation: they are merged
    from successful task attempts only, so a retried task does not count
    its rows twice.
    """
    obs = Observation(f"rillet-{uuid.uuid4().hex}")
    df.observe(obs, *metrics).write.mode("overwrite").parquet(path)
    return obs.get
