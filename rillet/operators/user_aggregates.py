"""User-defined aggregates whose partial results merge across partitions.

Spark's own Python aggregates see a whole group at once.  Here an aggregate is a
state that rows start and that merges with others, so a key with very many rows is
reduced before the shuffle, and no task holds more than a bounded number of states.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame

_STATES_HELD = 100_000


class Aggregate(Protocol):
    """What a user defines; every method works on whole batches of rows.

    ``columns`` are the input columns and ``state`` the state's columns with their
    types.  Merging must not depend on order or grouping.
    """

    columns: list[str]
    state: str

    def start(self, rows: pd.DataFrame) -> pd.DataFrame:
        """The state of each row by itself, in the order of ``rows``."""

    def merge(self, states: pd.DataFrame, key: str) -> pd.DataFrame:
        """One state for each key, in the order in which the keys first appear."""


def aggregate_by_key(df: DataFrame, key: str, aggregate: Aggregate) -> DataFrame:
    """Reduce ``df`` to one state for each value of ``key``, which must not be null."""
    schema = f"{key} {df.schema[key].dataType.simpleString()}, {aggregate.state}"

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for rows in batches:
            states = aggregate.start(rows)
            states.insert(0, key, rows[key])
            held = aggregate.merge(states if held is None else pd.concat([held, states], ignore_index=True), key)
            if len(held) > _STATES_HELD:
                yield held
                held = None
        if held is not None:
            yield held

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """States come in order of their key, so only the last key may go on in the next batch."""
        held = None
        for states in batches:
            held = aggregate.merge(states if held is None else pd.concat([held, states], ignore_index=True), key)
            yield held.iloc[:-1]
            held = held.iloc[-1:]
        if held is not None:
            yield held

    partials = df.select(key, *aggregate.columns).mapInPandas(partial, schema)
    return partials.repartition(key).sortWithinPartitions(key).mapInPandas(final, schema)


class FadingSum:
    """Sum of ``value`` where an amount halves with every ``half_life`` microseconds.

    The state is the newest ``time`` seen, in microseconds, and the ``score`` at that time.
    """

    columns = ["time", "value"]
    state = "time long, score double"

    def __init__(self, half_life: int):
        self.half_life = half_life

    def start(self, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"time": rows["time"], "score": rows["value"].astype("float64")})

    def merge(self, states: pd.DataFrame, key: str) -> pd.DataFrame:
        newest = states.groupby(key, sort=False)["time"].transform("max")
        faded = states["score"] * 0.5 ** ((newest - states["time"]) / self.half_life)
        return pd.DataFrame({key: states[key], "time": newest, "score": faded}).groupby(key, sort=False, as_index=False).agg(
            {"time": "first", "score": "sum"}
        )
