"""Relational operators: joins, cogroup, positional zip and set operations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.ordered import with_position


def equi_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: list[str],
    right_keys: list[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on key lists; SQL equality by default, ``<=>`` when ``null_safe``."""
    conds = [
        left[lk].eqNullSafe(right[rk]) if null_safe else left[lk] == right[rk]
        for lk, rk in zip(left_keys, right_keys)
    ]
    return left.join(right, reduce(lambda a, b: a & b, conds), how)


def cogroup(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_value: str,
    right_value: str,
    key_name: str = "key",
    left_name: str = "left_values",
    right_name: str = "right_values",
) -> DataFrame:
    """One row per key of either side with both sides' sorted value lists.

    Both sides are tagged and unioned, then grouped once; a side without the
    key gives an empty list.  Null keys form one group.  Each list holds a
    whole group in one row, so a group must fit in a task's memory.
    """
    tagged = left.select(
        F.col(left_key).alias(key_name), F.col(left_value).alias("_l"), F.lit(None).alias("_r")
    ).unionByName(
        right.select(
            F.col(right_key).alias(key_name), F.lit(None).alias("_l"), F.col(right_value).alias("_r")
        ),
        allowMissingColumns=False,
    )
    return tagged.groupBy(key_name).agg(
        F.sort_array(F.collect_list("_l")).alias(left_name),
        F.sort_array(F.collect_list("_r")).alias(right_name),
    )


def zip_by_position(
    left: DataFrame,
    right: DataFrame,
    left_order: list[Column | str],
    right_order: list[Column | str],
    pos_col: str = "k",
) -> DataFrame:
    """Pair the k-th row of ``left`` with the k-th row of ``right``.

    Positions come from a distributed global numbering of each side; the
    pairing is an equi-join on the position, so rows beyond the shorter side
    drop out.
    """
    lp = with_position(left, left_order, pos_col)
    rp = with_position(right, right_order, pos_col)
    return lp.join(rp, pos_col, "inner")


def subtract_keep_duplicates(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Left rows whose key never occurs on the right; left repeats are kept.

    Nulls compare equal (a null-safe anti join), which differs from both
    ``EXCEPT`` (removes repeats) and ``EXCEPT ALL`` (subtracts counts).
    """
    keys = right.select(*on).distinct()
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(keys[c]) for c in on])
    return left.join(keys, cond, "left_anti")


def intersect_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows present on both sides."""
    return left.intersect(right)


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenation by column name; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def keep_where(df: DataFrame, cond_col: str, cols: list[str]) -> DataFrame:
    """Rows of ``df`` whose boolean ``cond_col`` is true, projected to ``cols``.

    A plain filter on a column computed by earlier projections is pushed
    beneath them with every expression inlined, so a costly parse would run
    once for the filter and again for the output.  Emitting each kept row as
    a one-element array (null otherwise) and unnesting it keeps the computed
    columns computed once.
    """
    row = F.struct(*[F.col(c) for c in cols])
    return df.select(F.inline(F.when(F.col(cond_col), F.array(row))))
