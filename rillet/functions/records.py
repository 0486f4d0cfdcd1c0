"""Parsing and rendering of delimited records: ``name,age`` lines and tuples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import split_keep_inner

# An age is an optional sign followed by ASCII digits only.
AGE_PATTERN = "^[+-]?[0-9]+\\z"


def comma_pieces(col: Column | str) -> Column:
    """Comma pieces with leading and inner empty pieces kept, trailing ones dropped."""
    return split_keep_inner(col, ",")


def parse_person(value: Column | str) -> Column:
    """Struct ``(name, age)`` of a ``name,age`` line, or null when it does not parse.

    The line parses when it has at least two comma pieces and piece 1 is an
    optional sign and ASCII digits fitting a 32-bit integer; extra pieces are
    ignored and the name is piece 0 exactly as written.
    """
    pieces = comma_pieces(value)
    age_text = F.get(pieces, 1)
    age = F.when(age_text.rlike(AGE_PATTERN), age_text.try_cast("int"))
    return F.when(
        (F.size(pieces) >= 2) & age.isNotNull(),
        F.struct(F.get(pieces, 0).alias("name"), age.alias("age")),
    )


def parse_persons(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``name`` and ``age`` (null when the line does not parse) and ``ok``.

    Same rule as ``parse_person``, staged so the comma split runs once per row.
    """
    pieces = df.withColumn("_pieces", comma_pieces(value_col))
    age_text = F.get(F.col("_pieces"), 1)
    typed = pieces.withColumn(
        "_age", F.when(age_text.rlike(AGE_PATTERN), age_text.try_cast("int"))
    )
    ok = (F.size("_pieces") >= 2) & F.col("_age").isNotNull()
    return (
        typed.withColumn("ok", ok)
        .withColumn("name", F.when(ok, F.get(F.col("_pieces"), 0)))
        .withColumn("age", F.when(ok, F.col("_age")))
        .drop("_pieces", "_age")
    )


def tuple_line(*cols: str) -> Column:
    """Render columns as ``(a,b,c)``: plain decimals, ``null`` for nulls, no spaces."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))
