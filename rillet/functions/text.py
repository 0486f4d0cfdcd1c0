"""Tokenizing and case mapping of text columns, with exact split rules.

Every split here follows the same rule, the one line-oriented jobs rely on:
split at each delimiter match, keep leading and inner empty tokens, drop the
empty tokens at the end; an empty string gives one empty token and a string
made only of delimiters gives none.  Spark's ``split`` keeps trailing empty
tokens, so the trailing delimiters are stripped first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter patterns (Java regular expressions) of the three token modes:
# a single space, a single white-space character (space, tab, newline,
# vertical tab, form feed, carriage return), and a run of characters other
# than ASCII letters, digits and underscore.
SPLIT_MODES = {
    "space": " ",
    "whitespace": "[ \\t\\n\\x0B\\f\\r]",
    "nonword": "[^A-Za-z0-9_]+",
}

# White space for blank-line checks: the same six characters.
BLANK_PATTERN = "^[ \\t\\n\\x0B\\f\\r]*\\z"


def split_keep_inner(col: Column | str, pattern: str) -> Column:
    """Split at ``pattern``; keep leading and inner empty pieces, drop trailing ones.

    ``pattern`` is one character or character class, with ``+`` for runs.  The
    trailing delimiters are looked for only where a run of them begins, so the
    time stays proportional to the text's length.
    """
    c = F.col(col) if isinstance(col, str) else col
    one = pattern.removesuffix("+")
    stripped = F.regexp_replace(c, f"(?<!{one}){one}++\\z", "")
    return (
        F.when((c != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def tokens(col: Column | str, mode: str = "space") -> Column:
    """Token array of a text column under one of the ``SPLIT_MODES``."""
    return split_keep_inner(col, SPLIT_MODES[mode])


def upper_full(col: Column | str) -> Column:
    """Locale-independent upper case with full Unicode mapping (sharp s to SS)."""
    return F.upper(F.col(col) if isinstance(col, str) else col)


def is_blank(col: Column | str) -> Column:
    """True for an empty string or one made only of white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(BLANK_PATTERN)


def utf8_text(col: Column | str) -> Column:
    """Binary to text as UTF-8; invalid byte sequences become U+FFFD, null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))
