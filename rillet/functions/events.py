"""JSON event lines to typed ``(name, event_time)`` columns.

The payload is parsed once into a VARIANT, so the JSON token type of each
field is known exactly: a name given as a number or ``null`` is not a name,
and a time may be an integral JSON number (``123`` or ``123.0``) or a string
of ASCII digits.  All of it stays inside the JVM and whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A timestamp counts microseconds in 64 bits, which bounds its milliseconds.
_MAX_MS = (2**63 - 1) // 1000


def with_json_value(df: DataFrame, text: Column, out_col: str) -> DataFrame:
    """Add a text that is exactly one JSON value as VARIANT, else null.

    The last of several equal keys in an object counts.  The parser stops after the
    first value and ignores what follows.  Inside an array that ends with the text's
    own hash, any further text either breaks the array or moves the hash from its
    place.  The parsed array is a column of its own, so each text is parsed once.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = F.xxhash64(text)
    parsed = df.withColumns({
        "_array": F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))), "_mark": mark,
    })
    whole = F.try_variant_get("_array", "$[1]", "bigint") == F.col("_mark")
    return parsed.withColumn(out_col, F.when(whole, F.try_variant_get("_array", "$[0]", "variant"))).drop("_array", "_mark")


def _integral_millis(v: Column) -> Column:
    """Integral milliseconds of ``$.time`` in a parsed object, else null."""
    kind = F.schema_of_variant(F.try_variant_get(v, "$.time", "variant"))
    as_decimal = F.try_variant_get(v, "$.time", "decimal(38,18)")
    as_text = F.try_variant_get(v, "$.time", "string")
    ms = (
        F.when(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"),
               F.try_variant_get(v, "$.time", "bigint"))
        .when((kind.startswith("DECIMAL") | (kind == "DOUBLE"))
              & (as_decimal == F.floor(as_decimal)),
              as_decimal.try_cast("bigint"))
        .when((kind == "STRING") & as_text.rlike("^[0-9]+\\z"), as_text.try_cast("bigint"))
    )
    return F.when(ms.between(-_MAX_MS, _MAX_MS), ms)


def parse_json_events(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``valid``, ``name``, ``time_ms`` and ``event_time`` to JSON event lines.

    Valid: one JSON object whose ``name`` is a JSON string and whose ``time``
    is integral milliseconds since the epoch; extra keys and white space are
    allowed.  ``name`` and the times are null for invalid lines.  The payload
    is parsed once in its own projection and the fields are read from it, so
    the JSON parse runs once per row.
    """
    parsed = with_json_value(df, F.col(payload_col), "_v")
    v = F.col("_v")
    fields = parsed.withColumn(
        "_ok_shape",
        F.coalesce(
            F.schema_of_variant(v).startswith("OBJECT")
            & (F.schema_of_variant(F.try_variant_get(v, "$.name", "variant")) == "STRING"),
            F.lit(False),
        ),
    ).withColumn("_ms", _integral_millis(v))
    valid = F.col("_ok_shape") & F.col("_ms").isNotNull()
    return (
        fields.withColumn("valid", valid)
        .withColumn("name", F.when(valid, F.try_variant_get(v, "$.name", "string")))
        .withColumn("time_ms", F.when(valid, F.col("_ms")))
        .withColumn("event_time", F.timestamp_millis(F.col("time_ms")))
        .drop("_v", "_ok_shape", "_ms")
    )
