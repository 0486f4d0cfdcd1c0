"""Order-insensitive comparison of a Spark result with DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def normalize(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return normalize(tuple(v))
    return v


def rows_key(row):
    return tuple((x is None, repr(x)) for x in row)


def duck_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(normalize(x) for x in r) for r in con.execute(sql).fetchall()]


def spark_rows(df):
    return [tuple(normalize(x) for x in r) for r in df.collect()]


def assert_same(df, sql: str, tables_dir: str):
    got = sorted(spark_rows(df), key=rows_key)
    want = sorted(duck_rows(sql, tables_dir), key=rows_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
