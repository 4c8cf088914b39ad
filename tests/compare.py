"""Compare a Spark result with the answer of expected-answer SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir: str, sql: str):
    """Run ``sql`` in DuckDB with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def assert_same(df, data_dir: str, sql: str):
    """The Spark frame and the SQL answer hold the same bag of rows, same columns."""
    cols, rows = duck(data_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    expected = sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)
    got = rows_of(df)
    assert len(got) == len(expected), (len(got), len(expected))
    diffs = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not diffs, diffs[:5]
