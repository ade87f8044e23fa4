"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    cur = con.execute(sql)
    return [tuple(_norm(x) for x in r) for r in cur.fetchall()], [d[0] for d in cur.description]


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same(df, con, sql, check_columns=True):
    got = rows_of_spark(df)
    want, cols = rows_of_duck(con, sql)
    if check_columns:
        assert list(df.columns) == cols, (df.columns, cols)
    got_s, want_s = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got_s) == len(want_s), (len(got_s), len(want_s))
    bad = [(g, w) for g, w in zip(got_s, want_s) if g != w]
    assert not bad, bad[:5]
