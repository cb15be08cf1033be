"""Helpers comparing a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

SOURCE_TABLES = ("buyer_accounts", "purchase_orders", "order_payments", "order_arrivals", "events", "order_events", "account_changes")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.01"))
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    """Sort key with floats left out, so rows pair up before floats are compared."""
    return tuple((0, "") if v is None else (1, "") if isinstance(v, float) else (2, repr(v)) for v in row)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def same_rows(actual, expected, ordered=False):
    """None when equal (floats within 1e-9), else a short description of the difference."""
    if len(actual) != len(expected):
        a, e = Counter(map(_key, actual)), Counter(map(_key, expected))
        return (f"{len(actual)} rows vs {len(expected)} expected; only in result {list((a - e).items())[:3]}; "
                f"only expected {list((e - a).items())[:3]}")
    if not ordered:
        actual, expected = sorted(actual, key=_key), sorted(expected, key=_key)
    for x, y in zip(actual, expected):
        if len(x) != len(y) or not all(_close(a, b) for a, b in zip(x, y)):
            return f"row differs: {x} vs expected {y}"
    return None


def assert_same_rows(spark_df, con, sql, ordered=False):
    problem = same_rows(rows_of_spark(spark_df), rows_of_duck(con, sql), ordered)
    assert problem is None, problem
