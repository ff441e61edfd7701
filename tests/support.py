"""Shared test helpers: DuckDB views over the input tables and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "order_feed", "customer_cdc", "cdc_json_feed", "activity_stream", "keyed_target",
    "keyed_updates", "shop_txns", "account_history",
)


def data_dir(scale: str = "sf0.01") -> str:
    """The folder of one scale of the test tables, below $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def _coarse(v):
    if isinstance(v, float):
        return ("f", float(f"{v:.5g}"))
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return ("v", repr(v))


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _tolerant_equal(got: Counter, want: Counter) -> bool:
    a = sorted(got.elements(), key=_coarse)
    b = sorted(want.elements(), key=_coarse)
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def assert_same(df, con, sql, columns=None):
    """The Spark result equals the SQL result as a multiset over ``columns``
    (floating-point values within a relative 1e-9)."""
    columns = list(columns or df.columns)
    got = rows_of_spark(df, columns)
    want = rows_of_duck(con, sql, columns)
    if got != want and not _tolerant_equal(got, want):
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {missing}"
        )
