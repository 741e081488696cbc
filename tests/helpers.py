"""Result comparison between a Spark DataFrame and rows computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from cartpulse.sources.tables import TABLE_NAMES, table_path


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in (*TABLE_NAMES, "release_calendar", "catalogue"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (x if not isinstance(x, float) else round(x, 6)))
                 for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_matches_sql(df, data_dir: str, sql: str, rel: float = 1e-9):
    """The DataFrame equals the SQL result as a multiset of rows (columns by position)."""
    con = duck(data_dir)
    expected = [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    names = [d[0] for d in con.description]
    assert names == df.columns, f"columns differ: {names} vs {df.columns}"
    got = spark_rows(df)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        assert _close(g, e, rel), f"row differs:\n spark {g}\n sql   {e}"
