"""Helpers to compare a Spark result with a DuckDB statement over the same landed tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

LANDED = ("vehicle_status", "station_status_docs", "station_info", "provider_docs", "weather_docs", "zone_features")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every landed table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def _close(a: collections.Counter, b: collections.Counter) -> bool:
    """Whether rows pair up with equal values, floats aside that differ only by rounding."""

    def order(row):
        return [(isinstance(x, float), x is None, str(x)) for x in sorted(row, key=lambda x: isinstance(x, float))]

    def same(x, y):
        return math.isclose(x, y, rel_tol=3e-9) if isinstance(x, float) and isinstance(y, float) else x == y

    left, right = sorted(a.elements(), key=order), sorted(b.elements(), key=order)
    return len(left) == len(right) and all(same(x, y) for p, q in zip(left, right) for x, y in zip(p, q, strict=True))


def diff(df, con, sql: str, limit: int = 5) -> str:
    """Empty when the two results are equal as bags of rows, else a short description."""
    a, b = spark_rows(df), duck_rows(con, sql)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    if _close(only_a, only_b):
        return ""
    return (
        f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
        f"only in spark {sum(only_a.values())}: {list(only_a)[:limit]}; "
        f"only in sql {sum(only_b.values())}: {list(only_b)[:limit]}"
    )
