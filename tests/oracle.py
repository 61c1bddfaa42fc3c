"""Helpers that compare a Spark result with the same result computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, decimal.Decimal):
        return ("f", round(float(v), 6))
    if isinstance(v, dict):
        return ("m", tuple(sorted((_norm(k), _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("a", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return v


def spark_rows(df) -> Counter:
    rows = []
    for r in df.collect():
        d = r.asDict(recursive=True)
        rows.append(tuple(_norm(d[c]) for c in df.columns))
    return Counter(rows)


def duck_rows(sql: str, folder: str, columns: list[str], tables: list[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(f"SELECT * FROM ({sql}) q")
    names = [d[0] for d in rel.description]
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        if isinstance(r, tuple):
            pass
        out.append(tuple(_norm(_duck_fix(d[c])) for c in columns))
    return Counter(out)


def _duck_fix(v):
    # DuckDB maps come back as dicts of key/value lists in some versions
    if isinstance(v, dict) and set(v) == {"key", "value"} and isinstance(v["key"], list):
        return dict(zip(v["key"], v["value"]))
    return v


def assert_same(df, sql: str, folder: str, tables: list[str]) -> int:
    got = spark_rows(df)
    want = duck_rows(sql, folder, df.columns, tables)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"spark-only rows {extra}; duckdb-only rows {missing}; "
                             f"sizes {sum(got.values())} vs {sum(want.values())}")
    return sum(got.values())
