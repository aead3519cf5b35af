"""Helpers to compare Spark results with DuckDB results or hand-written rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("postulantes", "postulantes_lineas", "arbitrios_jm")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if v.__class__.__name__ == "Decimal":
        return round(float(v), 6) + 0.0
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(expected, actual, limit: int = 5) -> str:
    e, a = as_multiset(expected), as_multiset(actual)
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    return f"missing {len(list((e - a).elements()))}: {missing}\nextra {len(list((a - e).elements()))}: {extra}"
