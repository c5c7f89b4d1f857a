"""Compare a Spark DataFrame with a DuckDB query result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("geo_events", "geo_events_late", "geo_cities", "geo_cities_csv")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str, digits: int = 9) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    out = []
    for r in rows:
        out.append(tuple(_norm(v, digits) for v in r))
    return sorted(out, key=_key), names


def diff(df, con, sql: str, digits: int = 9) -> str | None:
    """None when equal, else a short description of the difference."""
    a = spark_rows(df, digits)
    b, names = duck_rows(con, sql, digits)
    if [c.lower() for c in df.columns] != [n.lower() for n in names]:
        return f"columns differ: {df.columns} vs {names}"
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:3]
    only_b = [r for r in b if r not in sa][:3]
    return f"rows {len(a)} vs {len(b)}; spark only {only_a}; sql only {only_b}"
