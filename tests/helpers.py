"""Comparison helpers: DuckDB over the same Parquet tables, and row-set equality."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["movies", "ratings", "hero_names", "hero_links", "racks", "gpus", "inventory_requests"]


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows(df, places: int = 6) -> list[tuple]:
    return [tuple(_norm(x, places) for x in r) for r in df.collect()]


def norm_rows(rs, places: int = 6) -> list[tuple]:
    return [tuple(_norm(x, places) for x in r) for r in rs]


def same_bag(a, b) -> bool:
    key = lambda r: tuple((x is None, str(x)) for x in r)
    return sorted(a, key=key) == sorted(b, key=key)
