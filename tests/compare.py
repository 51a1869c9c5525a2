"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("visit_lines", "store_sites", "food_access", "unemployment", "pop_density", "crime_rates")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int = 7):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (int, bool, str)):
        return v
    return str(v)


def normalize(rows, digits: int = 7):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, con, sql: str, digits: int = 7):
    got = normalize([tuple(r) for r in spark_df.collect()], digits)
    want = normalize(con.execute(sql).fetchall(), digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
