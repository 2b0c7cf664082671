"""Comparing a Spark result with rows from DuckDB, order-insensitively, with float tolerance."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ["heartbeats", "breaths", "confound_frames", "pilot_design", "main_design", "rejected_recordings"]


def duck(base_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__), _norm(v) if v is not None else 0) for v in row)


def same_value(a, b, tol=1e-7):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)):
        return len(a) == len(b) and all(same_value(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, datetime.datetime) and isinstance(b, datetime.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_df, base_dir: str, sql: str, tol: float = 1e-7):
    cols, expected = duck(base_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    got_sorted = sorted(got, key=_key)
    exp_sorted = sorted(expected, key=_key)
    for g, e in zip(got_sorted, exp_sorted):
        for name, a, b in zip(cols, g, e):
            assert same_value(a, b, tol), (name, g, e)
