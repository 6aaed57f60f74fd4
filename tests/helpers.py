"""Comparison helpers: Spark rows against DuckDB rows, order-free, with float tolerance."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb


def duckdb_rows(data_dir: str, sql: str, tables=("ad_impressions", "holdout_scores", "score_requests", "embeddings")):
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, Decimal):
        return ("f", float(v))
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("n", None)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("s", v)


def _key(row):
    return tuple(("n", "") if x[0] == "n" else (x[0], round(x[1], 6)) if x[0] == "f" else x for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a[0] != b[0]:
        return False
    if a[0] == "f":
        if a[1] is None or b[1] is None:
            return a[1] is b[1]
        if math.isnan(a[1]) or math.isnan(b[1]):
            return math.isnan(a[1]) and math.isnan(b[1])
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_rows, sql_rows, rel=1e-9, abs_=1e-9):
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: repr(_key(r)))
    right = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=lambda r: repr(_key(r)))
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from SQL"
    for a, b in zip(left, right):
        assert all(_close(x, y, rel, abs_) for x, y in zip(a, b)), f"{a} != {b}"
