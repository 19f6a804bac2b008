"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("party_feed", "cause_code_list", "vehicle_code_list")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return (0, "")
        return (1, round(f, 6))
    if isinstance(v, datetime.datetime):
        return (2, v.isoformat())
    if isinstance(v, datetime.date):
        return (2, v.isoformat())
    return (3, str(v))


def _key(row):
    return tuple(_norm(v) for v in row)


def compare_rows(spark_cols, spark_rows, duck_cols, duck_rows, ordered=False, tol=1e-6):
    """None when equal; otherwise a short description of the first difference."""
    if list(spark_cols) != list(duck_cols):
        return f"columns differ: {spark_cols} vs {duck_cols}"
    if len(spark_rows) != len(duck_rows):
        return f"row counts differ: {len(spark_rows)} vs {len(duck_rows)}"
    a = [tuple(r) for r in spark_rows]
    b = [tuple(r) for r in duck_rows]
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        for c, u, v in zip(spark_cols, x, y):
            if _norm(u) == _norm(v):
                continue
            if isinstance(u, (int, float)) and isinstance(v, (int, float)) and u is not None and v is not None:
                if abs(float(u) - float(v)) <= tol * max(1.0, abs(float(v))):
                    continue
            return f"row {i} column {c}: {u!r} vs {v!r}"
    return None
