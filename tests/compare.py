"""Helpers comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("sim_runs", "sim_steps", "body_states", "export_ledger", "catalog_entries",
          "review_inbox", "purge_log", "purged_runs")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(v) + 0.0
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def diff(spark_rows: list[tuple], ref_rows: list[tuple], ordered: bool = False) -> str | None:
    """None when equal as multisets (or sequences); else a short description."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in ref_rows]
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if not _close(x, y):
            return f"row {i}: {x} != {y}"
    return None


def compare(df, sql: str, root: str, ordered: bool = False, subset: bool = False) -> str | None:
    """Compare ``df`` with the SQL's rows; ``subset`` compares only the SQL's columns (for
    results that also carry free-text columns)."""
    cols, ref = duckdb_rows(sql, root)
    if subset:
        df = df.select(*cols)
    if list(df.columns) != cols:
        return f"columns {df.columns} != {cols}"
    rows = [tuple(r) for r in df.collect()]
    return diff(rows, ref, ordered)
