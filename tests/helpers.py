"""Comparison helpers: results as multisets of rows, doubles with tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from epiframe.sources.tables import table_path

TABLES = ("outcomes", "vaccinations", "outcome_feed", "vaccination_feed")


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    key = lambda r: tuple((v is None, round(v, 6) if isinstance(v, float) else str(v)) for v in r)
    return sorted(out, key=key)


def same_value(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual, expected, label=""):
    a, e = normalize_rows(actual), normalize_rows(expected)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"{label}: row width {len(ra)} vs {len(re_)}"
        ok = all(same_value(x, y) for x, y in zip(ra, re_))
        assert ok, f"{label}: row {i} differs: {ra} vs {re_}"


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(tables_dir, t)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def duckdb_rows_from_frames(sql: str, frames: dict):
    """Run SQL over pandas frames registered under their table names."""
    con = duckdb.connect()
    for name, pdf in frames.items():
        con.register(name, pdf)
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()
