"""Comparison helpers for tests: DuckDB over the same tables, multiset equality."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["comment_rows", "comment_csv_lines", "unscored_comments", "rater_votes", "score_revisions",
          "publications"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "__float__") and not isinstance(v, (bool, int, float)):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(type(v).__name__ == "float" and round(v, 9) or v))
                 for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(spark_rows, expected_rows, tol: float = 1e-9):
    """Equal as multisets, floats compared within ``tol``."""
    got = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_key)
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    for g, e in zip(got, exp):
        assert all(_close(a, b, tol) for a, b in zip(g, e)), f"rows differ: {g} vs {e}"
