"""Order-insensitive comparison of query results with a float tolerance."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

TABLES = ["loan_snapshots", "writeoff_records", "fx_quotes", "snapshot_text"]


def _norm(v):
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if f == 0:
            return 0.0
        return float(f"{f:.9g}")
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def normalize(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(got_cols, got_rows, want_cols, want_rows, rel=1e-7):
    assert list(got_cols) == list(want_cols), f"columns {got_cols} != {want_cols}"
    g, w = normalize(got_rows), normalize(want_rows)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), f"row {a} != {b}"
            else:
                assert x == y, f"row {a} != {b}"
