"""Helpers for comparing job results with reference results."""

from __future__ import annotations

import math

TABLES = ("structures", "parcels", "roof_features", "ground_features", "parcel_batches", "catalog_files",
          "kml_files")


def duckdb_rows(sql: str, tables_dir: str):
    """Run reference SQL over the input tables registered as views."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    import datetime as dt

    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    return a == b


def same_rows(got, want, rel=1e-9, abs_=1e-9) -> tuple[bool, str]:
    """Order-free comparison of two row lists with a float tolerance. Rows are
    matched after sorting on their non-float values, then floats."""
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=lambda r: _key(_round(r)))
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=lambda r: _key(_round(r)))
    if len(g) != len(w):
        return False, f"{len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            return False, f"row {a} != expected {b}"
    return True, ""


def _round(r):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in r)
