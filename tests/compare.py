"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import math
from decimal import Decimal

TABLES = ["users", "blood_tests", "biomarker_types", "biomarkers", "biomarker_mappings",
          "extracted_results", "test_updates", "erasure_requests", "reference_ranges",
          "unit_conversions"]


def duck(folder: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _sorted(rows):
    normed = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(normed, key=lambda r: repr(tuple(_coarse(x) for x in r)))


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got, expected) -> bool:
    g, e = _sorted(got), _sorted(expected)
    return len(g) == len(e) and all(_close(x, y) for x, y in zip(g, e))
