"""Order-insensitive comparison of query results, with a tolerance for unrounded doubles."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["temperature_feed", "humidity_feed", "sites", "band_profiles", "goods_checks"]


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if hasattr(v, "is_finite"):  # Decimal
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 6)) if isinstance(x, float) else (2, str(x)) for x in row)


def rows_equal(got: list, expected: list, rel=1e-9) -> list:
    """Differences between two row lists (empty when they match as multisets)."""
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if len(g) != len(e):
        return [("row count", len(g), len(e))]
    bad = []
    for a, b in zip(g, e):
        if len(a) != len(b):
            bad.append((a, b))
            continue
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                if not math.isclose(x, float(y), rel_tol=rel, abs_tol=1e-9):
                    bad.append((a, b))
                    break
            elif x != y:
                bad.append((a, b))
                break
    return bad
