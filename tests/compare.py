"""Row comparison for query results from Spark and DuckDB."""

from __future__ import annotations

import math

import pandas as pd


def _cell(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.value // 1000
    if hasattr(value, "isoformat") and hasattr(value, "hour"):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    return value


def normalize(rows: list[tuple]) -> list[tuple]:
    """Rows as comparable tuples: instants as UTC micros, NaN as a marker."""
    return [tuple(_cell(v) for v in row) for row in rows]


def rows_match(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """Compare two row multisets; floats within ``rel`` relative tolerance."""
    if len(actual) != len(expected):
        return False, f"row counts differ: {len(actual)} vs {len(expected)}"

    def key(row):
        return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v))) for v in row)

    a = sorted(normalize(actual), key=key)
    e = sorted(normalize(expected), key=key)
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                if not math.isclose(va, ve, rel_tol=rel, abs_tol=1e-12):
                    return False, f"{ra} != {re_}"
            elif va != ve and not (isinstance(va, (int, float)) and isinstance(ve, (int, float)) and va == ve):
                return False, f"{ra} != {re_}"
    return True, ""
