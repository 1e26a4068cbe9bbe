"""Comparison helpers: Spark results against DuckDB statements or pandas."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "listings",
    "datasets",
    "upload_lines",
    "run_records",
    "run_predictions",
    "face_gallery",
    "face_captures",
    "appraisal_requests",
)


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _nested(value):
    """Arrays and structs as lists and tuples of plain values, whichever library made them."""
    if isinstance(value, dict):
        return tuple(_nested(v) for v in value.values())
    if isinstance(value, tuple):
        return tuple(map(_nested, value))
    return [_nested(v) for v in value] if isinstance(value, (list, np.ndarray)) else value


def _same(a, b, rel, abs_tol):
    a, b = _nested(a), _nested(b)
    if isinstance(a, (datetime.date, pd.Timestamp)) and isinstance(b, (datetime.date, pd.Timestamp)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    if a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NA or a is pd.NaT:
        return b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NA or b is pd.NaT
    if b is None or b is pd.NA or b is pd.NaT or (isinstance(b, float) and math.isnan(b)):
        return False
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _naive_utc(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.copy()
    for c in frame.columns:
        if isinstance(frame[c].dtype, pd.DatetimeTZDtype):
            frame[c] = frame[c].dt.tz_convert("UTC").dt.tz_localize(None)
    return frame


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key, rel=1e-9, abs_tol=1e-6):
    """Match two frames row by row after sorting on ``key``; numbers within tolerance."""
    key = list(key)
    actual, expected = _naive_utc(actual), _naive_utc(expected)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.sort_values(key, na_position="first").reset_index(drop=True)
    e = expected.sort_values(key, na_position="first").reset_index(drop=True)
    a = a.astype(object).where(a.notna(), None)
    e = e.astype(object).where(e.notna(), None)
    bad = []
    for i in range(len(a)):
        for c in a.columns:
            if not _same(a.at[i, c], e.at[i, c], rel, abs_tol):
                bad.append((i, c, a.at[i, c], e.at[i, c], a.loc[i, key].tolist()))
    assert not bad, bad[:10]
