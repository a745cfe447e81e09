"""Comparing a Spark result with DuckDB's answer to the equivalent SQL."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("boot_sessions", "imu", "lidar", "lidar_returns", "can_frames", "fused", "clip_fused", "metrics_log", "drive_tracks")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


def spark_result(df) -> pd.DataFrame:
    return df.toPandas()


def _normalize(s: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(s):
        if getattr(s.dt, "tz", None) is not None:
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        return s.astype("datetime64[us]")
    if s.dtype == object:
        first = s.dropna()
        if len(first) and isinstance(first.iloc[0], (bytes, bytearray, memoryview)):
            return s.map(lambda v: None if v is None else bytes(v).hex())
        if len(first) and hasattr(first.iloc[0], "isoformat") and not isinstance(first.iloc[0], str):
            return pd.to_datetime(s)
    return s


def _sortable(s: pd.Series) -> pd.Series:
    if pd.api.types.is_float_dtype(s):
        return s.round(6)
    return s


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, keys=None, rel=1e-6, abs_tol=1e-9) -> None:
    """Same columns in the same order, same rows in any order; floats within tolerance."""
    assert list(actual.columns) == list(expected.columns), f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    assert len(actual) == len(expected), f"row count {len(actual)} vs {len(expected)}"
    a = actual.apply(_normalize)
    e = expected.apply(_normalize)
    order = list(keys) if keys else list(a.columns)
    a = a.assign(**{f"__k{i}": _sortable(a[c]) for i, c in enumerate(order)})
    e = e.assign(**{f"__k{i}": _sortable(e[c]) for i, c in enumerate(order)})
    sort_cols = [f"__k{i}" for i in range(len(order))]
    a = a.sort_values(sort_cols, na_position="first", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(sort_cols, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in actual.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not pd.api.types.is_bool_dtype(x):
            xv = x.to_numpy(dtype=float, na_value=np.nan)
            yv = y.to_numpy(dtype=float, na_value=np.nan)
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rel, atol=abs_tol) | both_nan
            assert close.all(), f"column {c}: first mismatch at row {int(np.argmin(close))}: {xv[~close][:5]} vs {yv[~close][:5]}"
        else:
            xs = [None if (v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT) else v for v in x.tolist()]
            ys = [None if (v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT) else v for v in y.tolist()]
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, f"column {c}: {len(bad)} mismatches, first {xs[bad[0]]!r} vs {ys[bad[0]]!r}"
