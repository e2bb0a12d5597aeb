"""Order-insensitive comparison of a Spark result with DuckDB reference rows."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("daily_bars", "trades", "macro_bars", "ticker_lists", "chart_requests", "bar_files")


def duckdb_rows(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        col = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(col):
            col = col.dt.tz_localize(None) if getattr(col.dt, "tz", None) is not None else col
            out[c] = col.astype("datetime64[us]").astype(str).where(col.notna(), None)
        elif pd.api.types.is_bool_dtype(col) or pd.api.types.is_numeric_dtype(col):
            out[c] = col.astype("float64")
        else:
            out[c] = col.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v))
    return out


def assert_same_rows(spark_df: pd.DataFrame, ref_df: pd.DataFrame, keys: list[str], rtol=1e-9, atol=1e-9):
    """Same columns, same row count, and equal values per key (floats within tolerance)."""
    assert list(spark_df.columns) == list(ref_df.columns), (list(spark_df.columns), list(ref_df.columns))
    assert len(spark_df) == len(ref_df), (len(spark_df), len(ref_df))
    a = _normalize(spark_df).sort_values(keys, na_position="first").reset_index(drop=True)
    b = _normalize(ref_df).sort_values(keys, na_position="first").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype == "float64" and y.dtype == "float64":
            both_nan = x.isna() & y.isna()
            close = np.isclose(x.fillna(0), y.fillna(0), rtol=rtol, atol=atol) & (x.isna() == y.isna())
            bad = ~(both_nan | close)
        else:
            bad = ~((x == y) | (x.isna() & y.isna()))
        if bad.any():
            i = int(np.flatnonzero(bad.to_numpy())[0])
            raise AssertionError(f"column {c}: {int(bad.sum())} rows differ, first at key {a.loc[i, keys].to_dict()}: {x[i]!r} != {y[i]!r}")
