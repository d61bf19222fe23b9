"""Test helpers: DuckDB over the test tables, and multiset comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def data_dir(sf: str) -> str:
    """Folder of the test tables at scale ``sf`` (e.g. ``"sf0.01"`` or ``"odd"``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, np.floating, float)):
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6) -> None:
    """Compare two frames as multisets of rows, by column name; floats compare
    with a relative tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                             list(expected.columns))
    a = sorted(rows_of(actual), key=_key)
    e = sorted(rows_of(expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                assert abs(va - ve) <= rel * max(1.0, abs(ve)), (ra, re_)
            else:
                assert va == ve, (ra, re_)
