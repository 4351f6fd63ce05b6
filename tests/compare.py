"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_over(data_dir: str, tables) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    """Plain Python value; NaN and NaT become None, arrays become tuples."""
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, (str, bytes, float, int))):
        v = v.tolist() if hasattr(v, "tolist") else v
        if isinstance(v, (list, tuple)):
            return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        v = pd.Timestamp(v)
        return v.tz_convert(None) if v.tzinfo else v
    return v


def _sort_key(row):
    return tuple((x is None, str(round(x, 6) + 0.0) if isinstance(x, float) else str(x)) for x in row)


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in pdf[list(columns)].itertuples(index=False, name=None)]
    return sorted(out, key=_sort_key)


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
        return math.isclose(x, float(y), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
        return math.isclose(float(x), y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(a, b) for a, b in zip(x, y))
    return x == y


def assert_same_rows(spark_pdf: pd.DataFrame, sql_pdf: pd.DataFrame, columns=None):
    columns = list(columns or spark_pdf.columns)
    a = rows_of(spark_pdf, columns)
    b = rows_of(sql_pdf, columns)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if not _same(x, y)]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
