"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from pathlib import Path

import duckdb
import pandas as pd


def data_dir(scale: str) -> str:
    """Folder of the test tables for ``scale`` (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duckdb_rows(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in sorted(Path(root).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    try:
        return con.execute(sql).fetchdf()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, datetime.date):
        return v.strftime("%Y-%m-%d 00:00:00.000000")
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _is_number(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _key(row):
    return tuple(
        (x is None, 0, round(float(x), 6), "") if _is_number(x) else (x is None, 1, 0.0, "" if x is None else str(x))
        for x in row
    )


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_key)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        for j, (x, y) in enumerate(zip(ra, re_)):
            if isinstance(x, float) or isinstance(y, float) or (_is_number(x) and _is_number(y)):
                ok = x is not None and y is not None and math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol)
                ok = ok or (x is None and y is None)
            else:
                ok = x == y
            assert ok, f"row {i} column {actual.columns[j]}: {x!r} != {y!r}\nspark: {ra}\nsql:   {re_}"
