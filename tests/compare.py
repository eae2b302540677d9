"""Comparison of a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import pandas as pd


def duck_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NaT:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return _norm(value.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    return value


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm(v) for v in rec))
    return rows


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if isinstance(a, datetime.date) or isinstance(b, datetime.date):
        return pd.Timestamp(a) == pd.Timestamp(b)
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    return a == b


def assert_same(spark_df, sql: str, tables_dir: str, key: list[str]) -> None:
    """The Spark result equals the SQL result as a set of rows keyed by ``key``."""
    got = spark_df.toPandas()
    want = duck_result(sql, tables_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    g = sorted(_rows(got, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in key))
    w = sorted(_rows(want, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in key))
    for rg, rw in zip(g, w):
        for c, a, b in zip(cols, rg, rw):
            assert _close(a, b), f"{c}: spark={a!r} sql={b!r} row={rg[:len(key)]}"
