"""Order-insensitive comparison of query results with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("machines", "products", "scrap_reasons", "action_rules", "work_orders", "runs", "run_plans", "declarations",
          "state_events", "telemetry", "maintenance")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the plant tables of ``folder`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _canonical(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float | np.floating):
        return None if math.isnan(v) else float(v)
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, pd.Timestamp | dt.datetime):
        text = pd.Timestamp(v).isoformat(sep=" ")
        return text[:-9] if text.endswith(" 00:00:00") else text
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, np.datetime64):
        return _canonical(pd.Timestamp(v))
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6g}") if isinstance(v, float) else (1, str(v)) for v in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_canonical(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-9) -> None:
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    for a, b in zip(rows_of(got), rows_of(expected)):
        for x, y, name in zip(a, b, got.columns):
            if isinstance(x, float) and isinstance(y, float | int):
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_), (name, a, b)
            elif isinstance(y, float) and isinstance(x, int):
                assert math.isclose(float(x), y, rel_tol=rel, abs_tol=abs_), (name, a, b)
            else:
                assert x == y, (name, a, b)
