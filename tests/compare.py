"""Order-insensitive comparison of two result tables with a float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("branches", "merchants", "fx_rates", "customers", "customer_updates", "accounts", "loans",
          "loan_payments", "txns", "disputes", "logins", "opening_balances", "loan_status_changes")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return int((v - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    if isinstance(v, dt.date):
        return (v - dt.date(1970, 1, 1)).days * 86_400_000_000
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    return v


def _rows(df: pd.DataFrame, cols) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df[list(cols)].itertuples(index=False, name=None)]


def _key(r):
    return tuple((0, "") if x is None else (1, round(x, 4) if isinstance(x, float) else x) for x in r)


def same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-7, abs_tol: float = 1e-6) -> str | None:
    """None when both hold the same rows (any order), else a description of the first difference."""
    if list(actual.columns) != list(expected.columns):
        return f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    if len(actual) != len(expected):
        return f"row counts differ: {len(actual)} vs {len(expected)}"
    a = sorted(_rows(actual, actual.columns), key=_key)
    e = sorted(_rows(expected, expected.columns), key=_key)
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return f"value differs: {ra} vs {re_}"
            elif x != y:
                return f"value differs: {ra} vs {re_}"
    return None
