"""Compare a Spark result with the same query stated in SQL on DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import numpy as np

import duckdb
import pandas as pd

TABLES = ["books", "members", "loans", "loan_messages", "isbn_messages", "isbn_lines",
          "provider_records", "kpi", "recommendation_log", "removals", "loan_requests",
          "landed_loan_messages", "series_books", "provider_fetches"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        col = out[c]
        if isinstance(col.dtype, pd.DatetimeTZDtype):
            out[c] = col.dt.tz_convert("UTC").dt.tz_localize(None)
        if out[c].dtype == object:
            out[c] = out[c].map(_plain)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out


def _plain(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _rows(df: pd.DataFrame, float_digits: int) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False, name=None):
        row = []
        for v in rec:
            if isinstance(v, np.generic):
                v = v.item()
            if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
                row.append(None)
            elif isinstance(v, float):
                row.append(int(v) if v.is_integer() and abs(v) < 2 ** 53 else round(v, float_digits))
            elif isinstance(v, pd.Timestamp):
                row.append(v.to_pydatetime().replace(tzinfo=None))
            else:
                row.append(v)
        rows.append(tuple(row))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                            for x in r))


def spark_rows(df, float_digits: int = 6) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(pdf.columns), _rows(_normalise(pdf), float_digits)


def sql_rows(root: str, sql: str, float_digits: int = 6) -> tuple[list[str], list[tuple]]:
    pdf = duck(root).execute(sql).df()
    return list(pdf.columns), _rows(_normalise(pdf), float_digits)


def assert_same(df, root: str, sql: str, float_digits: int = 6) -> int:
    cols_s, rows_s = spark_rows(df, float_digits)
    cols_d, rows_d = sql_rows(root, sql, float_digits)
    assert cols_s == cols_d, (cols_s, cols_d)
    assert len(rows_s) == len(rows_d), (len(rows_s), len(rows_d))
    for a, b in zip(rows_s, rows_d):
        assert a == b, (a, b)
    return len(rows_s)
