"""Helpers to compare a Spark result with the same result stated in SQL over DuckDB."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        v = v.to_pydatetime() if isinstance(v, pd.Timestamp) else v
        return v.date() if v.time() == datetime.time(0) else v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def normalized_rows(pdf: pd.DataFrame, digits: int = 6) -> list[tuple]:
    rows = [tuple(_norm(v, digits) for v in row) for row in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def frames_match(spark_pdf: pd.DataFrame, sql_pdf: pd.DataFrame, digits: int = 6) -> tuple[bool, str]:
    if list(spark_pdf.columns) != list(sql_pdf.columns):
        return False, f"columns differ: {list(spark_pdf.columns)} vs {list(sql_pdf.columns)}"
    a = normalized_rows(spark_pdf, digits)
    b = normalized_rows(sql_pdf, digits)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            for u, v in zip(x, y):
                if isinstance(u, float) and isinstance(v, float) and abs(u - v) <= 10 ** (-digits + 1) * max(1, abs(v)):
                    continue
                if u != v:
                    return False, f"first difference: {x} vs {y}"
    return True, "ok"
