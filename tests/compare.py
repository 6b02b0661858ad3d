"""Comparison of a Spark result with expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def spark_rows(df: DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def diff(spark_df: DataFrame, folder: str, sql: str) -> str | None:
    """None when both give the same multiset of rows over the SQL's columns, else a short report."""
    cols, expected = duckdb_rows(folder, sql)
    missing = [c for c in cols if c not in spark_df.columns]
    if missing:
        return f"columns missing from the job: {missing}"
    got = spark_rows(spark_df, cols)
    a, b = Counter(got), Counter(expected)
    if a == b:
        return None
    extra = list((a - b).elements())[:5]
    lack = list((b - a).elements())[:5]
    return f"rows {len(got)} vs {len(expected)}; only in job: {extra}; only in SQL: {lack}; columns {cols}"
