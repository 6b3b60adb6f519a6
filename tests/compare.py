"""Helpers to compare a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duck_connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 10) -> str:
    only_s = spark_rows - duck_rows
    only_d = duck_rows - spark_rows
    if not only_s and not only_d:
        return ""
    lines = [f"spark-only {sum(only_s.values())}, duck-only {sum(only_d.values())}"]
    lines += ["  S " + repr(r) for r in list(only_s)[:limit]]
    lines += ["  D " + repr(r) for r in list(only_d)[:limit]]
    return "\n".join(lines)
