"""Compare a Spark job with its reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["landing_files", "landing_lines", "bronze_orders", "silver_orders", "quarantine_orders",
          "gold_daily", "commit_entries", "task_logs", "file_ledger", "people"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.execute(sql)
    return [tuple(norm(x) for x in r) for r in rel.fetchall()], [d[0] for d in rel.description]


def diff(spark_df, con, sql, limit=5):
    """Empty string when both sides hold the same bag of rows, else a short description."""
    a = Counter(spark_rows(spark_df))
    b_rows, cols = duck_rows(con, sql)
    b = Counter(b_rows)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} sql {cols}"
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; only spark {only_a}; only sql {only_b}"
