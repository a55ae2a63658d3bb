"""Builders for small landing folders and order tables used by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("file_name", T.StringType()), T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()), T.StructField("arrival_batch", T.IntegerType()),
])
LINES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])
BRONZE_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("customer_id", T.LongType()),
    T.StructField("product", T.StringType()), T.StructField("unit_price", T.DoubleType()),
    T.StructField("quantity", T.LongType()), T.StructField("order_date", T.StringType()),
    T.StructField("discount_code", T.StringType()), T.StructField("ingestion_timestamp", T.TimestampType()),
    T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
])

T0 = dt.datetime(2025, 1, 1, 0, 0, 0)


def landing(spark, contents: dict[str, list[str]], batches: dict[str, int] | None = None):
    """(files, lines) for a folder whose files hold the given lines, in the given order."""
    files, lines = [], []
    for i, (name, body) in enumerate(contents.items(), start=1):
        files.append((i, f"/landing/{name}", name, sum(len(x) + 1 for x in body),
                      T0 + dt.timedelta(minutes=i), (batches or {}).get(name, 1)))
        lines += [(i, n, text) for n, text in enumerate(body, start=1)]
    return spark.createDataFrame(files, FILES_SCHEMA), spark.createDataFrame(lines, LINES_SCHEMA)


def bronze(spark, rows: list[dict]):
    """Bronze rows from dicts; missing fields are NULL, line numbers follow the list order."""
    out = []
    for n, r in enumerate(rows, start=1):
        out.append((r.get("order_id"), r.get("customer_id"), r.get("product"), r.get("unit_price"),
                    r.get("quantity"), r.get("order_date"), r.get("discount_code"),
                    r.get("ingestion_timestamp", T0), r.get("source_file", "a.csv"), r.get("line_no", n)))
    return spark.createDataFrame(out, BRONZE_SCHEMA)


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}
