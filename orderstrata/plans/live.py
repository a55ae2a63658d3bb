"""Live views computed straight from the landing folder.

Live Bronze reads every supported file tolerantly: headered CSV files are
bound by normalised and aliased name, headerless ones by position, JSON
records by key; all values stay text.  Live Gold reads the files again by
column role (id, revenue, date), keeps each order's latest record and
groups by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstrata.config import as_of_col
from orderstrata.functions.dates import order_time
from orderstrata.operators.dedup import pick_one
from orderstrata.operators.gold import gold_daily_orders
from orderstrata.plans.joins import broadcast_if_small
from orderstrata.sources import landing as L
from orderstrata.sources.json_files import json_records, json_text

TEXT_COLUMNS = list(L.UNION_COLUMNS)


def _headerless_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Headerless CSV rows, by position.

    A file's layout is the one whose width is nearest to the average width of all its rows, so a ragged
    row, even the first, doesn't change how the file is read.
    """
    h = L.csv_headers(files, lines).filter(~F.col("has_header") & (F.col("first_row_cells") >= 2))
    rows = L.csv_rows(files, lines, h, include_first=True)
    middle = (len(L.LAYOUT_PRICED) + len(L.LAYOUT_REVENUE)) / 2
    layout = rows.groupBy("file_id").agg((F.avg(F.size("cells")) >= middle).alias("priced"))
    rows, priced = rows.join(broadcast_if_small(layout), "file_id"), F.col("priced")

    def pos(layout, name):
        return layout.index(name) + 1 if name in layout else None

    cols = []
    for name in TEXT_COLUMNS:
        a, b = pos(L.LAYOUT_REVENUE, name), pos(L.LAYOUT_PRICED, name)
        va = F.try_element_at(F.col("cells"), F.lit(a)) if a else F.lit(None).cast("string")
        vb = F.try_element_at(F.col("cells"), F.lit(b)) if b else F.lit(None).cast("string")
        cols.append(F.when(priced, vb).otherwise(va).alias(name))
    return rows.select("file_id", "line_no", *cols, F.col("file_name").alias("source_file"))


def _json_text_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    def key(name: str) -> Column:
        return F.coalesce(*[json_text(k, "snboa") for k in (name, *L.ALIASES.get(name, ()))])

    return json_records(files, lines).select(
        "file_id", "line_no", *[key(c).alias(c) for c in TEXT_COLUMNS], F.col("file_name").alias("source_file"))


def live_bronze_view(files: DataFrame, lines: DataFrame, as_of=None) -> DataFrame:
    """Every supported landing file's rows as text, with lineage and the ingestion time."""
    parts = [
        L.union_by_name_with_lineage(files, lines),
        _headerless_rows(files, lines),
        _json_text_rows(files, lines),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        *TEXT_COLUMNS, as_of_col(as_of).alias("ingestion_timestamp"), "source_file",
        "file_id", F.col("line_no").cast("long").alias("line_no"),
    )


def _role_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Headered CSV rows as ``order_id, order_date, revenue`` by resolved column role."""
    roles = L.resolve_column_roles(files, lines)
    detected = L.detect_date_column(files, lines)
    h = (
        L.csv_headers(files, lines).filter("has_header")
        .join(roles, "file_id")
        .join(detected.withColumnRenamed("date_column", "found_date"), "file_id", "left")
        .withColumn("date_column", F.coalesce("date_column", "found_date"))
    )
    rows = L.csv_rows(files, lines, h)

    def by_role(role: str) -> Column:
        pos = F.array_position(F.col("names"), F.col(role))
        return F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int")))

    return rows.select(
        "file_id", "line_no", by_role("id_column").alias("order_id"), by_role("date_column").alias("order_date"),
        by_role("revenue_column").alias("revenue"), F.col("file_name").alias("source_file"),
    )


def live_gold_view(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Daily Gold from the raw landing files (latest record per order, grouped by day)."""
    cols = ["file_id", "line_no", "order_id", "order_date", "revenue", "source_file"]
    rows = (
        _role_rows(files, lines)
        .unionByName(_headerless_rows(files, lines).select(*cols))
        .unionByName(_json_text_rows(files, lines).select(*cols))
        .withColumn("order_time", order_time(F.col("order_date")))
        .filter(F.col("order_time").isNotNull())
    )
    latest = pick_one(rows.select("order_id", "order_time", "source_file", "line_no", "order_date", "revenue"),
                      ["order_id"], ["order_time", "source_file", "line_no"], latest=True)
    return gold_daily_orders(latest)
