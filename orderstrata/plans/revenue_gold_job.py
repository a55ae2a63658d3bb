"""The revenue Gold job: daily order counts and revenue from the revenue feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstrata.functions.dates import order_day
from orderstrata.functions.text import csv_cells, drop_cr, number
from orderstrata.plans.joins import broadcast_if_small
from orderstrata.sources import landing as L
from orderstrata.sources.layers import overwrite_layer


def revenue_feed_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Text rows of .csv files whose first line is exactly the revenue header."""
    csv_files = L.files_with_extension(files, ".csv").select("file_id")
    heads = (
        lines.filter(F.col("line_no") == 1)
        .filter(drop_cr(F.col("line")) == L.REVENUE_HEADER)
        .select("file_id")
        .join(csv_files, "file_id", "left_semi")
    )
    body = (
        lines.filter(F.col("line_no") >= 2)
        .select("file_id", drop_cr(F.col("line")).alias("text"))
        .filter(F.col("text") != "")
        .join(broadcast_if_small(heads), "file_id", "left_semi")
        .withColumn("cells", csv_cells(F.col("text")))
    )

    def cell(i: int):
        c = F.try_element_at(F.col("cells"), F.lit(i))
        return F.when(c != "", c)

    return body.select(*[cell(i + 1).alias(n) for i, n in enumerate(L.LAYOUT_REVENUE)])


def build_revenue_gold(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per valid day: non-NULL order ids counted and revenue summed (0 when all NULL)."""
    rows = revenue_feed_rows(files, lines).dropDuplicates()
    typed = rows.select(
        order_day(F.col("order_date")).alias("order_date"),
        "order_id",
        number(F.col("revenue"), "double").alias("revenue"),
    ).filter(F.col("order_date").isNotNull())
    return typed.groupBy("order_date").agg(
        F.count("order_id").alias("total_orders_per_day"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue_per_day"),
    )


def run_build_revenue_gold(files: DataFrame, lines: DataFrame, gold_path: str) -> DataFrame:
    """Replace the Gold table at ``gold_path`` in full."""
    gold = build_revenue_gold(files, lines)
    overwrite_layer(gold, gold_path)
    return gold
