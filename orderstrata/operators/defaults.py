"""Constants for missing values and for missing columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstrata.config import as_of_col
from orderstrata.functions.dates import order_day
from orderstrata.functions.text import number
from orderstrata.sources import landing as L


def fill_constant(df: DataFrame, constants: dict) -> DataFrame:
    """Replace NULL by a constant in the named columns; names that ``df`` lacks are ignored."""
    return df.select(*[
        F.coalesce(F.col(f"`{f.name}`"), F.lit(constants[f.name]).cast(f.dataType)).alias(f.name)
        if f.name in constants else F.col(f"`{f.name}`") for f in df.schema.fields])


def default_columns(files: DataFrame, lines: DataFrame, as_of=None) -> DataFrame:
    """Rows of headered CSV files as ``order_id, order_date, revenue, source_file``.

    A file without an ``order_date`` column gets the day of ``as_of``, one without ``revenue`` gets 0.
    Missing or unreadable values in a column that exists stay NULL.
    """
    rows = L.csv_rows(files, lines, L.csv_headers(files, lines).filter("has_header").withColumn(
        "at", L.places_of(F.col("aliased"), ("order_id", "order_date", "revenue"))))
    return rows.select(
        L.cell_at("at.order_id").alias("order_id"),
        F.when(F.col("at.order_date").isNotNull(), order_day(L.cell_at("at.order_date")))
        .otherwise(F.to_date(as_of_col(as_of))).alias("order_date"),
        F.when(F.col("at.revenue").isNotNull(), number(L.cell_at("at.revenue"), "double"))
        .otherwise(0.0).alias("revenue"),
        F.col("file_name").alias("source_file"))
