"""Jobs that write Bronze, or orders missing from Silver, into the layers after it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstrata.config import as_of_col
from orderstrata.operators.admission import file_admission_gate, order_rows
from orderstrata.operators.dedup import first_by_arrival, silver_merge_new_orders
from orderstrata.operators.gold import gold_daily_table
from orderstrata.operators.validation import quarantine_by_rules
from orderstrata.plans.joins import join_small
from orderstrata.session import cut_lineage, stored
from orderstrata.sources.layers import append_layer, existing_layer, overwrite_layer, read_layer


def run_silver_merge(bronze: DataFrame, silver_path: str, as_of=None) -> DataFrame:
    """Append the orders that Silver lacks and return them; a second run appends nothing."""
    silver = existing_layer(bronze.sparkSession, silver_path)
    if silver is None:
        silver = bronze.select("order_id").limit(0)
    new = cut_lineage(silver_merge_new_orders(bronze, silver, as_of))
    append_layer(new, silver_path)
    return new


def run_quarantine(bronze: DataFrame, validated_path: str, quarantine_path: str) -> None:
    """Replace both layers: rows that break a rule, with their reason, and all others."""
    judged = quarantine_by_rules(bronze)
    reason = F.col("rejection_reason")
    overwrite_layer(judged.filter(reason.isNull()).drop("rejection_reason"), validated_path)
    overwrite_layer(judged.filter(reason.isNotNull()), quarantine_path)


def run_rebuild(bronze: DataFrame, layers_dir: str, as_of=None) -> DataFrame:
    """Rebuild ``validated``, ``quarantine``, ``silver`` and ``gold`` below ``layers_dir`` from all of Bronze; returns Gold.

    Each layer is replaced in full and read back for the next, so they agree with each other. Silver keeps the
    first valid row of each order id. A run after a failed one, or a second run, leaves the same rows.
    """
    spark = bronze.sparkSession
    path = {name: os.path.join(layers_dir, name) for name in ("validated", "quarantine", "silver", "gold")}
    run_quarantine(bronze, path["validated"], path["quarantine"])
    silver = first_by_arrival(read_layer(spark, path["validated"]))
    overwrite_layer(silver.withColumn("processing_timestamp", as_of_col(as_of)), path["silver"])
    overwrite_layer(gold_daily_table(read_layer(spark, path["silver"])), path["gold"])
    return read_layer(spark, path["gold"])


# Gate verdicts about a share of a file's rows: the other rows may be good.
RECOVERABLE = ("duplicate_ratio", "null_ratio")


def recover_rejected_orders(files: DataFrame, lines: DataFrame, silver: DataFrame, as_of=None) -> DataFrame:
    """Good orders that were lost because the gate rejected their whole file for its repeated or incomplete rows.

    One row per order id, the earliest by file time, path and line. Ids that an accepted file or Silver holds
    are not lost. ``reason`` is why the row's file was rejected.
    """
    rows = stored(order_rows(files, lines))
    good = rows.filter("order_id is not null and order_date is not null")
    gate = file_admission_gate(files, lines, rows).select("file_id", "verdict", "reason")
    about = gate.join(files.select("file_id", "modified_at", "path", "file_name"), "file_id")
    row = F.struct("modified_at", "path", "line_no", "customer_id", "product", "unit_price", "quantity", "order_date",
                   "discount_code", "reason", F.col("file_name").alias("source_file"))
    # One aggregate finds both the row to recover and whether an accepted file has the order.
    orders = join_small(good, about, "file_id").groupBy("order_id").agg(
        F.min(F.when(F.col("reason").isin(*RECOVERABLE), row)).alias("row"),
        F.max(F.col("verdict") == "accept").alias("accepted"),
    ).filter("row is not null and not accepted")
    held = silver.select("order_id").filter("order_id is not null").distinct()
    now = as_of_col(as_of)
    return orders.join(held, "order_id", "left_anti").select("order_id", "row.*").drop("modified_at", "path", "line_no") \
        .withColumns({"ingestion_timestamp": now, "processing_timestamp": now})


def run_recovery(files: DataFrame, lines: DataFrame, silver_path: str, as_of=None) -> DataFrame:
    """Append the recovered orders to the stored Silver and return them; a second run appends nothing."""
    silver = read_layer(files.sparkSession, silver_path)
    found = cut_lineage(recover_rejected_orders(files, lines, silver, as_of))
    append_layer(found.drop("reason"), silver_path)
    return found
