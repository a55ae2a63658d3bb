"""What happened to orders over time: versions, changed Gold days, resent orders, follow-up of rejected ones.

The rows of one ``ingestion_timestamp`` are one load. Each report first reduces the rows to one per order and
load (or file) with partial aggregates, so an id that holds a large share of all rows shrinks inside the map tasks.
The windows then see as many rows of an id as there are loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstrata.config import ORDER_COLUMNS
from orderstrata.functions.dates import order_time
from orderstrata.functions.text import is_blank
from orderstrata.operators.dedup import pick_one
from orderstrata.operators.validation import rejection_reason

LOAD = "ingestion_timestamp"


def order_history(bronze: DataFrame) -> DataFrame:
    """Every version of each order with the time from which and until which it was valid.

    An order's record in a load is its last row there (by file, then line). A load begins a new version when its
    record differs from that of the order's previous load; a plain resend begins none. ``valid_to`` is NULL
    for the current version. Rows with a blank order id are left out.
    """
    values = [c for c in ORDER_COLUMNS if c != "order_id"]
    rows = bronze.filter(~is_blank(F.col("order_id"))).select(*ORDER_COLUMNS, LOAD, "source_file", "line_no")
    records = pick_one(rows, ["order_id", LOAD], ["source_file", "line_no"], latest=True)
    in_time = Window.partitionBy("order_id").orderBy(LOAD)
    record = F.struct(*values)
    versions = records.withColumn("same", record.eqNullSafe(F.lag(record).over(in_time))).filter("not same")
    return versions.select(
        "order_id", F.row_number().over(in_time).cast("bigint").alias("version"), *values,
        F.col(LOAD).alias("valid_from"), F.lead(LOAD).over(in_time).alias("valid_to"),
    )


def gold_change_feed(bronze: DataFrame) -> DataFrame:
    """How each load changed the number of orders per Gold day, for readers of figures already published.

    An order belongs to the day of its latest order time so far. A load that brings a later one adds the order to the
    new day and removes it from the old one. Loads that change no order's day give no row. Rows without an
    order id count as one order, as in live Gold.
    """
    times = bronze.select("order_id", LOAD, order_time(F.col("order_date")).alias("t")).filter("t is not null")
    per_load = times.groupBy("order_id", LOAD).agg(F.max("t").alias("t"))
    in_time = Window.partitionBy("order_id").orderBy(LOAD)
    days = per_load.select(
        LOAD,
        F.to_date(F.max("t").over(in_time)).alias("day"),
        F.to_date(F.max("t").over(in_time.rowsBetween(Window.unboundedPreceding, -1))).alias("before"),
    ).filter("before is null or before <> day")
    moves = days.select(LOAD, F.explode(F.array(
        F.struct(F.col("day").alias("date"), F.lit(1).alias("added"), F.lit(0).alias("removed")),
        F.struct(F.col("before").alias("date"), F.lit(0).alias("added"), F.lit(1).alias("removed")),
    )).alias("m")).select(LOAD, "m.*").filter("date is not null")
    changes = moves.groupBy(LOAD, "date").agg(F.sum("added").alias("added"), F.sum("removed").alias("removed"))
    after = F.sum(F.col("added") - F.col("removed")).over(Window.partitionBy("date").orderBy(LOAD))
    return changes.withColumn("orders_after", after).select(
        LOAD, "date", (F.col("orders_after") - F.col("added") + F.col("removed")).alias("orders_before"),
        "orders_after", "added", "removed",
    )


def resent_orders_by_file(bronze: DataFrame) -> DataFrame:
    """Per loaded file, how many of its order ids earlier files had already delivered.

    A loaded file is one pair of load and file name. Each id counts as new in the first file that holds it;
    all other ids of a file were resent. Rows without an id count only as rows.
    """
    file = [LOAD, "source_file"]
    held = bronze.groupBy(*file, "order_id").agg(F.count("*").alias("n"))
    per_file = held.groupBy(*file).agg(F.sum("n").alias("rows"), F.count("order_id").alias("order_ids"))
    first = bronze.filter("order_id is not null").groupBy("order_id").agg(F.min(F.struct(*file)).alias("f"))
    new = first.groupBy("f").agg(F.count("*").alias("new_ids")).select("f.*", "new_ids")
    resent = F.col("order_ids") - F.coalesce("new_ids", F.lit(0))
    return per_file.join(new, file, "left").select(
        *file, "rows", "order_ids", resent.alias("resent_ids"),
        F.when(F.col("order_ids") > 0, resent / F.col("order_ids")).otherwise(0.0).alias("resent_share"),
    )


def quarantine_follow_up(quarantine: DataFrame, bronze: DataFrame) -> DataFrame:
    """Whether a valid record of each quarantined order has arrived since it was last rejected.

    ``resolved_at`` is the first load after the last rejection that holds a row of the order which breaks no
    quarantine rule. ``rejection_reason`` is that of the last rejected row. Blank order ids can't be followed.
    """
    last = quarantine.filter(~is_blank(F.col("order_id"))).groupBy("order_id").agg(
        F.count("*").alias("rows"),
        F.max(F.struct(LOAD, "source_file", "line_no", "rejection_reason")).alias("last"),
    ).select("order_id", "rows", F.col(f"last.{LOAD}").alias("last_rejected"), "last.rejection_reason")
    valid = bronze.filter(rejection_reason().isNull()).select("order_id", F.col(LOAD).alias("arrived")).distinct()
    later = last.join(valid, "order_id").filter("arrived > last_rejected").groupBy("order_id").agg(
        F.min("arrived").alias("resolved_at"))
    return last.join(later, "order_id", "left").select(
        "order_id", "rows", "last_rejected", "rejection_reason",
        F.col("resolved_at").isNotNull().alias("resolved"), "resolved_at",
    )
