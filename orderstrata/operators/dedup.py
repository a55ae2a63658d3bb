"""Deduplication of order rows.

Each variant keeps one row per group as an aggregate of ``min``/``max`` over
a struct whose leading fields are the ordering keys.  Aggregates are split
into a partial (map-side) and a final step, so a group holding a large
share of the rows is reduced inside every map task before the shuffle;
no group is ever gathered whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstrata.config import ARRIVAL_ORDER, as_of_col
from orderstrata.functions.dates import order_time

BRONZE_COLUMNS = [
    "order_id", "customer_id", "product", "unit_price", "quantity", "order_date",
    "discount_code", "ingestion_timestamp", "source_file", "line_no",
]
# What makes a record of an order the later one.
LATEST_ORDER = ["order_time", "ingestion_timestamp", "source_file", "line_no"]


def pick_one(df: DataFrame, keys: list[str], order: list[str], latest: bool = False) -> DataFrame:
    """One row per ``keys``: the first (or last, with ``latest``) by ``order``.

    Remaining columns follow the ordering fields in the struct, so rows tied
    on ``order`` are broken by their own values and the choice is repeatable.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_row")
    agg = F.max(packed) if latest else F.min(packed)
    return df.groupBy(*keys).agg(agg.alias("_row")).select(*keys, *[F.col("_row." + c).alias(c) for c in order + rest])


def dedup_exact(df: DataFrame) -> DataFrame:
    """Drop fully identical rows (NULLs compare equal)."""
    return df.dropDuplicates()


def dedup_by_key_per_file(bronze: DataFrame) -> DataFrame:
    """Within each loaded file (ingestion run and file name), the top-most row per order id."""
    cols = ["ingestion_timestamp", "source_file", "order_id", "line_no", "customer_id", "product",
            "unit_price", "quantity", "order_date", "discount_code"]
    out = pick_one(bronze.select(*cols), ["ingestion_timestamp", "source_file", "order_id"], ["line_no"])
    return out.select(*cols)


def with_order_time(df: DataFrame) -> DataFrame:
    return df.withColumn("order_time", order_time(F.col("order_date")))


def latest_order_times(bronze: DataFrame) -> DataFrame:
    """``order_id, order_time`` of each order's latest record: all that daily Gold needs."""
    times = bronze.select("order_id", order_time(F.col("order_date")).alias("order_time"))
    return times.filter("order_time is not null").groupBy("order_id").agg(F.max("order_time").alias("order_time"))


def dedup_keep_latest(bronze: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Drop rows without a readable order time, then keep each order id's latest record.

    Ties on order time go to the later load, then the greater file name, then
    the greater line number.

    ``held`` has the ``order_id`` and ``LATEST_ORDER`` columns of records kept earlier. With it, the result has
    their ids too (the record's columns are NULL where ``bronze`` has none), and a column ``held``
    with the ``LATEST_ORDER`` values of the id's latest earlier record. One grouping does both.
    """
    columns = [
        "order_id", "order_time", "order_date", "customer_id", "product", "unit_price", "quantity",
        "discount_code", "ingestion_timestamp", "source_file", "line_no",
    ]
    rows = with_order_time(bronze.select(*BRONZE_COLUMNS))
    # A NULL time is the lowest, so unreadable rows can go after the grouping; before it, each date would be read twice.
    if held is None:
        return pick_one(rows, ["order_id"], LATEST_ORDER, latest=True).filter("order_time is not null").select(*columns)
    rest = [c for c in columns if c not in ("order_id", *LATEST_ORDER)]
    new = rows.select("order_id", F.struct(*LATEST_ORDER, *rest).alias("new"))
    old = held.select("order_id", F.struct(*LATEST_ORDER).alias("held"))
    both = new.unionByName(old, allowMissingColumns=True).groupBy("order_id").agg(F.max("new").alias("new"), F.max("held").alias("held"))
    readable = F.when(F.col("new.order_time").isNotNull(), F.col("new")).alias("new")
    return both.select("order_id", readable, "held").filter("new is not null or held is not null").select(
        "order_id", "new.*", "held").select(*columns, "held")


def live_silver_view(bronze: DataFrame, as_of=None) -> DataFrame:
    """First row per raw ``(order_id, order_date)`` in arrival order, stamped with processing time."""
    out = pick_one(bronze.select(*BRONZE_COLUMNS), ["order_id", "order_date"], ARRIVAL_ORDER)
    return out.select(
        "order_id", "order_date", "customer_id", "product", "unit_price", "quantity", "discount_code",
        "ingestion_timestamp", "source_file", "line_no", as_of_col(as_of).alias("processing_timestamp"),
    )


def first_by_arrival(df: DataFrame, key: str = "order_id") -> DataFrame:
    return pick_one(df, [key], ARRIVAL_ORDER)


def silver_merge_new_orders(bronze: DataFrame, silver: DataFrame, as_of=None) -> DataFrame:
    """Bronze rows to append to Silver: one per order id Silver does not hold yet.

    Candidates are reduced to one row per id before the anti join, and Silver
    contributes only its distinct ids, so both join sides are unique per key.
    """
    cand = bronze.select(*BRONZE_COLUMNS).filter(F.col("order_id").isNotNull() & F.col("order_date").isNotNull())
    first = first_by_arrival(cand)
    held = silver.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    new = first.join(held, "order_id", "left_anti")
    return new.select(
        "order_id", "customer_id", "product", "unit_price", "quantity", "order_date", "discount_code",
        "ingestion_timestamp", "source_file", "line_no", as_of_col(as_of).alias("processing_timestamp"),
    )


def null_safe_key(c: Column) -> Column:
    """A grouping value that keeps NULL as its own group in distinct counts."""
    return F.struct(c.alias("k"))
