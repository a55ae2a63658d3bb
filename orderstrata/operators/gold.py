"""Gold: daily order metrics, their monthly roll-up and display helpers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstrata.functions.dates import order_day, strict_day, valid_date


def gold_daily_orders(latest: DataFrame) -> DataFrame:
    """Live daily Gold over the latest record per order (see ``dedup_keep_latest``).

    Per UTC day: ids newest first (ties by id), the row count and the latest
    order time as text.  The id list is built from a partial aggregate;
    each day's list is as long as the day's orders.
    """
    ranked = F.struct((-F.unix_micros("order_time")).alias("neg_time"), F.col("order_id").alias("id"))
    return (
        latest.withColumn("date", F.to_date("order_time"))
        .groupBy("date")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("order_id").isNotNull(), ranked))).alias("ids"),
            F.count(F.lit(1)).alias("total_orders"),
            F.max("order_time").alias("last_time"),
        )
        .select(
            "date",
            F.array_join(F.transform("ids", lambda s: s["id"]), ", ").alias("order_ids"),
            "total_orders",
            F.date_format("last_time", "yyyy-MM-dd HH:mm:ss").alias("last_processed"),
        )
    )


def gold_daily_table(silver: DataFrame) -> DataFrame:
    """Stored Gold rebuilt from Silver: ids, order count and revenue per valid order day.

    Revenue is ``unit_price * quantity`` summed as decimals (exact to the
    cent) and converted to double at the end.
    """
    rows = silver.select(
        valid_date(F.col("order_date")).alias("order_date"),
        "order_id",
        (F.col("unit_price").cast("decimal(20,2)") * F.col("quantity").cast("decimal(20,0)")).alias("amount"),
    ).filter(F.col("order_date").isNotNull())
    return rows.groupBy("order_date").agg(
        F.array_join(F.array_sort(F.collect_set("order_id")), ", ").alias("order_ids"),
        F.count("order_id").alias("total_orders_per_day"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("total_revenue_per_day"),
    )


def _as_date(value):
    if value is None:
        return None
    if isinstance(value, str):
        return _dt.date.fromisoformat(value)
    return value


def date_range_kpis(gold: DataFrame, start=None, end=None) -> DataFrame:
    """Orders, days in range, all days and the share of days covered, for an inclusive range.

    Omitted bounds mean the earliest and latest Gold day.
    """
    start, end = _as_date(start), _as_date(end)
    lo = F.lit(start) if start is not None else F.col("min_date")
    hi = F.lit(end) if end is not None else F.col("max_date")
    bounds = gold.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))
    joined = gold.crossJoin(F.broadcast(bounds))
    in_range = F.col("date").between(lo, hi)
    return joined.agg(
        F.coalesce(F.sum(F.when(in_range, F.col("total_orders"))), F.lit(0)).cast("bigint").alias("range_orders"),
        F.count_if(in_range).alias("range_days"),
        F.count(F.lit(1)).alias("all_days"),
    ).select(
        "range_orders", "range_days", "all_days",
        F.coalesce(F.try_divide(F.col("range_days") * 100.0, F.col("all_days")), F.lit(0.0)).alias("pct_covered"),
    )


def monthly_orders(gold: DataFrame) -> DataFrame:
    """Daily order counts summed per calendar month (first day of the month)."""
    return gold.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.sum("total_orders").cast("bigint").alias("total_orders")
    )


def month_growth(monthly: DataFrame, months: int = 3) -> DataFrame:
    """Growth of the last ``months`` months, each against the previous month that has data.

    The window has no partition key; it runs on one row per month.
    """
    w = Window.orderBy("month")
    with_prev = monthly.withColumn("prev_orders", F.lag("total_orders").over(w))
    return (
        with_prev.orderBy(F.col("month").desc()).limit(months)
        .select(
            "month", "total_orders", "prev_orders",
            F.when(F.col("prev_orders") != 0,
                   (F.col("total_orders") - F.col("prev_orders")) * 100.0 / F.col("prev_orders")).alias("growth_pct"),
        )
    )


def growth_labels(growth: DataFrame) -> DataFrame:
    """Display labels: ``Mar 2024``, ``+13.6%``/``-5.9%`` (half-even, one decimal), trend class."""
    g = F.col("growth_pct")
    sign = F.when(g >= 0, F.lit("+")).otherwise(F.lit("-"))
    text = F.concat(sign, F.format_string("%.1f", F.bround(F.abs(g), 1)), F.lit("%"))
    return growth.select(
        "month",
        F.date_format("month", "MMM yyyy").alias("month_label"),
        F.when(g.isNull(), F.lit("")).otherwise(text).alias("growth_text"),
        F.when(g.isNull(), "unknown").when(g >= 0, "up").otherwise("down").alias("trend"),
    )


def normalize_gold(gold_daily: DataFrame) -> DataFrame:
    """Stored Gold for display: canonical names, zeros for missing or bad numbers, valid days only."""
    cols = set(gold_daily.columns)
    orders = F.col("total_orders_per_day") if "total_orders_per_day" in cols else F.lit(None)
    revenue = F.col("total_revenue_per_day") if "total_revenue_per_day" in cols else F.lit(None)
    rev = revenue.try_cast("double")
    return (
        gold_daily.select(
            order_day(F.col("order_date")).alias("date"),
            F.coalesce(orders.try_cast("bigint"), F.lit(0)).cast("bigint").alias("total_orders"),
            F.when(rev.isNull() | F.isnan(rev), F.lit(0.0)).otherwise(rev).alias("total_revenue"),
        )
        .filter(F.col("date").isNotNull())
        .orderBy("date")
    )


def gold_days(gold_daily: DataFrame) -> DataFrame:
    """Stored Gold with its text day parsed (``yyyy-MM-dd`` only); invalid days dropped."""
    return gold_daily.withColumn("order_date", strict_day(F.col("order_date"))).filter(
        F.col("order_date").isNotNull()
    )


def gold_date_range(gold: DataFrame, start=None, end=None) -> DataFrame:
    """Gold rows whose (already parsed) day lies in ``[start, end]``.

    ``start`` alone selects that day; no bounds select every valid day.
    Written partitioned by day, the filter becomes a partition filter.
    """
    start, end = _as_date(start), _as_date(end)
    if start is not None and end is None:
        end = start
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("order_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("order_date") <= F.lit(end))
    return gold.filter(cond).select("order_date", "order_ids", "total_orders_per_day", "total_revenue_per_day")


def gold_reconciliation(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Stored Gold (as ``normalize_gold`` gives it) against Gold rebuilt from Silver, day by day.

    ``finding`` names the first thing that is wrong with a day, or ``match``. Revenues are compared to the cent.
    """
    kept = stored.groupBy("date").agg(
        F.count("*").alias("gold_rows"), F.sum("total_orders").alias("gold_orders"),
        F.sum("total_revenue").alias("gold_revenue"))
    again = rebuilt.select(
        F.col("order_date").alias("date"), F.col("total_orders_per_day").alias("silver_orders"),
        F.col("total_revenue_per_day").alias("silver_revenue"))
    finding = (
        F.when(F.col("gold_rows").isNull(), "missing_in_gold")
        .when(F.col("silver_orders").isNull(), "missing_in_silver")
        .when(F.col("gold_rows") > 1, "repeated_in_gold")
        .when(F.col("gold_orders") != F.col("silver_orders"), "orders_differ")
        .when(F.round("gold_revenue", 2) != F.round("silver_revenue", 2), "revenue_differs")
        .otherwise("match")
    )
    figures = [F.coalesce(c, F.lit(0)).alias(c)
               for c in ("gold_rows", "gold_orders", "silver_orders", "gold_revenue", "silver_revenue")]
    return kept.join(again, "date", "full").select("date", *figures, finding.alias("finding"))
