"""Sales reports over Silver that count every order once, by its latest record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstrata.functions.text import strip_ws
from orderstrata.operators.dedup import dedup_keep_latest


def _sales(silver: DataFrame) -> DataFrame:
    """The latest record of each order id, with its calendar month and its amount, exact to the cent."""
    amount = F.col("unit_price").try_cast("decimal(20,2)") * F.col("quantity").cast("decimal(20,0)")
    return dedup_keep_latest(silver.filter("order_id is not null")).select(
        F.trunc("order_time", "month").alias("month"), "customer_id", "product", "quantity", amount.alias("amount"))


def _total(amount: str):
    return F.coalesce(F.sum(amount), F.lit(0)).cast("double")


def product_month_revenue(silver: DataFrame) -> DataFrame:
    """Orders, units and revenue per calendar month and product.

    Product names that differ only in case or in white space at their ends are one product; orders without a
    name form the product NULL. Orders without a readable time are left out.
    """
    product = F.lower(strip_ws(F.col("product")))
    return _sales(silver).groupBy("month", product.alias("product")).agg(
        F.count("*").alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
        _total("amount").alias("revenue"),
    )


def customer_cohorts(silver: DataFrame) -> DataFrame:
    """Per month of first order, how many customers order again in later months and what they spend.

    ``month_no`` counts calendar months since the first order, from 0. Orders without a customer are left out.
    """
    monthly = _sales(silver).filter("customer_id is not null").groupBy("customer_id", "month").agg(
        F.count("*").alias("orders"), F.sum("amount").alias("amount"))
    first = F.min("month").over(Window.partitionBy("customer_id")).alias("cohort_month")
    cohorts = monthly.select("month", "orders", "amount", first).groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("bigint").alias("month_no"),
    ).agg(F.count("*").alias("active"), F.sum("orders").alias("orders"), _total("amount").alias("revenue"))
    # All customers of a cohort order in its first month.
    size = F.max(F.when(F.col("month_no") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "month_no", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"),
        "orders", "revenue")
