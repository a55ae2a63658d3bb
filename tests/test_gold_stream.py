"""Streaming Gold: what is stored between batches, replays and full copies. All orders are made up."""

import os

import pytest
from helpers import bronze

from orderstrata.operators.dedup import dedup_keep_latest
from orderstrata.operators.gold import gold_daily_orders


def orders(spark, load, rows):
    import datetime as dt

    stamp = dt.datetime(2025, 1, load)
    return bronze(spark, [{"order_id": i, "order_date": d, "ingestion_timestamp": stamp} for i, d in rows])


def test_a_batch_meets_the_stored_orders_in_one_shuffle(spark):
    batch = orders(spark, 2, [("a", "2024-01-03"), ("a", "never"), ("b", "2024-01-01"), (None, " 2024-01-06 "), ("c", "never"), ("d", "never"), ("e", "2024-01-09")])
    stored = dedup_keep_latest(orders(spark, 1, [("a", "2024-01-02"), ("b", "2024-01-04"), (None, "2024-01-05"), ("d", "2024-01-07"), ("f", "2024-01-08")]))
    merged = dedup_keep_latest(batch, spark.createDataFrame(stored.collect(), stored.schema))
    found = {r["order_id"]: (r["order_date"], r["held"] and r["held"]["order_time"].day) for r in merged.collect()}
    assert found == {"a": ("2024-01-03", 2), "b": ("2024-01-01", 4), None: (" 2024-01-06 ", 5), "d": (None, 7), "e": ("2024-01-09", None), "f": (None, 8)}
    # A new DataFrame, whose plan has not been run and so shows each shuffle once.
    plan = merged.select("*")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
