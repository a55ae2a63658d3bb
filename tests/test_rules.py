"""Boundary cases of the deduplication, quarantine, check and growth rules."""

import datetime as dt

from helpers import T0, bronze
from pyspark.sql import types as T

from orderstrata.operators import dedup as D
from orderstrata.operators import gold as G
from orderstrata.operators import validation as V
from orderstrata.plans.cleaning_job import clean_people

AS_OF = "2025-07-01 00:00:00"


def test_quarantine_rule_order(spark):
    df = bronze(spark, [
        {"order_id": "1", "unit_price": -50.0, "quantity": 0, "order_date": "invalid-date"},
        {"order_id": " ", "quantity": 1, "order_date": "2024-01-01"},
        {"order_id": "3", "unit_price": 0.0, "order_date": "2024-01-01"},
        {"order_id": "4", "order_date": "2024-05-35"},
        {"order_id": "5", "order_date": "2030-01-01"},
        {"order_id": "6", "order_date": " 2024-1-5T10:00 "},
    ])
    got = [r.rejection_reason for r in V.quarantine_by_rules(df).orderBy("line_no").collect()]
    assert got == ["non_positive_quantity", "missing_order_id", "non_positive_price", "invalid_order_date", None, None]


def test_future_flag_grace(spark):
    df = bronze(spark, [{"order_id": "1", "order_date": "2025-07-02 00:00:00"},
                        {"order_id": "2", "order_date": "2025-07-02 00:00:01"}])
    assert [r.order_id for r in V.flag_future(df, AS_OF).collect()] == ["2"]


def test_keep_first_and_keep_latest(spark):
    df = bronze(spark, [{"order_id": "1", "order_date": "2024-01-01"},
                        {"order_id": "1", "order_date": "2024-02-01"},
                        {"order_id": "1", "order_date": "2024-01-01"}])
    assert D.live_silver_view(df, AS_OF).count() == 2
    latest = D.dedup_keep_latest(df).collect()
    assert len(latest) == 1 and latest[0].order_date == "2024-02-01"


def test_keep_latest_tie_breaks(spark):
    later = T0 + dt.timedelta(days=1)
    df = bronze(spark, [{"order_id": "1", "order_date": "2024-01-01", "source_file": "b.csv"},
                        {"order_id": "1", "order_date": "2024-01-01", "source_file": "a.csv",
                         "ingestion_timestamp": later}])
    assert D.dedup_keep_latest(df).first().source_file == "a.csv"


def test_day_moves_and_disappears(spark):
    df = bronze(spark, [{"order_id": "1", "order_date": "2024-01-01"},
                        {"order_id": "1", "order_date": "2024-01-05", "line_no": 9}])
    gold = G.gold_daily_orders(D.dedup_keep_latest(df)).collect()
    assert [(r.date.isoformat(), r.order_ids, r.total_orders) for r in gold] == [("2024-01-05", "1", 1)]


def test_month_growth_skips_empty_months(spark):
    schema = T.StructType([T.StructField("date", T.DateType()), T.StructField("total_orders", T.LongType())])
    gold = spark.createDataFrame([(dt.date(2024, 1, 3), 10), (dt.date(2024, 3, 9), 15)], schema)
    growth = G.month_growth(G.monthly_orders(gold)).orderBy("month").collect()
    assert [r.growth_pct for r in growth] == [None, 50.0]
    labels = G.growth_labels(G.month_growth(G.monthly_orders(gold))).orderBy("month").collect()
    assert [(r.month_label, r.growth_text, r.trend) for r in labels] == [("Jan 2024", "", "unknown"),
                                                                         ("Mar 2024", "+50.0%", "up")]


def test_growth_label_negative_zero(spark):
    schema = T.StructType([T.StructField("month", T.DateType()), T.StructField("growth_pct", T.DoubleType())])
    df = spark.createDataFrame([(dt.date(2024, 5, 1), -0.04), (dt.date(2024, 6, 1), 13.55)], schema)
    got = {r.month.month: r.growth_text for r in G.growth_labels(df).collect()}
    assert got == {5: "-0.0%", 6: "+13.6%"}


def test_clean_people_mean(spark):
    schema = "id bigint, name string, age int"
    for ages, fill in (([2, 3, None], 2), ([3, 4, None], 4), ([None, None], 0)):
        df = spark.createDataFrame([(i, "x", a) for i, a in enumerate(ages)], schema)
        got = {r.id: r.age for r in clean_people(df, AS_OF).collect()}
        assert got[len(ages) - 1] == fill


def test_clean_people_keeps_differing_rows(spark):
    # Made-up names, including padded and accented ones that must stay exactly as given.
    df = spark.createDataFrame([(1, " Åsa ", 30), (1, " Åsa ", 30), (1, " Åsa ", 31), (2, None, None)],
                               "id bigint, name string, age int")
    rows = sorted((r.id, r.name, r.age) for r in clean_people(df, AS_OF).collect())
    assert rows == [(1, " Åsa ", 30), (1, " Åsa ", 31), (2, None, 30)]
