"""Recovery, rebuilding, raw drop folders and order history. All rows are made up."""

import datetime as dt

import pytest
from helpers import T0, bronze, landing

from orderstrata.operators.history import gold_change_feed, order_history
from orderstrata.plans.layer_jobs import run_rebuild, run_recovery
from orderstrata.sources.landing import lost_header_rows

HEADER = "order_id,customer_id,product,unit_price,quantity,order_date"


def load(n):
    return T0 + dt.timedelta(days=n)


def test_a_return_to_older_values_begins_a_version_and_a_resend_does_not(spark):
    prices = [1.0, 1.0, 2.0, None, None, 1.0]
    rows = [{"order_id": "a", "unit_price": p, "ingestion_timestamp": load(n)} for n, p in enumerate(prices)]
    rows += [{"order_id": " ", "unit_price": 1.0}, {"order_id": None}, {"order_id": "A"}]
    found = [tuple(r) for r in order_history(bronze(spark, rows)).filter("order_id = 'a'").orderBy("version")
             .select("version", "unit_price", "valid_from", "valid_to").collect()]
    assert found == [(1, 1.0, load(0), load(2)), (2, 2.0, load(2), load(3)), (3, None, load(3), load(5)), (4, 1.0, load(5), None)]
    assert {r["order_id"] for r in order_history(bronze(spark, rows)).collect()} == {"a", "A"}


def test_only_later_records_move_an_order(spark):
    days = ["2024-01-02", "2024-01-01", "2024-01-03", "never", "2024-01-03 08:00:00"]
    rows = [{"order_id": i, "order_date": d, "ingestion_timestamp": load(n)} for n, d in enumerate(days) for i in ("a", None)]
    found = [tuple(r)[1:] for r in gold_change_feed(bronze(spark, rows)).orderBy("ingestion_timestamp", "date").collect()]
    assert found == [(dt.date(2024, 1, 2), 0, 2, 2, 0), (dt.date(2024, 1, 2), 2, 0, 0, 2), (dt.date(2024, 1, 3), 0, 2, 2, 0)]


def test_keywords_inside_words_are_data_unless_told_otherwise(spark):
    files, lines = landing(spark, {"a.csv": ['﻿7,"Orbit, Widget",\r'], "b.csv": ["Order_ID,x"], "c.csv": ["1,plain"],
                                   "d.csv": ["orderid,x"], "e.csv": []})
    assert {r["source_file"]: r["cells"] for r in lost_header_rows(files, lines).collect()} == {
        "a.csv": ["7", "Orbit, Widget", ""], "d.csv": ["orderid", "x"]}
    told = lost_header_rows(files, lines, {2: False, 3: False, 4: True})
    assert {r["source_file"] for r in told.collect()} == {"a.csv", "b.csv"}


def test_recovered_orders_are_appended_once(spark, tmp_path):
    def order(i, day="2024-01-01"):
        return f"{i},7,Lamp,2.5,1,{day}"

    files, lines = landing(spark, {
        "copies.csv": [HEADER, *[order("1")] * 6, order("2"), order("held")],
        "gaps.csv": [HEADER, *[order("", k) for k in "abc"], order("1", "2024-01-09"), order("good")],
        "good.csv": [HEADER, order("good")],
        "other.csv": ["order_id,product", "9,Lamp"]})
    path = str(tmp_path / "silver")
    bronze(spark, [{"order_id": "held"}]).write.parquet(path)
    found = {r["order_id"]: (r["order_date"], r["reason"], r["source_file"]) for r in run_recovery(files, lines, path).collect()}
    assert found == {i: ("2024-01-01", "duplicate_ratio", "copies.csv") for i in "12"}
    assert run_recovery(files, lines, path).count() == 0 and spark.read.parquet(path).count() == 3


def test_rebuilt_layers_agree_and_stay(spark, tmp_path):
    rows = bronze(spark, [{"order_id": "1", "order_date": "2024-01-01", "unit_price": 0.1, "quantity": 3}] * 2
                  + [{"order_id": "1 ", "order_date": "2024-01-01"}, {"order_id": "2", "order_date": "?"}])
    for _ in range(2):
        assert [tuple(r) for r in run_rebuild(rows, str(tmp_path)).collect()] == [(dt.date(2024, 1, 1), "1, 1 ", 2, 0.3)]
        counts = {name: spark.read.parquet(str(tmp_path / name)).count() for name in ("validated", "quarantine", "silver")}
        assert counts == {"validated": 3, "quarantine": 1, "silver": 2}
