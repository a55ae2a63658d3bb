"""Real folders, default values and layer writers. All rows are made up."""

import datetime as dt

import pytest
from helpers import bronze, landing

from orderstrata.operators.defaults import default_columns, fill_constant
from orderstrata.plans import validation_job
from orderstrata.plans.layer_jobs import run_quarantine, run_silver_merge
from orderstrata.plans.live import live_bronze_view
from orderstrata.streaming.drop_folders import run_folder_stream
from orderstrata.streaming.landing_stream import landed_lines, split_batch


def test_constants_fill_only_missing_values(spark):
    people = spark.createDataFrame([(1, None, None), (2, "", 0), (3, "c", 9)], "id long, name string, age int")
    filled = fill_constant(people, {"age": 7, "height": 1})
    assert [tuple(r) for r in filled.orderBy("id").collect()] == [(1, None, 7), (2, "", 0), (3, "c", 9)]
    assert filled.schema["age"].dataType == people.schema["age"].dataType


def test_defaults_stand_for_absent_columns_only(spark):
    files, lines = landing(spark, {
        "full.csv": ["order_id,order_date,revenue", "1,2024-02-03,1.5", "2,never,12d", "3"],
        "bare.csv": ["order_id,product", "4,Widget"]})
    found = {r["order_id"]: (r["order_date"], r["revenue"]) for r in default_columns(files, lines, dt.datetime(2025, 7, 1)).collect()}
    assert found == {"1": (dt.date(2024, 2, 3), 1.5), "2": (None, None), "3": (None, None), "4": (dt.date(2025, 7, 1), 0.0)}


def test_a_second_merge_appends_nothing(spark, tmp_path):
    rows = bronze(spark, [{"order_id": "1", "order_date": "2024-01-01"}] * 2 + [{"order_id": None}])
    assert run_silver_merge(rows, str(tmp_path / "silver")).count() == 1
    assert run_silver_merge(rows, str(tmp_path / "silver")).count() == 0
    assert spark.read.parquet(str(tmp_path / "silver")).count() == 1


def test_validated_and_quarantined_rows_are_all_rows(spark, tmp_path):
    rows = bronze(spark, [{"order_id": "1", "order_date": "2024-01-01"}, {"order_id": " "}, {"order_id": "2", "quantity": 0}])
    run_quarantine(rows, str(tmp_path / "good"), str(tmp_path / "bad"))
    assert [r["order_id"] for r in spark.read.parquet(str(tmp_path / "good")).collect()] == ["1"]
    bad = spark.read.parquet(str(tmp_path / "bad")).collect()
    assert sorted(r["rejection_reason"] for r in bad) == ["missing_order_id", "non_positive_quantity"]


def test_a_load_that_failed_is_replaced(spark, tmp_path, monkeypatch):
    files, lines = landing(spark, {"a.csv": ["order_id,customer_id,product,unit_price,quantity,order_date",
                                             "1,7,Lamp,2.5,1,2024-01-01", ",7,Desk,2.5,1,2024-01-03"]})
    write = validation_job.overwrite_layer
    for broken in ("silver", "quarantine", "ledger"):
        def fail(df, path):
            if path.split("/")[-2] == broken:
                raise OSError("disk full")
            write(df, path)

        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(validation_job, "overwrite_layer", fail)
            validation_job.run_validation(files, lines, str(tmp_path))
    validation_job.run_validation(files, lines, str(tmp_path))
    assert [spark.read.parquet(str(tmp_path / name)).count() for name in ("silver", "quarantine", "ledger")] == [1, 1, 1]


def test_files_without_lines_reach_the_stream(spark):
    batch = landed_lines(*landing(spark, {"a.csv": ["order_id", "1"], "b.xlsx": [], "empty.csv": []}))
    files, lines = split_batch(batch)
    assert {r["file_name"] for r in files.collect()} == {"a.csv", "b.xlsx", "empty.csv"} and lines.count() == 2


def test_a_short_first_row_keeps_the_layout(spark):
    files, lines = landing(spark, {"a.csv": ["1,7,Lamp,2.5,1", "2,7,Lamp,2.5,1,2024-01-02", "3,7,Lamp,2.5,1,2024-01-03"]})
    found = {r["order_id"]: (r["product"], r["order_date"]) for r in live_bronze_view(files, lines).collect()}
    assert found == {"1": ("Lamp", None), "2": ("Lamp", "2024-01-02"), "3": ("Lamp", "2024-01-03")}


def test_many_small_files_are_one_batch(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for k in range(1100):
        (tmp_path / "in" / f"{k}.csv").write_text("order_id\n1\n")
    seen = []
    run_folder_stream(spark, [str(tmp_path / "in")], str(tmp_path / "checkpoint"),
                      lambda files, lines, batch_id: seen.append((files.count(), lines.count())))
    assert seen == [(1100, 2200)]
