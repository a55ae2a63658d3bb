"""End-to-end jobs with sinks: reruns, overwrites, reports and partition pruning."""

import json
import os

from helpers import bronze, landing

from orderstrata.operators import gold as G
from orderstrata.plans import quality_report_job as QR
from orderstrata.plans.cleaning_job import run_clean_people
from orderstrata.plans.revenue_gold_job import run_build_revenue_gold
from orderstrata.plans.validation_job import run_validation
from orderstrata.sources.layers import read_gold_by_day, read_layer, write_gold_by_day

AS_OF = "2025-07-01 00:00:00"

# Made-up landing folder: one good file, one rejected file, one unsupported file.
FOLDER = {
    "good.csv": ["order_id,customer_id,product_name,unit_price,quantity,order_date",
                 "1,7,Lamp,2.5,1,2024-01-01", "1,7,Lamp,2.5,1,2024-01-02", ",7,Lamp,2.5,1,2024-01-03",
                 "2,8,Desk,3.0,2,2024-01-04"],
    "copies.csv": ["order_id,order_date", "9,2024-01-01", "9,2024-01-01", "9,2024-01-01"],
    "note.txt": ["hello"],
}


def test_validation_rerun_appends_nothing(spark, tmp_path):
    files, lines = landing(spark, FOLDER)
    layers = str(tmp_path / "layers")
    first = run_validation(files, lines, layers, AS_OF)
    assert sorted(r.order_id for r in first.silver.collect()) == ["1", "2"]
    assert [r.rejection_reason for r in first.quarantine.collect()] == ["missing_order_id"]
    outcomes = {r.path.split("/")[-1]: r.outcome for r in first.ledger.collect()}
    assert outcomes == {"good.csv": "processed", "copies.csv": "rejected", "note.txt": "unsupported"}
    second = run_validation(files, lines, layers, AS_OF)
    assert second.silver.count() == 0 and second.quarantine.count() == 0 and second.ledger.count() == 0
    assert read_layer(spark, os.path.join(layers, "silver")).count() == 2


def test_clean_people_overwrite_and_verify(spark, tmp_path):
    people = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, "b", 40)], "id bigint, name string, age int")
    out = str(tmp_path / "people_clean")
    report = run_clean_people(people, out, AS_OF).collect()
    assert [(r.column_name, r.data_type, r.row_count) for r in report] == [
        ("id", "bigint", 2), ("name", "string", 2), ("age", "int", 2), ("processed_time", "timestamp", 2)]
    run_clean_people(people, out, AS_OF)
    assert read_layer(spark, out).count() == 2


def test_revenue_gold_overwrites(spark, tmp_path):
    files, lines = landing(spark, {"r.csv": ["order_id,order_date,product,revenue", "1,2024-01-01,A,2.5",
                                             "1,2024-01-01,A,2.5", "2,2024-01-01 10:00:00,B,x", "3,bad,C,1"]})
    out = str(tmp_path / "gold")
    run_build_revenue_gold(files, lines, out)
    run_build_revenue_gold(files, lines, out)
    rows = read_layer(spark, out).collect()
    assert [(r.order_date.isoformat(), r.total_orders_per_day, r.total_revenue_per_day) for r in rows] == [
        ("2024-01-01", 2, 2.5)]


def test_quality_report_json_and_exit_status(spark, tmp_path):
    good = bronze(spark, [{"order_id": "1", "customer_id": 1, "order_date": "2024-01-01", "quantity": 1,
                           "unit_price": 1.0}])
    layers = {"bronze": good, "validated": good}
    out = str(tmp_path / "report")
    assert QR.run_quality_report(layers, out, AS_OF) == 0
    text = [f for f in os.listdir(out) if f.endswith(".json")]
    report = json.loads(open(os.path.join(out, text[0])).read())
    assert report["overall_status"] == "PASS" and [x["layer"] for x in report["layers"]] == ["bronze", "validated"]
    assert report["layers"][0]["checks"][0]["name"] == "row_count"
    empty = good.limit(0)
    assert QR.run_quality_report({"silver": empty}, str(tmp_path / "r2"), AS_OF) == 1


def test_unreadable_layer_is_critical(spark, tmp_path):
    rows, tables = QR.check_layer_paths(spark, {"gold": str(tmp_path / "missing")})
    got = rows.collect()
    assert len(got) == 1 and got[0].status == "CRITICAL" and got[0].check_name == "path_exists"


def test_gold_range_reads_only_its_days(spark, tmp_path):
    gold = spark.createDataFrame([("2024-02-28", "1", 1, 1.0), ("2024-03-01", "2", 1, 2.0), ("N/A", "3", 1, 3.0)],
                                 "order_date string, order_ids string, total_orders_per_day bigint, "
                                 "total_revenue_per_day double")
    path = str(tmp_path / "gold_by_day")
    write_gold_by_day(G.gold_days(gold), path)
    sel = G.gold_date_range(read_gold_by_day(spark, path), "2024-03-01", "2024-05-31")
    plan = sel._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_date" in plan
    assert [r.order_ids for r in sel.collect()] == ["2"]
    assert G.gold_date_range(G.gold_days(gold), "2024-02-28").count() == 1
