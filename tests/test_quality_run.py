"""Quality runs that know only the paths of the layers. The damage is made up for the test."""

import json

from helpers import bronze

from orderstrata.plans.quality_report_job import main


def test_missing_and_damaged_layers_fail_the_run(spark, tmp_path):
    rows = bronze(spark, [{"order_id": str(k), "order_date": "2024-01-01", "customer_id": 1, "unit_price": 1.0, "quantity": 1} for k in range(2000)])
    for layer in ("bronze", "silver", "gold"):
        rows.coalesce(1).write.parquet(str(tmp_path / layer))
    part = next((tmp_path / "silver").glob("part-*"))
    data = bytearray(part.read_bytes())
    data[20:400] = bytes(380)  # the footer stays whole
    part.write_bytes(data)
    next((tmp_path / "silver").glob(".part-*.crc")).unlink()
    next((tmp_path / "gold").glob("part-*")).write_text("no table data")

    def run(*layers):
        report = tmp_path / f"report-{len(layers)}"
        status = main([str(report), *[f"{layer}={tmp_path / layer}" for layer in layers]])
        return status, json.loads(next(report.glob("part-*")).read_text())

    status, report = run("bronze", "quarantine", "silver", "gold")
    assert status == 1 and report["overall_status"] == "FAIL"
    found = {layer["layer"]: layer for layer in report["layers"]}
    assert [c["name"] for c in found["quarantine"]["checks"]] == ["path_exists"]
    assert [c["name"] for c in found["silver"]["checks"]] == [c["name"] for c in found["gold"]["checks"]] == ["delta_read"]
    assert found["bronze"]["status"] == "PASS" and found["bronze"]["row_count"] == 2000 and "order_id" in found["bronze"]["columns"]
    status, report = run("bronze")
    assert status == 0 and report["overall_status"] == "PASS"
