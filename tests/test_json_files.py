"""JSON files of every layout against Python's own reader. All records are made up."""

import json
import os
import random

import pytest
from helpers import landing

from orderstrata.functions.text import csv_cells
from orderstrata.sources import json_files as J
from orderstrata.sources.tables import table


def records(spark, contents):
    files, lines = landing(spark, contents)
    found = {}
    for r in J.json_records(files, lines).orderBy("file_id", "line_no").collect():
        found.setdefault(r["file_name"], []).append(dict(zip(r["names"], r["texts"])))
    profile = {r["file_name"]: r["valid"] for r in J.json_profiles(files, lines).collect()}
    return found, profile


@pytest.mark.parametrize("run_lines", [1, 3, 7, 50])
def test_arrays_are_read_in_pieces(spark, monkeypatch, run_lines):
    monkeypatch.setattr(J, "RUN_LINES", run_lines)
    rng = random.Random(run_lines)
    rows = [{"order_id": f"{k}", "note": rng.choice(['a, "b" {', "[", "]}", "\\", "\n,"]), "more": rng.choice(["x", "y"])} for k in range(60)]
    pretty, dense = json.dumps(rows, indent=2), json.dumps(rows)
    mixed = "".join(c + ("\n" if c in ",{[" and rng.random() < 0.3 else "") for c in json.dumps([{"order_id": str(k)} for k in range(80)]))
    nested = json.dumps([{"order_id": "1", "lines": [[1, 2], {"a": [3]}]}] * 9, indent=1)
    contents = {"pretty.json": pretty, "dense.json": dense, "mixed.json": mixed, "nested.json": nested, "one.json": json.dumps(rows[0], indent=1),
                "cut.json": pretty[:-3], "comma.json": pretty[:-2] + ",\n]", "double.json": pretty.replace("},", "},,", 1),
                "after.json": pretty + "\n[]", "quotes.json": pretty.replace('"', "'"), "nan.json": "[\n{\n\"a\":\nNaN\n}\n]", "none.json": "[\n\n]"}
    found, valid = records(spark, {n: t.split("\n") for n, t in contents.items()})
    assert found["pretty.json"] == found["dense.json"] == rows and found["one.json"] == rows[:1]
    assert [r["order_id"] for r in found["mixed.json"]] == [str(k) for k in range(80)]
    assert found["nested.json"] == [{"order_id": "1", "lines": '[[1,2],{"a":[3]}]'}] * 9
    good = {"pretty.json", "dense.json", "mixed.json", "nested.json", "one.json", "none.json"}
    assert {n for n, ok in valid.items() if ok} == good and set(found) == good - {"none.json"}


def test_quotes_inside_cells_are_text(spark):
    import csv

    rows = ['1,2024-01-01,24" Monitor,5.0', '"a,b",c', ',"x ""y"" z",', '""', "", ",", 'a,"",b', '"' + "x,\"\"" * 20_000 + '",1']
    cells = spark.createDataFrame([(k, r) for k, r in enumerate(rows)], "k int, line string").orderBy("k").select(csv_cells("line"))
    assert [r[0] for r in cells.collect()] == [next(csv.reader([r]), None) or [""] for r in rows]


def test_a_folder_of_exports_reads_like_json(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    files, lines = table(spark, data, "export_files"), table(spark, data, "export_lines")
    text = {}
    for r in lines.orderBy("file_id", "line_no").collect():
        text.setdefault(r["file_id"], []).append(r["line"])
    expected = {}
    for f in files.filter("lower(file_name) like '%.json'").collect():
        try:
            value = J.parse_json("\n".join(text.get(f["file_id"], [])))
            value = value if isinstance(value, list) else [value]
            if value and all(isinstance(v, dict) for v in value):
                expected[f["file_id"]] = [v.get("order_id", v.get("id")) for v in value]
        except ValueError:
            pass
    found = {}
    for r in J.json_records(files, lines).filter("shape <> 'lines'").orderBy("file_id", "line_no").collect():
        record = dict(zip(r["names"], r["texts"]))
        found.setdefault(r["file_id"], []).append(record.get("order_id", record.get("id")))
    assert found == {k: v for k, v in expected.items() if k in found} and len(found) >= len(expected) - 3
