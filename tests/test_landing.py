"""Landing-folder reading: header sniffing, normalisation, aliasing, CSV and JSON shapes, file issues."""

from helpers import by_key, landing
from orderstrata.sources import json_files as J
from orderstrata.sources import landing as L

# Made-up landing folder covering the awkward cases a real folder holds.
FOLDER = {
    "plain.csv": ["order_id,order_date,product,revenue", "1,2024-03-01,Lamp,10.5", "2,2024-03-02,Desk,20"],
    "UPPER.CSV": ["order_id,order_date,product,revenue", "3,2024-03-03,Lamp,1"],
    "messy_header.csv": ["﻿ Order_ID ,Customer_ID, Product_Name,order_date,order_id\r",
                         '4,7,"Chair, oak",2024-03-04,99\r', "\r"],
    "aliases.csv": ["id,date,name,amount", "5,2024-03-05,Pen,2.5"],
    "ragged.csv": ["order_id,order_date,product,revenue", "6,2024-03-06,Cup,1,EXTRA", "7,2024-03-07"],
    "no_header.csv": ["8,2024-03-08,Cup,3.0", "9,2024-03-09,Mug,4.0"],
    "false_header.csv": ["10,2024-03-10,Orbit Widget,5.0", "11,2024-03-11,Mug,6.0"],
    "odd_date_name.csv": ["order_id,placed_on,product", "12,x,Cup", "13,2024-03-13,Mug"],
    "lines.json": ['{"order_id": "14", "order_date": "2024-03-14", "quantity": "2"}',
                   '{"order_id": 15, "order_date": "2024-03-15", "unit_price": 2}', ""],
    "array.json": ["[", '  {"order_id": "16", "order_date": "2024-03-16"},',
                   '  {"order_id": "17", "event_timestamp": "2024-03-17"}', "]"],
    "object.json": ["{", '  "order_id": "18",', '  "order_date": "2024-03-18"', "}"],
    "broken.json": ["[", '  {"order_id": "19", "order_date": "2024-03-19"},', '  {"order_id": "20", "ord'],
    "empty.csv": [],
    "header_only.csv": ["order_id,order_date,product,revenue"],
    "one_column.csv": ["21", "22"],
    "no_date.csv": ["order_id,product", "23,Cup"],
    "note.txt": ["hello"],
}


def test_routing_and_sniff(spark):
    files, lines = landing(spark, FOLDER)
    routed = by_key(L.file_routing(files), "file_name")
    assert routed["UPPER.CSV"]["extension"] == ".csv" and routed["UPPER.CSV"]["supported"]
    assert not routed["note.txt"]["supported"]
    names = {r.file_id: r.file_name for r in files.collect()}
    sniff = {names[r.file_id]: r for r in L.csv_header_sniff(files, lines).collect()}
    assert sniff["plain.csv"].has_header and not sniff["no_header.csv"].has_header
    assert sniff["false_header.csv"].has_header  # "Widget" contains "id"
    assert "empty.csv" not in sniff
    assert sniff["one_column.csv"].first_row_cells == 1


def test_normalize_and_alias(spark):
    files, lines = landing(spark, FOLDER)
    fid = {r.file_name: r.file_id for r in files.collect()}
    norm = [(r.position, r.column_name) for r in
            L.normalize_headers(files, lines).filter(f"file_id = {fid['messy_header.csv']}").orderBy("position").collect()]
    assert norm == [(1, "order_id"), (2, "customer_id"), (3, "product_name"), (4, "order_date")]
    alias = {r.position: r.column_name for r in
             L.alias_columns(files, lines).filter(f"file_id = {fid['aliases.csv']}").collect()}
    assert alias == {1: "order_id", 2: "order_date", 3: "product", 4: "amount"}
    roles = by_key(L.resolve_column_roles(files, lines), "file_id")
    assert roles[fid["aliases.csv"]]["id_column"] == "id"
    assert roles[fid["aliases.csv"]]["revenue_column"] == "amount"
    assert roles[fid["odd_date_name.csv"]]["date_column"] is None
    found = by_key(L.detect_date_column(files, lines), "file_id")
    assert found[fid["odd_date_name.csv"]]["date_column"] == "placed_on"


def test_union_typed_headerless_ragged(spark):
    files, lines = landing(spark, FOLDER)
    u = L.union_by_name(files, lines)
    messy = [r for r in u.collect() if r.source_file == "messy_header.csv"]
    assert len(messy) == 1 and messy[0].product == "Chair, oak" and messy[0].order_id == "4"
    rag = {r.line_no: r.action for r in L.csv_ragged_rows(files, lines).collect()}
    assert rag == {2: "cut", 3: "padded"}
    headerless = L.csv_headerless_scan(files, lines).collect()
    assert sorted(r.order_id for r in headerless) == ["8", "9"]


def test_json_shapes(spark):
    files, lines = landing(spark, FOLDER)
    jl = J.json_lines_scan(files, lines).collect()
    assert sorted(r.order_id for r in jl) == ["14", "15"]
    q = {r.order_id: r for r in jl}
    assert q["14"].quantity is None  # a JSON string is not a number
    assert q["15"].unit_price == 2.0
    docs = sorted(r.order_id for r in J.json_document_scan(files, lines).collect())
    assert docs == ["16", "17", "18"]
