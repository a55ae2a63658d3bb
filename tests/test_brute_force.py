"""Jobs without reference SQL, checked against plain-Python readings of the same tables."""

import csv
import datetime as dt
import json
import os
from collections import Counter, defaultdict

import duckdb
import pytest

from orderstrata.plans import queries

FOLDERS = ["sf0.001", "odd"]
KEYWORDS = ("id", "order", "date", "revenue", "product", "amount")
PRICED = "order_id,customer_id,product_name,unit_price,quantity,order_date"


def landing_files(data_dir):
    files = duckdb.sql(f"select file_id, file_name from '{data_dir}/landing_files.parquet'").fetchall()
    lines = duckdb.sql(f"select file_id, line_no, line from '{data_dir}/landing_lines.parquet' "
                       "order by file_id, line_no").fetchall()
    body = defaultdict(list)
    for fid, _, line in lines:
        body[fid].append(line)
    return {fid: (name, body.get(fid, [])) for fid, name in files}


def cells(line):
    return next(csv.reader([line]))


def ext(name):
    return ("." + name.rsplit(".", 1)[1]).lower() if "." in name else ""


@pytest.mark.parametrize("folder", FOLDERS)
def test_header_sniff(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    expected = {}
    for fid, (name, body) in landing_files(data_dir).items():
        if ext(name) == ".csv" and body:
            first = cells(body[0].lstrip("﻿").rstrip("\r"))
            expected[fid] = (any(k in c.lower() for c in first for k in KEYWORDS), len(first))
    got = {r.file_id: (r.has_header, r.first_row_cells) for r in queries.csv_header_sniff(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_typed_scan(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)

    def num(v, kind):
        if v is None:
            return None
        try:
            return int(v.strip()) if kind == "int" else float(v)
        except ValueError:
            return None

    expected = Counter()
    for _, (name, body) in landing_files(data_dir).items():
        if ext(name) != ".csv" or not body or body[0].rstrip("\r") not in (PRICED, PRICED + ",discount_code"):
            continue
        drift = body[0].rstrip("\r").endswith("discount_code")
        for line in body[1:]:
            text = line.rstrip("\r")
            if text == "":
                continue
            c = [x if x != "" else None for x in cells(text)] + [None] * 7
            expected[(c[0], num(c[1], "int"), c[2], num(c[3], "float"), num(c[4], "int"), c[5],
                      c[6] if drift else None, name)] += 1
    got = Counter(tuple(r) for r in queries.csv_typed_scan(spark, data_dir).collect())
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_table_history(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = duckdb.sql(f"select table_path, version, entry from '{data_dir}/commit_entries.parquet' "
                      "order by table_path, version, line_no").fetchall()
    expected = {}
    for path, version, entry in rows:
        try:
            obj = json.loads(entry)
        except ValueError:
            continue
        if not isinstance(obj, dict) or obj.get("commitInfo") is None or (path, version) in expected:
            continue
        c = obj["commitInfo"]
        ts = c.get("timestamp")
        when = dt.datetime.fromtimestamp(ts / 1000, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S") if ts else None
        expected[(path, version)] = (when, c.get("operation"), c.get("userName"), c.get("isBlindAppend"),
                                     c.get("engineInfo"))
    got = {(r.table_path, r.version): (r.timestamp, r.operation, r.userName, r.isBlindAppend, r.engineInfo)
           for r in queries.table_history(spark, data_dir).collect()}
    assert got == expected
