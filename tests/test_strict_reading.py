"""Values that look like numbers, dates or JSON, and stores that can't be read. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from orderstrata.functions.dates import valid_date
from orderstrata.functions.json import is_single_object
from orderstrata.functions.text import number
from orderstrata.operators.live_checks import live_dedup_effect
from orderstrata.sources.layers import existing_layer


def column(spark, values, make):
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "k int, v string")
    return [r[0] for r in rows.orderBy("k").select(make(F.col("v"))).collect()]


def test_only_digits_make_a_number(spark):
    assert column(spark, ["12", " 1.5 ", "1e2", "NaN", "12d", "Infinity", ""], lambda c: number(c, "double")) == [
        12.0, 1.5, 100.0, None, None, None, None]


def test_a_date_is_followed_by_a_time_or_nothing(spark):
    days = column(spark, ["2024-01-01", "2024-01-01T08:30", "2024-01-01 08:30:00", "2024-01-01 garbage"], valid_date)
    assert [d is not None for d in days] == [True, True, True, False]


def test_single_quotes_are_not_json(spark):
    assert column(spark, ['{"a": 1}', "{'a': 1}", '{"a": NaN}'], is_single_object) == [True, False, False]


def test_empty_bronze_has_a_dedup_row(spark):
    empty = spark.createDataFrame([], "order_id string")
    assert [(r["removed"], r["pct"]) for r in live_dedup_effect(empty, empty).collect()] == [(0, 0.0)]


def test_an_unreadable_store_is_not_an_empty_one(spark, tmp_path):
    assert existing_layer(spark, str(tmp_path / "none")) is None
    (tmp_path / "silver").mkdir()
    (tmp_path / "silver" / "part-0.parquet").write_text("no Parquet file")
    with pytest.raises(RuntimeError):
        existing_layer(spark, str(tmp_path / "silver"))
