"""Plan properties: no Python evaluation, partial aggregation before shuffles, bounded top-k."""

import os

import pytest

from orderstrata.plans import queries


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_record_is_partially_aggregated(spark, data_root):
    text = plan(queries.dedup_keep_latest(spark, os.path.join(data_root, "sf0.001")))
    assert "partial_max(struct(order_time" in text


def test_log_windows_limit_before_shuffle(spark, data_root):
    text = plan(queries.log_highlights(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scans_read_only_needed_columns(spark, data_root):
    text = plan(queries.rejection_breakdown(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<rejection_reason:string>" in text
