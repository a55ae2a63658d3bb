"""Named jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the tables as ``<name>.parquet``: the landing folder
(``landing_files``, ``landing_lines``), the stored layers
(``bronze_orders``, ``silver_orders``, ``quarantine_orders``,
``gold_daily``), ``commit_entries``, ``task_logs``, ``file_ledger`` and
``people``.  Jobs with sinks (the validation, cleaning, revenue-Gold and
report jobs) are planned here without writing; their ``run_*``
counterparts in this package write the layers.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from orderstrata.config import DEFAULT_AS_OF
from orderstrata.operators import dedup as D
from orderstrata.operators import defaults
from orderstrata.operators import gold as G
from orderstrata.operators import history as H
from orderstrata.operators import live_checks as LC
from orderstrata.operators import reports as R
from orderstrata.operators import sales
from orderstrata.operators import validation as V
from orderstrata.plans import cleaning_job, layer_jobs, live, quality_report_job, revenue_gold_job, validation_job
from orderstrata.session import new_folder
from orderstrata.sources import commit_log, json_files
from orderstrata.sources import landing as L
from orderstrata.sources.layers import parquet_verify as _parquet_verify
from orderstrata.sources.tables import table

# Date range used by the range reports when none is given.
RANGE_START = _dt.date(2024, 3, 1)
RANGE_END = _dt.date(2024, 5, 31)


def _landing(spark: SparkSession, data_dir: str):
    return table(spark, data_dir, "landing_files"), table(spark, data_dir, "landing_lines")


def _bronze(spark, data_dir):
    return table(spark, data_dir, "bronze_orders")


def _stored_layers(spark, data_dir) -> dict[str, DataFrame]:
    bronze = _bronze(spark, data_dir)
    return {
        "bronze": bronze,
        "validated": bronze,
        "quarantine": table(spark, data_dir, "quarantine_orders"),
        "silver": table(spark, data_dir, "silver_orders"),
        "gold": table(spark, data_dir, "gold_daily"),
    }


def _live_layers(spark, data_dir) -> dict[str, DataFrame]:
    bronze = _bronze(spark, data_dir)
    return {"bronze": bronze, "silver": D.live_silver_view(bronze, DEFAULT_AS_OF)}


def _live_gold(spark, data_dir) -> DataFrame:
    return G.gold_daily_orders(D.latest_order_times(_bronze(spark, data_dir)))


# ------------------------------------------------------------------ landing

def file_routing(spark, data_dir):
    files, _ = _landing(spark, data_dir)
    return L.file_routing(files)


def normalize_headers(spark, data_dir):
    return L.normalize_headers(*_landing(spark, data_dir))


def alias_columns(spark, data_dir):
    return L.alias_columns(*_landing(spark, data_dir))


def resolve_column_roles(spark, data_dir):
    return L.resolve_column_roles(*_landing(spark, data_dir))


def detect_date_column(spark, data_dir):
    return L.detect_date_column(*_landing(spark, data_dir))


def union_by_name(spark, data_dir):
    return L.union_by_name(*_landing(spark, data_dir))


def csv_header_sniff(spark, data_dir):
    return L.csv_header_sniff(*_landing(spark, data_dir))


def lost_header_rows(spark, data_dir):
    return L.lost_header_rows(*_landing(spark, data_dir))


def csv_typed_scan(spark, data_dir):
    return L.csv_typed_scan(*_landing(spark, data_dir))


def csv_headerless_scan(spark, data_dir):
    return L.csv_headerless_scan(*_landing(spark, data_dir))


def csv_ragged_rows(spark, data_dir):
    return L.csv_ragged_rows(*_landing(spark, data_dir))


def csv_inferred_scan(spark, data_dir):
    from orderstrata.sources.inference import infer_types
    return infer_types(L.union_by_name(*_landing(spark, data_dir)))


def json_lines_scan(spark, data_dir):
    return json_files.json_lines_scan(*_landing(spark, data_dir))


def json_document_scan(spark, data_dir):
    return json_files.json_document_scan(*_landing(spark, data_dir))


def pending_landing_files(spark, data_dir):
    files, _ = _landing(spark, data_dir)
    return R.pending_landing_files(files, table(spark, data_dir, "file_ledger"))


def validate_order_files(spark, data_dir):
    files, lines = _landing(spark, data_dir)
    res = validation_job.validate_order_files(
        files, lines, table(spark, data_dir, "file_ledger"), table(spark, data_dir, "silver_orders"), DEFAULT_AS_OF
    )
    return res.silver


def build_revenue_gold(spark, data_dir):
    return revenue_gold_job.build_revenue_gold(*_landing(spark, data_dir))


def live_bronze_view(spark, data_dir):
    return live.live_bronze_view(*_landing(spark, data_dir), DEFAULT_AS_OF)


def live_gold_view(spark, data_dir):
    return live.live_gold_view(*_landing(spark, data_dir))


def run_summary(spark, data_dir):
    files, _ = _landing(spark, data_dir)
    bronze = _bronze(spark, data_dir)
    return R.run_summary(files, bronze, D.live_silver_view(bronze, DEFAULT_AS_OF), _live_gold(spark, data_dir))


# ------------------------------------------------------------------ bronze

def dedup_keep_latest(spark, data_dir):
    return D.dedup_keep_latest(_bronze(spark, data_dir))


def dedup_by_key_per_file(spark, data_dir):
    return D.dedup_by_key_per_file(_bronze(spark, data_dir))


def live_silver_view(spark, data_dir):
    return D.live_silver_view(_bronze(spark, data_dir), DEFAULT_AS_OF)


def silver_merge_new_orders(spark, data_dir):
    return D.silver_merge_new_orders(_bronze(spark, data_dir), table(spark, data_dir, "silver_orders"),
                                     DEFAULT_AS_OF)


def gold_daily_orders(spark, data_dir):
    return _live_gold(spark, data_dir)


def date_range_kpis(spark, data_dir):
    return G.date_range_kpis(_live_gold(spark, data_dir), RANGE_START, RANGE_END)


def monthly_orders(spark, data_dir):
    return G.monthly_orders(_live_gold(spark, data_dir))


def month_growth(spark, data_dir):
    return G.month_growth(G.monthly_orders(_live_gold(spark, data_dir)))


def growth_labels(spark, data_dir):
    return G.growth_labels(G.month_growth(G.monthly_orders(_live_gold(spark, data_dir))))


def layer_funnel(spark, data_dir):
    return R.layer_funnel(_bronze(spark, data_dir), table(spark, data_dir, "silver_orders"))


def quarantine_by_rules(spark, data_dir):
    return V.quarantine_by_rules(_bronze(spark, data_dir))


def duplicate_report(spark, data_dir):
    return V.duplicate_report(_bronze(spark, data_dir))


def flag_missing(spark, data_dir):
    return V.flag_missing(_bronze(spark, data_dir))


def flag_negative(spark, data_dir):
    return V.flag_negative(_bronze(spark, data_dir))


def flag_future(spark, data_dir):
    return V.flag_future(_bronze(spark, data_dir), DEFAULT_AS_OF)


def live_structure(spark, data_dir):
    return LC.live_structure(_live_layers(spark, data_dir))


def live_duplicates(spark, data_dir):
    return LC.live_duplicates(_live_layers(spark, data_dir))


def live_nulls(spark, data_dir):
    return LC.live_nulls(_live_layers(spark, data_dir))


def live_negatives(spark, data_dir):
    return LC.live_negatives(_live_layers(spark, data_dir))


def live_dates(spark, data_dir):
    return LC.live_dates(_live_layers(spark, data_dir), DEFAULT_AS_OF)


def live_dedup_effect(spark, data_dir):
    layers = _live_layers(spark, data_dir)
    return LC.live_dedup_effect(layers["bronze"], layers["silver"])


def order_history(spark, data_dir):
    return H.order_history(_bronze(spark, data_dir))


def gold_change_feed(spark, data_dir):
    return H.gold_change_feed(_bronze(spark, data_dir))


def resent_orders_by_file(spark, data_dir):
    return H.resent_orders_by_file(_bronze(spark, data_dir))


def quarantine_follow_up(spark, data_dir):
    return H.quarantine_follow_up(table(spark, data_dir, "quarantine_orders"), _bronze(spark, data_dir))


def rebuild_layers(spark, data_dir):
    """Writes all layers to a new folder and returns Gold."""
    return layer_jobs.run_rebuild(_bronze(spark, data_dir), new_folder(spark, "layers"), DEFAULT_AS_OF)


# ------------------------------------------------------------------ stored layers


def check_layer_readable(spark, data_dir):
    import os
    paths = {
        "bronze": os.path.join(data_dir, "bronze_orders.parquet"),
        "validated": os.path.join(data_dir, "bronze_orders.parquet"),
        "quarantine": os.path.join(data_dir, "quarantine_orders.parquet"),
        "silver": os.path.join(data_dir, "silver_orders.parquet"),
        "gold": os.path.join(data_dir, "gold_daily.parquet"),
    }
    return quality_report_job.readable_report(spark, paths)


def layer_quality_report(spark, data_dir):
    return quality_report_job.layer_quality_report(_stored_layers(spark, data_dir), DEFAULT_AS_OF)


def rejection_breakdown(spark, data_dir):
    return R.rejection_breakdown(table(spark, data_dir, "quarantine_orders"))


def layer_preview(spark, data_dir):
    return R.layer_preview(table(spark, data_dir, "quarantine_orders"))


def gold_daily_table(spark, data_dir):
    return G.gold_daily_table(table(spark, data_dir, "silver_orders"))


def normalize_gold(spark, data_dir):
    return G.normalize_gold(table(spark, data_dir, "gold_daily"))


def gold_reconciliation(spark, data_dir):
    return G.gold_reconciliation(normalize_gold(spark, data_dir), gold_daily_table(spark, data_dir))


def product_month_revenue(spark, data_dir):
    return sales.product_month_revenue(table(spark, data_dir, "silver_orders"))


def customer_cohorts(spark, data_dir):
    return sales.customer_cohorts(table(spark, data_dir, "silver_orders"))


def gold_date_range(spark, data_dir):
    return G.gold_date_range(G.gold_days(table(spark, data_dir, "gold_daily")), RANGE_START, RANGE_END)


# ------------------------------------------------------------------ other tables

def log_highlights(spark, data_dir):
    return R.log_highlights(table(spark, data_dir, "task_logs"))


def table_history(spark, data_dir):
    return commit_log.table_history(table(spark, data_dir, "commit_entries"))


def fill_constant(spark, data_dir):
    return defaults.fill_constant(table(spark, data_dir, "people"), {"age": 0})


def default_columns(spark, data_dir):
    return defaults.default_columns(*_landing(spark, data_dir), DEFAULT_AS_OF)


def clean_people(spark, data_dir):
    return cleaning_job.clean_people(table(spark, data_dir, "people"), DEFAULT_AS_OF)


def parquet_verify(spark, data_dir):
    return _parquet_verify(table(spark, data_dir, "people"))
