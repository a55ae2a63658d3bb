"""The stored-layer quality report: grade five layers, write nested JSON, fail on FAIL.

From a shell: ``python -m orderstrata.plans.quality_report_job REPORT bronze=PATH silver=PATH ...``
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstrata.config import as_of_col
from orderstrata.operators.quality import (
    LAYERS, all_layer_results, check_results, layer_check_summary, union_all, unreadable_result, with_statuses,
)
from orderstrata.session import build_session, stored
from orderstrata.sources.layers import read_in_full

# Position of each check in the report, in the order the checks are run.
_ORDER = ["row_count", "null_check_order_id", "null_check_order_date", "null_check_customer_id",
          "duplicate_order_ids", "range_unit_price", "range_quantity", "date_validity", "future_dates",
          "schema_check", "rejection_reason_completeness", "clean_validation", "silver_row_sanity"]


def layer_quality_report(layers: dict[str, DataFrame], as_of=None) -> DataFrame:
    """One row per layer and check: ``layer, check_name, status, layer_status, overall_status``."""
    results = all_layer_results(layers, as_of)
    return with_statuses(results).select("layer", "check_name", "status", "layer_status", "overall_status")


def check_layer_paths(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet", as_of=None):
    """``(results, tables)``: the checks of every layer and the tables that could be read.

    A missing or unreadable layer has a single CRITICAL row and no other checks.
    """
    frames, tables = [], {}
    for layer, path in paths.items():
        df, err = read_in_full(spark, path, fmt)
        if err is None:
            tables[layer] = df
            frames.append(check_results(df, layer, as_of))
        else:
            frames.append(unreadable_result(spark, layer, err[0], err[1]))
    return union_all(frames), tables


def readable_report(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """``layer, path, check_name, status, message``: readability of each layer path."""
    rows = []
    for layer, path in paths.items():
        _, err = read_in_full(spark, path, fmt)
        rows.append((layer, path, err[0] if err else "delta_read", "CRITICAL" if err else "PASS",
                     err[1] if err else "every value could be read"))
    return spark.createDataFrame(rows, "layer string, path string, check_name string, status string, message string")


def nested_report(results: DataFrame, as_of=None, places: DataFrame | None = None) -> DataFrame:
    """The report as one row: ``generated_at, overall_status, layers`` with their checks nested.

    ``places`` adds each layer's ``path`` and ``columns``.
    """
    order = F.array_position(F.array(*[F.lit(c) for c in _ORDER]), F.col("check_name"))
    checks = results.groupBy("layer").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(order.alias("o"), "check_name", "status", "message"))),
            lambda s: F.struct(s["check_name"].alias("name"), s["status"].alias("status"), s["message"].alias("message")),
        ).alias("checks")
    )
    layer_order = F.array_position(F.array(*[F.lit(c) for c in LAYERS]), F.col("layer"))
    per_layer = layer_check_summary(results).join(checks, "layer").withColumn("o", layer_order)
    fields = ["o", "layer", "status", "row_count", "checks", "critical_failures", "warnings"]
    if places is not None:
        per_layer, fields = per_layer.join(places, "layer"), [*fields[:3], "path", "columns", *fields[3:]]
    sev = F.when(F.col("status") == "FAIL", 2).when(F.col("status") == "WARN", 1).otherwise(0)
    return per_layer.agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("layers"), F.max(sev).alias("sev"),
    ).select(
        F.date_format(as_of_col(as_of), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("generated_at"),
        F.when(F.col("sev") == 2, "FAIL").when(F.col("sev") == 1, "WARN").otherwise("PASS").alias("overall_status"),
        F.transform("layers", lambda s: s.dropFields("o")).alias("layers"),
    )


def _write_report(report: DataFrame, out_path: str) -> int:
    report = stored(report)
    report.coalesce(1).write.mode("overwrite").json(out_path)
    return 1 if report.first()["overall_status"] == "FAIL" else 0


def run_quality_report(layers: dict[str, DataFrame], out_path: str, as_of=None) -> int:
    """Write the nested JSON report to ``out_path``; return 1 when the run fails, else 0."""
    return _write_report(nested_report(all_layer_results(layers, as_of), as_of), out_path)


def run_quality_from_paths(spark: SparkSession, paths: dict[str, str], out_path: str, as_of=None,
                           fmt: str = "parquet") -> tuple[DataFrame, int]:
    """Grade the layers stored at ``paths`` and write the report.

    Returns one row per layer and check, as ``layer_quality_report`` does, and the exit status: 1 when a layer
    fails, and a layer that is missing or can't be read in full does.
    """
    results, tables = check_layer_paths(spark, paths, fmt, as_of)
    results = stored(results)
    places = spark.createDataFrame(
        [(layer, path, tables[layer].columns if layer in tables else None) for layer, path in paths.items()],
        "layer string, path string, columns array<string>")
    status = _write_report(nested_report(results, as_of, places), out_path)
    return with_statuses(results).select("layer", "check_name", "status", "layer_status", "overall_status"), status


def main(arguments: list[str]) -> int:
    """Grade the named layer paths; the exit status tells whether the run failed."""
    report, *layers = arguments
    return run_quality_from_paths(build_session(), dict(layer.split("=", 1) for layer in layers), report)[1]


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
