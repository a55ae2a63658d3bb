"""Quality checks of the live views (landing input, live Bronze, live Silver).

These rules differ from the stored-layer rules: blanks are any Unicode
white space, negatives warn but zero passes, dates get one day of grace.
Each check is one aggregate per layer; an empty layer runs only the
structure checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstrata.config import ARRIVAL_ORDER, REQUIRED_COLUMNS, as_of_col
from orderstrata.functions.dates import order_time
from orderstrata.functions.text import is_blank
from orderstrata.operators.quality import union_all

SAMPLE_IDS = 5


def _status(cond: Column, bad: str) -> Column:
    return F.when(cond, F.lit(bad)).otherwise(F.lit("PASS"))


def live_input_integrity(file_issues: DataFrame) -> DataFrame:
    """Unsupported formats warn; corrupted files are critical."""
    m = file_issues.agg(
        F.count_if(F.col("reason").contains("Unsupported")).alias("unsupported"),
        F.count_if(F.col("reason").contains("Corrupted")).alias("corrupted"),
    )
    return m.select(F.inline(F.array(
        F.struct(F.lit("input").alias("layer"), F.lit("File Formats").alias("check_name"),
                 F.col("unsupported").alias("failed"), _status(F.col("unsupported") > 0, "WARNING").alias("status")),
        F.struct(F.lit("input").alias("layer"), F.lit("Data Integrity").alias("check_name"),
                 F.col("corrupted").alias("failed"), _status(F.col("corrupted") > 0, "CRITICAL").alias("status")),
    )))


def live_structure(layers: dict[str, DataFrame]) -> DataFrame:
    """Row count and presence of ``order_id`` and ``order_date`` per layer."""
    frames = []
    for name, df in layers.items():
        missing = sum(1 for c in REQUIRED_COLUMNS if c not in df.columns)
        m = df.agg(F.count(F.lit(1)).alias("n"))
        frames.append(m.select(F.inline(F.array(
            F.struct(F.lit(name).alias("layer"), F.lit("Row Count").alias("check_name"),
                     F.col("n").alias("value"), _status(F.col("n") == 0, "CRITICAL").alias("status")),
            F.struct(F.lit(name).alias("layer"), F.lit("Required Columns Present").alias("check_name"),
                     F.lit(missing).cast("bigint").alias("value"),
                     F.lit("CRITICAL" if missing else "PASS").alias("status")),
        ))))
    return union_all(frames)


def live_duplicates(layers: dict[str, DataFrame]) -> DataFrame:
    """Rows in repeated-id groups (NULL is one id) and the first repeated ids by appearance.

    Per id the group size and first appearance are partial aggregates; only
    the top few repeated ids are ordered, by a bounded top-k.
    """
    frames = []
    for name, df in layers.items():
        groups = df.groupBy("order_id").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct(*ARRIVAL_ORDER)).alias("first_seen")
        ).filter(F.col("n") > 1)
        totals = groups.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("failed"),
            F.count(F.lit(1)).alias("repeated"),
        )
        top = groups.orderBy("first_seen").limit(SAMPLE_IDS).agg(
            F.sort_array(F.collect_list(F.struct("first_seen", "order_id"))).alias("top")
        )
        rows = df.agg(F.count(F.lit(1)).alias("rows"))
        frames.append(
            totals.crossJoin(top).crossJoin(rows).filter(F.col("rows") > 0).select(
                F.lit(name).alias("layer"), "failed",
                F.coalesce(F.transform("top", lambda s: s["order_id"]), F.array().cast("array<string>"))
                .alias("sample_ids"),
                F.greatest(F.col("repeated") - SAMPLE_IDS, F.lit(0)).cast("bigint").alias("more"),
                _status(F.col("failed") > 0, "WARNING").alias("status"),
            )
        )
    return union_all(frames)


def live_nulls(layers: dict[str, DataFrame]) -> DataFrame:
    """Missing or blank order ids and dates; any is critical."""
    frames = []
    for name, df in layers.items():
        m = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(is_blank(F.col("order_id"))).alias("null_order_id"),
            F.count_if(is_blank(F.col("order_date"))).alias("null_order_date"),
        )
        frames.append(m.filter(F.col("rows") > 0).select(
            F.lit(name).alias("layer"), "null_order_id", "null_order_date",
            _status((F.col("null_order_id") > 0) | (F.col("null_order_date") > 0), "CRITICAL").alias("status"),
        ))
    return union_all(frames)


def live_negatives(layers: dict[str, DataFrame]) -> DataFrame:
    """Negative unit prices and quantities; any is a warning, zero passes."""
    frames = []
    for name, df in layers.items():
        m = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("unit_price").try_cast("double") < 0).alias("neg_unit_price"),
            F.count_if(F.col("quantity").try_cast("double") < 0).alias("neg_quantity"),
        )
        frames.append(m.filter(F.col("rows") > 0).select(
            F.lit(name).alias("layer"), "neg_unit_price", "neg_quantity",
            _status((F.col("neg_unit_price") > 0) | (F.col("neg_quantity") > 0), "WARNING").alias("status"),
        ))
    return union_all(frames)


def live_dates(layers: dict[str, DataFrame], as_of=None) -> DataFrame:
    """Unreadable order dates, and dates more than one day after ``as_of``; each warns."""
    limit = as_of_col(as_of) + F.expr("INTERVAL 1 DAY")
    frames = []
    for name, df in layers.items():
        t = order_time(F.col("order_date"))
        m = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(t.isNull()).alias("bad"),
            F.count_if(t > limit).alias("future"),
        )
        frames.append(m.filter(F.col("rows") > 0).select(F.inline(F.array(
            F.struct(F.lit(name).alias("layer"), F.lit("Valid Date Format").alias("check_name"),
                     F.col("bad").alias("failed"), _status(F.col("bad") > 0, "WARNING").alias("status")),
            F.struct(F.lit(name).alias("layer"), F.lit("No Future Dates").alias("check_name"),
                     F.col("future").alias("failed"), _status(F.col("future") > 0, "WARNING").alias("status")),
        ))))
    return union_all(frames)


def live_dedup_effect(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Rows removed by live Silver deduplication, their share of Bronze and rows left."""
    b = bronze.agg(F.count(F.lit(1)).alias("b"))
    s = silver.agg(F.count(F.lit(1)).alias("s"))
    removed = F.col("b") - F.col("s")
    return b.crossJoin(s).select(
        F.lit("silver").alias("layer"), removed.alias("removed"),
        F.coalesce(F.bround(F.try_divide(removed * 100.0, F.col("b")), 1), F.lit(0.0)).alias("pct"),
        F.col("s").alias("remaining"), F.lit("PASS").alias("status"),
    )


def _results(df: DataFrame, check: str | Column) -> DataFrame:
    name = F.lit(check) if isinstance(check, str) else check
    return df.select("layer", name.alias("check_name"), "status")


def live_scorecard(file_issues: DataFrame, bronze: DataFrame, silver: DataFrame, as_of=None) -> DataFrame:
    """Status per layer (input, bronze, silver) and overall, with rows, checks, passes and issues."""
    layers = {"bronze": bronze, "silver": silver}
    results = union_all([
        _results(live_input_integrity(file_issues), F.col("check_name")),
        _results(live_structure(layers), F.col("check_name")),
        _results(live_duplicates(layers), "No Duplicate Order IDs"),
        _results(live_nulls(layers), "No Null Critical Fields"),
        _results(live_negatives(layers), "No Negative Numeric Values"),
        _results(live_dates(layers, as_of), F.col("check_name")),
        _results(live_dedup_effect(bronze, silver).filter("remaining > 0"), "Deduplication Applied"),
    ])
    rows = union_all([
        file_issues.agg(F.count(F.lit(1)).alias("rows_checked")).select(F.lit("input").alias("layer"), "rows_checked"),
        bronze.agg(F.count(F.lit(1)).alias("rows_checked")).select(F.lit("bronze").alias("layer"), "rows_checked"),
        silver.agg(F.count(F.lit(1)).alias("rows_checked")).select(F.lit("silver").alias("layer"), "rows_checked"),
    ])
    sev = F.when(F.col("status") == "CRITICAL", 2).when(F.col("status") == "WARNING", 1).otherwise(0)
    per = results.groupBy("layer").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("status") == "PASS").alias("passing"),
        F.max(sev).alias("sev"),
    )
    per = rows.join(per, "layer", "left").select(
        "layer", "rows_checked", F.coalesce("checks", F.lit(0)).alias("checks"),
        F.coalesce("passing", F.lit(0)).alias("passing"), F.coalesce("sev", F.lit(0)).alias("sev"),
    )
    overall = per.agg(
        F.sum("rows_checked").alias("rows_checked"), F.sum("checks").alias("checks"),
        F.sum("passing").alias("passing"), F.max("sev").alias("sev"),
    ).select(F.lit("overall").alias("layer"), "rows_checked", "checks", "passing", "sev")
    out = per.unionByName(overall)
    return out.select(
        "layer", F.col("rows_checked").cast("bigint").alias("rows_checked"),
        F.col("checks").cast("bigint").alias("checks"), F.col("passing").cast("bigint").alias("passing"),
        (F.col("checks") - F.col("passing")).cast("bigint").alias("issues"),
        F.when(F.col("sev") == 2, "FAIL").when(F.col("sev") == 1, "WARN").otherwise("PASS").alias("status"),
    )
