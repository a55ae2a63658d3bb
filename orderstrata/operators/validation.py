"""Row-level validation: rule-based quarantine, issue flags and the issue log.

Flags never remove rows.  Each flag family is one projection that builds an
array of the reasons a row triggers and explodes it, so a row flagged twice
yields two issue rows from a single scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstrata.config import ARRIVAL_ORDER, as_of_col
from orderstrata.functions.dates import order_time, valid_date

ISSUE_COLUMNS = ["order_id", "Occurrences", "source_file", "product", "order_date", "Reason"]
FLAG_COLUMNS = ["order_id", "Occurrences", "source_file", "product", "order_date", "line_no", "Reason"]

# Quarantine rules in priority order: (reason, predicate).  NULL quantity or
# price breaks no rule; future dates are accepted.
QUARANTINE_RULES = [
    ("missing_order_id", lambda: F.col("order_id").isNull() | (F.trim(F.col("order_id")) == "")),
    ("non_positive_quantity", lambda: F.col("quantity") <= 0),
    ("non_positive_price", lambda: F.col("unit_price") <= 0),
    ("invalid_order_date", lambda: valid_date(F.col("order_date")).isNull()),
]


def rejection_reason(rules=QUARANTINE_RULES) -> Column:
    """The first rule that holds, or NULL."""
    expr = None
    for reason, pred in rules:
        cond = F.coalesce(pred(), F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def quarantine_by_rules(bronze: DataFrame) -> DataFrame:
    """Every Bronze row with its rejection reason (NULL means validated)."""
    cols = ["order_id", "customer_id", "product", "unit_price", "quantity", "order_date", "discount_code",
            "ingestion_timestamp", "source_file", "line_no"]
    return bronze.select(*cols, rejection_reason().alias("rejection_reason"))


def _explode_flags(df: DataFrame, flags: list[tuple[Column, str]]) -> DataFrame:
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(r)) for c, r in flags]))
    return df.select(
        "order_id", F.lit(1).cast("bigint").alias("Occurrences"), "source_file", "product", "order_date",
        "line_no", F.explode(reasons).alias("Reason"),
    )


def flag_missing(bronze: DataFrame) -> DataFrame:
    """One issue per NULL, empty or ``nan`` order id or order date (no trimming)."""
    def missing(c: str) -> Column:
        return F.col(c).isNull() | F.col(c).isin("", "nan")
    return _explode_flags(bronze, [
        (missing(c), f"Validation Failed: {c} is missing or null") for c in ("order_id", "order_date")
    ])


def flag_negative(bronze: DataFrame) -> DataFrame:
    """One issue per negative quantity or unit price; zero and NULL pass."""
    return _explode_flags(bronze, [
        (F.col(c).try_cast("double") < 0, f"Quality Alert: Negative value detected in {c}")
        for c in ("quantity", "unit_price")
    ])


def flag_future(bronze: DataFrame, as_of=None) -> DataFrame:
    """One issue per row whose order time is later than ``as_of`` plus one day."""
    limit = as_of_col(as_of) + F.expr("INTERVAL 1 DAY")
    return _explode_flags(bronze, [
        (order_time(F.col("order_date")) > limit, "Temporal Error: Record date is set in the future")
    ])


def duplicate_report(bronze: DataFrame) -> DataFrame:
    """Each non-NULL order id seen more than once: its first row, the count and a message."""
    rows = bronze.filter(F.col("order_id").isNotNull()).select(
        "order_id", *ARRIVAL_ORDER, "product", "order_date"
    )
    first = rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct(*ARRIVAL_ORDER, "product", "order_date")).alias("r"),
    ).filter(F.col("n") > 1)
    return first.select(
        "order_id",
        F.col("n").alias("Occurrences"),
        F.col("r.source_file").alias("source_file"),
        F.col("r.product").alias("product"),
        F.col("r.order_date").alias("order_date"),
        F.format_string("Duplicate Error: Found %d entries for this ID. %d will be filtered.",
                        F.col("n"), F.col("n") - 1).alias("Reason"),
    )


def file_issue_rows(file_issues: DataFrame) -> DataFrame:
    """File issues in the issue-log schema: the code stands in the order id column."""
    return file_issues.select(
        F.col("code").alias("order_id"), F.lit(1).cast("bigint").alias("Occurrences"), "source_file",
        F.lit("N/A").alias("product"), F.lit("N/A").alias("order_date"), F.col("reason").alias("Reason"),
    )


def issue_log(file_issues: DataFrame, bronze: DataFrame, as_of=None) -> DataFrame:
    """Bag union of file issues, duplicate reports and the missing, negative and future flags."""
    parts = [
        file_issue_rows(file_issues),
        duplicate_report(bronze),
        flag_missing(bronze).select(*ISSUE_COLUMNS),
        flag_negative(bronze).select(*ISSUE_COLUMNS),
        flag_future(bronze, as_of).select(*ISSUE_COLUMNS),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def issue_summary(issues: DataFrame, bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Issue counts split into duplicate and other issues, and Bronze rows not in Silver."""
    counts = issues.agg(
        F.count(F.lit(1)).alias("total_issues"),
        F.count_if(F.col("Reason").contains("Duplicate")).alias("duplicate_issues"),
    )
    b = bronze.agg(F.count(F.lit(1)).alias("b"))
    s = silver.agg(F.count(F.lit(1)).alias("s"))
    return counts.crossJoin(b).crossJoin(s).select(
        "total_issues", "duplicate_issues",
        (F.col("total_issues") - F.col("duplicate_issues")).alias("other_issues"),
        (F.col("b") - F.col("s")).alias("removed_rows"),
    )
