"""Run reports: layer funnel, rejection breakdown, previews, run summary, log highlights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstrata.config import ARRIVAL_ORDER
from orderstrata.functions.text import strip_ws

# Words that mark a log line worth showing (matched in upper case).
LOG_KEYWORDS = ("ERROR", "CRITICAL", "EXCEPTION", "SPARK", "FAILED", "JAVA", "PYTHON")


def layer_funnel(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Rows in Bronze, rejected (Bronze minus Silver, at least 0) and in Silver, with shares."""
    b = bronze.agg(F.count(F.lit(1)).alias("b"))
    s = silver.agg(F.count(F.lit(1)).alias("s"))
    rejected = F.greatest(F.col("b") - F.col("s"), F.lit(0))
    total = F.col("b") + rejected + F.col("s")
    stages = b.crossJoin(s).select(F.inline(F.when(
        F.col("b") == 0,
        F.array(F.struct(F.lit("Empty").alias("stage"), F.lit(1).cast("bigint").alias("rows"),
                         F.lit(100.0).alias("share"))),
    ).otherwise(F.array(
        F.struct(F.lit("Bronze").alias("stage"), F.col("b").alias("rows"), (F.col("b") * 100.0 / total).alias("share")),
        F.struct(F.lit("Rejected").alias("stage"), rejected.cast("bigint").alias("rows"),
                 (rejected * 100.0 / total).alias("share")),
        F.struct(F.lit("Silver").alias("stage"), F.col("s").alias("rows"), (F.col("s") * 100.0 / total).alias("share")),
    ))))
    return stages


def rejection_breakdown(quarantine: DataFrame) -> DataFrame:
    """Rows per non-NULL reason, most frequent first, with the layer total and number of reasons."""
    per = quarantine.filter(F.col("rejection_reason").isNotNull()).groupBy("rejection_reason").agg(
        F.count(F.lit(1)).alias("rows")
    )
    totals = quarantine.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("rejection_reason").alias("reasons"),
    )
    return per.crossJoin(F.broadcast(totals)).orderBy(F.col("rows").desc(), "rejection_reason")


def layer_preview(df: DataFrame, n: int = 50, columns=None) -> DataFrame:
    """The first ``n`` rows in arrival order, ranked, with the layer's full row count.

    The top-n is taken per partition and merged (bounded); the full count is a
    separate aggregate.
    """
    columns = columns or ["order_id", "source_file", "line_no", "order_date", "rejection_reason"]
    top = df.select(*sorted(set(columns) | set(ARRIVAL_ORDER))).orderBy(*ARRIVAL_ORDER).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*ARRIVAL_ORDER)).cast("int"))
    total = df.agg(F.count(F.lit(1)).alias("total_rows"))
    return ranked.crossJoin(F.broadcast(total)).select("rank", "total_rows", *columns)


def run_summary(files: DataFrame, bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """One row: CSV files landed, raw rows, Silver rows, duplicates removed, Gold orders."""
    from orderstrata.sources.landing import extension_col

    csv = files.agg(F.count_if(extension_col(F.col("file_name")) == ".csv").alias("csv_files"))
    raw = bronze.agg(F.count(F.lit(1)).alias("raw_rows"))
    sil = silver.agg(F.count(F.lit(1)).alias("silver_rows"))
    gld = gold.agg(F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("gold_orders"))
    return csv.crossJoin(raw).crossJoin(sil).crossJoin(gld).select(
        "csv_files", "raw_rows", "silver_rows",
        F.greatest(F.col("raw_rows") - F.col("silver_rows"), F.lit(0)).alias("duplicates_removed"),
        "gold_orders",
    )


def log_highlights(logs: DataFrame, window: int = 500, highlights: int = 15, tail: int = 40) -> DataFrame:
    """Per log: the last ``highlights`` error-like lines among its last ``window`` lines, and its tail.

    Both selections are ``row_number`` filters, which Spark turns into a
    per-partition group limit before the shuffle, so a very long log sends at
    most ``window`` lines per map task.
    """
    by_end = Window.partitionBy("log_id").orderBy(F.col("line_no").desc())
    recent = logs.withColumn("rn", F.row_number().over(by_end)).filter(F.col("rn") <= max(window, tail))
    pattern = "|".join(LOG_KEYWORDS)
    hits = (
        recent.filter((F.col("rn") <= window) & F.upper(F.col("line")).rlike(pattern))
        .withColumn("hn", F.row_number().over(by_end))
        .filter(F.col("hn") <= highlights)
        .select("log_id", F.lit("highlight").alias("kind"), "line_no", strip_ws(F.col("line")).alias("text"))
    )
    tails = recent.filter(F.col("rn") <= tail).select(
        "log_id", F.lit("tail").alias("kind"), "line_no", F.col("line").alias("text")
    )
    return hits.unionByName(tails)


def pending_landing_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landing files whose path is not in the ledger (exact text)."""
    from orderstrata.plans.joins import join_small

    done = ledger.select("path").distinct()
    return join_small(files, done, "path", "left_anti").select("file_id", "path", "file_name", "modified_at")
