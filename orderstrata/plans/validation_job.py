"""The file validation job: admit new landing files, quarantine, deduplicate, append to Silver.

Flow (one Spark job per sink, sharing one persisted read of the rows):

1. landing files whose path is not in the ledger;
2. unsupported extensions are recorded as ``unsupported``;
3. supported files are read into typed rows and gated as whole files;
4. rows of accepted files lacking ``order_id`` or ``order_date`` go to
   quarantine with a reason;
5. the rest keep one row per order id (earliest file by modification time,
   then path, then position in the file) unless Silver already holds the id;
6. every handled file is recorded in the ledger; a rerun finds nothing new.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstrata.config import as_of_col
from orderstrata.operators.admission import file_admission_gate, order_rows
from orderstrata.operators.dedup import pick_one
from orderstrata.plans.joins import broadcast_if_small, join_small
from orderstrata.session import cut_lineage
from orderstrata.sources import landing as L
from orderstrata.sources.layers import existing_layer, overwrite_layer
from orderstrata.streaming.landing_stream import batch_dir, read_batches

SILVER_COLUMNS = [
    "order_id", "customer_id", "product", "unit_price", "quantity", "order_date", "discount_code",
    "ingestion_timestamp", "source_file", "processing_timestamp",
]
QUARANTINE_COLUMNS = [
    "order_id", "customer_id", "product", "unit_price", "quantity", "order_date", "discount_code",
    "ingestion_timestamp", "source_file", "line_no", "rejection_reason",
]


@dataclass
class ValidationResult:
    silver: DataFrame       # rows to append to Silver
    quarantine: DataFrame   # rows to append to quarantine, with a reason
    ledger: DataFrame       # one row per handled file: path, outcome, recorded_at
    gate: DataFrame         # verdict per supported file
    cached: tuple = ()      # intermediate results persisted while planning

    def release(self) -> None:
        """Unpersist the intermediate results once the sinks are written."""
        for df in self.cached:
            df.unpersist()


def pending_files(files: DataFrame, ledger: DataFrame | None) -> DataFrame:
    if ledger is None:
        return files
    return join_small(files, ledger.select("path").distinct(), "path", "left_anti")


def validate_order_files(files: DataFrame, lines: DataFrame, ledger: DataFrame | None,
                         silver: DataFrame | None, as_of=None, persist: bool = True) -> ValidationResult:
    """Plan the validation of every landing file not yet in the ledger."""
    new_files = broadcast_if_small(pending_files(files, ledger))
    new_lines = lines.join(new_files.select("file_id"), "file_id", "left_semi")
    rows = order_rows(new_files, new_lines)
    if persist:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    gate = file_admission_gate(new_files, new_lines, rows)
    if persist:
        gate = gate.persist(StorageLevel.MEMORY_AND_DISK)
    now = as_of_col(as_of)

    routed = L.file_routing(new_files).join(new_files.select("file_id", "path"), "file_id")
    outcomes = routed.join(gate, "file_id", "left").select(
        "path",
        F.when(~F.col("supported"), "unsupported").when(F.col("verdict") == "accept", "processed")
        .otherwise("rejected").alias("outcome"),
        now.alias("recorded_at"),
    )

    accepted = gate.filter(F.col("verdict") == "accept").select("file_id")
    meta = new_files.select("file_id", "file_name", "path", "modified_at")
    kept = rows.join(broadcast_if_small(accepted), "file_id", "left_semi").join(broadcast_if_small(meta), "file_id")
    missing = F.col("order_id").isNull() | F.col("order_date").isNull()
    reason = F.when(F.col("order_id").isNull(), "missing_order_id").otherwise("missing_order_date")
    quarantine = kept.filter(missing).select(
        "order_id", "customer_id", "product", "unit_price", "quantity", "order_date", "discount_code",
        now.alias("ingestion_timestamp"), F.col("file_name").alias("source_file"), "line_no",
        reason.alias("rejection_reason"),
    )
    good = kept.filter(~missing)
    first = pick_one(
        good.select("order_id", "modified_at", "path", "line_no", "customer_id", "product", "unit_price",
                    "quantity", "order_date", "discount_code", "file_name"),
        ["order_id"], ["modified_at", "path", "line_no"],
    )
    if silver is not None:
        held = silver.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
        first = first.join(held, "order_id", "left_anti")
    out = first.select(
        "order_id", "customer_id", "product", "unit_price", "quantity", "order_date", "discount_code",
        now.alias("ingestion_timestamp"), F.col("file_name").alias("source_file"),
        now.alias("processing_timestamp"),
    )
    cached = (rows, gate) if persist else ()
    return ValidationResult(silver=out, quarantine=quarantine, ledger=outcomes, gate=gate, cached=cached)


def run_validation(files: DataFrame, lines: DataFrame, layers_dir: str, as_of=None,
                   ledger_seed: DataFrame | None = None, silver_seed: DataFrame | None = None) -> ValidationResult:
    """Run the job against the layer folder ``layers_dir`` and add one load to its sinks.

    ``silver``, ``quarantine`` and ``ledger`` live under ``layers_dir``; the
    optional seeds stand for history recorded elsewhere.  Each load has a number and
    its own folder per sink.  The ledger is written last and decides which loads are complete: after
    a crash, the next run takes the same number again and replaces what the failed one left.
    """
    spark = files.sparkSession
    paths = {k: os.path.join(layers_dir, k) for k in ("silver", "quarantine", "ledger")}

    recorded = existing_layer(spark, paths["ledger"])
    last = recorded.agg(F.max("batch_id")).first()[0] if recorded is not None else None
    load = 0 if last is None else last + 1
    ledger = _union_opt(read_batches(spark, paths["ledger"]), ledger_seed, ["path"])
    silver = _union_opt(read_batches(spark, paths["silver"], before=load), silver_seed, ["order_id"])
    res = validate_order_files(files, lines, ledger, silver, as_of)
    silver_rows = cut_lineage(res.silver)
    quarantine_rows = cut_lineage(res.quarantine)
    ledger_rows = cut_lineage(res.ledger)
    for name, rows in (("silver", silver_rows), ("quarantine", quarantine_rows), ("ledger", ledger_rows)):
        overwrite_layer(rows, batch_dir(paths[name], load))
    return ValidationResult(silver=silver_rows, quarantine=quarantine_rows, ledger=ledger_rows, gate=res.gate)


def _union_opt(a: DataFrame | None, b: DataFrame | None, cols: list[str]) -> DataFrame | None:
    frames = [f.select(*cols) for f in (a, b) if f is not None]
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
