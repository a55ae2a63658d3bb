"""The validation job per micro-batch of newly landed files.

Silver and the ledger seen by batch N are the seeds plus the output of
batches before N, so a replayed batch sees exactly what it saw the first
time and rewrites the same folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from orderstrata.plans.joins import release_persisted
from orderstrata.sources.landing import forget_plans
from orderstrata.plans.validation_job import validate_order_files
from orderstrata.streaming.landing_stream import batch_dir, read_batches, read_landing_stream, split_batch


def _union(*frames):
    frames = [f for f in frames if f is not None]
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def run_validation_stream(spark: SparkSession, landing_glob: str, layers_dir: str, checkpoint: str,
                          ledger_seed: DataFrame | None = None, silver_seed: DataFrame | None = None,
                          files_per_trigger: int = 1) -> None:
    """Gate, quarantine and append each batch's files; record them in the ledger."""
    silver_root, quarantine_root, ledger_root = (f"{layers_dir}/{n}" for n in ("silver", "quarantine", "ledger"))

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        files, lines = split_batch(batch)
        earlier_ledger = read_batches(spark, ledger_root, before=batch_id)
        earlier_silver = read_batches(spark, silver_root, before=batch_id)
        ledger = _union(
            ledger_seed.select("path") if ledger_seed is not None else None,
            earlier_ledger.select("path") if earlier_ledger is not None else None,
        )
        silver = _union(
            silver_seed.select("order_id") if silver_seed is not None else None,
            earlier_silver.select("order_id") if earlier_silver is not None else None,
        )
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        res = validate_order_files(files, lines, ledger, silver, as_of=now)
        res.silver.write.mode("overwrite").parquet(batch_dir(silver_root, batch_id))
        res.quarantine.write.mode("overwrite").parquet(batch_dir(quarantine_root, batch_id))
        res.ledger.write.mode("overwrite").parquet(batch_dir(ledger_root, batch_id))
        res.release()
        batch.unpersist()
        release_persisted()
        forget_plans()

    query = (
        read_landing_stream(spark, landing_glob, files_per_trigger)
        .writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
