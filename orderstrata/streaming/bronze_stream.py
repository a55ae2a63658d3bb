"""Bronze ingestion as priced-order CSV files land: each file once, across restarts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstrata.plans.joins import release_persisted
from orderstrata.sources.landing import forget_plans
from orderstrata.sources.landing import csv_typed_scan
from orderstrata.streaming.landing_stream import batch_dir, read_batches, read_landing_stream, split_batch

BRONZE_COLUMNS = ["order_id", "customer_id", "product", "unit_price", "quantity", "order_date",
                  "discount_code", "source_file", "ingestion_timestamp"]


def bronze_batch(batch: DataFrame) -> DataFrame:
    """Typed Bronze rows of one micro-batch, stamped with the batch's processing time."""
    files, lines = split_batch(batch)
    return csv_typed_scan(files, lines).withColumn("ingestion_timestamp", F.current_timestamp()) \
        .select(*BRONZE_COLUMNS)


def run_bronze_ingest(spark: SparkSession, landing_glob: str, bronze_dir: str, checkpoint: str,
                      files_per_trigger: int = 1) -> None:
    """Process every delivered file not yet in the checkpoint, then stop (available-now trigger).

    Each micro-batch overwrites its own ``batch_id=N`` folder, so a batch
    replayed after a crash replaces its earlier partial output.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        bronze_batch(batch).write.mode("overwrite").parquet(batch_dir(bronze_dir, batch_id))
        batch.unpersist()
        release_persisted()
        forget_plans()

    query = (
        read_landing_stream(spark, landing_glob, files_per_trigger)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame | None:
    return read_batches(spark, bronze_dir)
