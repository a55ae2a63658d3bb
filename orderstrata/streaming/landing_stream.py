"""The landing folder as a stream.

Arriving files are delivered as Parquet files of their lines, one row per
line with the file's listing attributes: ``file_id, path, file_name,
modified_at, arrival_batch, line_no, line``.  A delivered Parquet file holds
whole landing files, so every micro-batch sees each of its files complete.
The file source tracks delivered files in its checkpoint, so a restart
neither loses nor repeats one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDED_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("arrival_batch", T.IntegerType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

FILE_COLUMNS = ["file_id", "path", "file_name", "modified_at", "arrival_batch"]


def landed_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Landing files and their lines in the delivery layout.

    One row per line; a file without lines has one row whose ``line_no`` and ``line`` are NULL.
    """
    return files.select(*FILE_COLUMNS).join(lines, "file_id", "left").select(*[f.name for f in LANDED_SCHEMA.fields])


def read_landing_stream(spark: SparkSession, landing_glob: str, files_per_trigger: int = 1,
                        schema: T.StructType = LANDED_SCHEMA) -> DataFrame:
    """Stream of delivered Parquet files under ``landing_glob``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing_glob)
    )


def split_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A micro-batch as the (files, lines) pair the batch operators take."""
    files = batch.select(*FILE_COLUMNS).dropDuplicates(["file_id"])
    lines = batch.select("file_id", "line_no", "line").filter("line_no is not null")
    return files, lines


def batch_dir(root: str, batch_id: int) -> str:
    """Output folder of one micro-batch; rewriting it makes a replayed batch idempotent."""
    return os.path.join(root, f"batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """Rows written by earlier micro-batches (``batch_id < before``), or None when there are none."""
    from orderstrata.sources.layers import existing_layer

    df = existing_layer(spark, root)
    if df is None:
        return None
    if "batch_id" not in df.columns:
        raise RuntimeError(f"{root} holds rows that no batch wrote")
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df.drop("batch_id")
