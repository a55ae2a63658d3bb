"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from orderstrata.session import shared_checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    The plan behind ``df`` runs once, later jobs start from files that every executor can
    reach, and Spark knows the table's size when it picks a join. Where
    ``spark.checkpoint.dir`` is unset (a local session), a temporary folder is used.
    """
    spark = df.sparkSession
    path = os.path.join(_base(spark), f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _base(spark: SparkSession) -> str:
    shared = shared_checkpoint_dir(spark)
    if shared:
        return shared
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return tempfile.mkdtemp(prefix="orderstrata-")
