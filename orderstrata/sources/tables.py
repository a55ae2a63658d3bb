"""Read the named Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderstrata.session import use_utc


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame (schema from the Parquet footer)."""
    use_utc(spark)
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
