"""The cleaning job for the people export: deduplicate, impute ages, stamp, overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstrata.config import as_of_col
from orderstrata.sources.layers import overwrite_layer, parquet_verify, read_layer


def clean_people(people: DataFrame, as_of=None) -> DataFrame:
    """Drop identical rows, fill missing ages with the half-even rounded mean age (0 if none).

    The mean is a one-row aggregate joined back by broadcast, so the plan stays
    a single job with no value collected to the driver.
    """
    distinct = people.select("id", "name", "age").dropDuplicates()
    mean = distinct.agg(F.coalesce(F.bround(F.avg("age"), 0), F.lit(0)).cast("int").alias("mean_age"))
    return distinct.crossJoin(F.broadcast(mean)).select(
        "id", "name", F.coalesce(F.col("age"), F.col("mean_age")).cast("int").alias("age"),
        as_of_col(as_of).alias("processed_time"),
    )


def run_clean_people(people: DataFrame, out_path: str, as_of=None) -> DataFrame:
    """Overwrite the cleaned dataset at ``out_path`` and return its read-back report."""
    overwrite_layer(clean_people(people, as_of), out_path)
    return parquet_verify(read_layer(people.sparkSession, out_path))
