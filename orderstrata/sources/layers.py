"""Stored layers: read, append, overwrite, read-back verification, day partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_FORMAT = "parquet"


def read_layer(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Current contents of a layer; Parquet layers merge the schemas of their files."""
    reader = spark.read.format(fmt)
    if fmt == "parquet":
        reader = reader.option("mergeSchema", "true")
    return reader.load(path)


def try_read_layer(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT):
    """``(df, None)`` or ``(None, (check_name, message))`` when the layer is missing or unreadable."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None, ("path_exists", f"Nothing is stored at {path}")
    try:
        df = read_layer(spark, path, fmt)
        df.schema  # resolves the files now
        return df, None
    except Exception as exc:  # any failure to read the layer is reported, not raised
        return None, ("delta_read", f"{path} is no readable table: {exc}")


def read_in_full(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT):
    """As ``try_read_layer``, but every value is read once: damage inside a file counts as well."""
    df, problem = try_read_layer(spark, path, fmt)
    if problem is None:
        try:
            df.write.format("noop").mode("overwrite").save()
        except Exception as exc:  # whatever stops the read is the layer's fault and is reported
            return None, ("delta_read", f"{path} cannot be read in full: {str(exc).splitlines()[0]}")
    return df, problem


def existing_layer(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame | None:
    """A layer's contents, or None where nothing was ever written.

    A layer that exists but can't be read raises: taking it for empty would store its rows twice.
    """
    df, problem = try_read_layer(spark, path, fmt)
    if problem and problem[0] != "path_exists":
        raise RuntimeError(problem[1])
    return df


def append_layer(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    df.write.format(fmt).mode("append").save(path)


def overwrite_layer(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, partition_by=None) -> None:
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def parquet_verify(df: DataFrame) -> DataFrame:
    """Schema of a stored table (position, name, type) with its total row count on every row.

    The schema comes from the table's metadata; the count is a Spark aggregate.
    """
    spark = df.sparkSession
    schema = T.StructType([
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
    ])
    cols = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)], schema
    )
    count = df.agg(F.count(F.lit(1)).alias("row_count"))
    return cols.crossJoin(count).orderBy("position")


def write_gold_by_day(gold: DataFrame, path: str, day_col: str = "order_date") -> None:
    """Store Gold partitioned by day so that a date range reads only its days."""
    gold.repartition(day_col).write.mode("overwrite").partitionBy(day_col).parquet(path)


def read_gold_by_day(spark: SparkSession, path: str, day_col: str = "order_date") -> DataFrame:
    df = spark.read.parquet(path)
    return df.withColumn(day_col, F.col(day_col).cast("date"))
