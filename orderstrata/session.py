"""Session helpers: a configured local session and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC clock, adaptive execution with skew-join
# splitting, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "orderstrata", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Dates in the order data are UTC; day boundaries must be computed in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster-wide folder named by ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    return None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder for intermediate tables."""
    base = shared_checkpoint_dir(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return os.path.join(base, name)


def cut_lineage(df):
    """Materialise ``df`` so later writes do not re-read their own sinks.

    With a shared checkpoint folder the rows are checkpointed there (they
    survive the loss of an executor); otherwise they are persisted to memory
    and disk and recomputed from lineage if a block is lost.
    """
    from pyspark import StorageLevel

    if shared_checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


_STORED: list[str] = []


def new_folder(spark: SparkSession, name: str) -> str:
    """A path nobody uses yet in the shared checkpoint folder; ``remove_stored`` deletes what is written there.

    Where ``spark.checkpoint.dir`` is unset (a local session), it lies in a temporary folder.
    """
    base = shared_checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="orderstrata-")
    path = os.path.join(base, f"{name}-{uuid.uuid4().hex}")
    _STORED.append(path)
    return path


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder and read it back.

    The plan behind ``df`` runs once, later jobs start from files that every executor can
    reach, and Spark knows the table's size when it picks a join.
    """
    path = new_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_stored(spark: SparkSession) -> None:
    """Delete the folders that ``new_folder`` and ``stored`` gave out in this process; call it once results are written."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    while _STORED:
        path = jvm.org.apache.hadoop.fs.Path(_STORED.pop())
        path.getFileSystem(conf).delete(path, True)
