"""Keyed state between micro-batches, stored as the changes of each batch.

A batch writes the rows it changed and nothing else. Readers take the newest row per key. Once as many rows have changed as the last full copy held, the next batch
writes a new full copy, so each change is rewritten about once, however large the state is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstrata.operators.dedup import pick_one
from orderstrata.streaming.landing_stream import batch_dir


def written_batches(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the ``batch_id=N`` folders under ``root``, by their names alone."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id="))


class ChangeLog:
    """Rows with a unique ``key``, in a folder per value of ``partition`` if there is one.

    Everything written for batch N depends on batches before N only, so a replayed batch writes the
    same again into the same folders.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str, partition: str | None = None):
        self.spark, self.root, self.schema, self.key, self.partition = spark, root, schema, key, partition

    def _table(self, path: str) -> DataFrame:
        rows = self.spark.read.schema(self.schema).parquet(path)
        return rows.select(*[column.split()[0] for column in self.schema.split(", ")])

    def _newest_copy(self, before: int) -> int | None:
        return max((n for n in written_batches(self.spark, f"{self.root}/full") if n < before), default=None)

    def _changes(self, before: int, after: int | None) -> list[str]:
        return [batch_dir(f"{self.root}/changes", n) for n in written_batches(self.spark, f"{self.root}/changes")
                if n < before and (after is None or n > after)]

    def rows(self, before: int, columns: list[str]) -> DataFrame | None:
        """These columns of every row that the batches below ``before`` stored, replaced ones included."""
        found = self._by_age(before)
        return None if found is None else found.select(*columns)

    def read(self, before: int) -> DataFrame | None:
        """The newest row per key after the batches below ``before``, or None when there was none."""
        found = self._by_age(before)
        keys = [self.key] if self.partition is None else [self.partition, self.key]
        return None if found is None else pick_one(found, keys, ["_age"], latest=True).drop("_age")

    def _by_age(self, before: int) -> DataFrame | None:
        copy = self._newest_copy(before)
        sources = ([] if copy is None else [batch_dir(f"{self.root}/full", copy)]) + self._changes(before, copy)
        rows = None
        for age, path in enumerate(sources):
            part = self._table(path).withColumn("_age", F.lit(age))
            rows = part if rows is None else rows.unionByName(part)
        return rows

    def append(self, batch_id: int, changed: DataFrame) -> None:
        """Store the changed rows of a batch, after a new full copy if one is due."""
        copy = self._newest_copy(batch_id)
        changes = self._changes(batch_id, copy)
        if changes:
            held = self._table(batch_dir(f"{self.root}/full", copy)).count() if copy is not None else 0
            if len(changes) > 1 and sum(self._table(path).count() for path in changes) > held:
                # Holds everything before this batch, so it carries the number of the one before.
                self._write(self.read(batch_id), batch_dir(f"{self.root}/full", batch_id - 1))
        self._write(changed, batch_dir(f"{self.root}/changes", batch_id))

    def _write(self, rows: DataFrame, path: str) -> None:
        if self.partition is None:
            rows.write.mode("overwrite").parquet(path)
        else:
            rows.repartition(self.partition).write.mode("overwrite").partitionBy(self.partition).parquet(path)
