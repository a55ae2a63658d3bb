"""Bronze from folders into which other systems drop raw CSV and JSON files.

Spark's file source watches the folders and remembers in its checkpoint which files it has handed out. It reads them as
plain lines, so files of any size are split over tasks and no list of files passes through Python. Each batch is
read into a table once, from which all readers take its lines. Empty files have no lines and are not handed out.

A file is taken as soon as it is visible. Write it under a name that begins with ``_`` or ``.``, or outside the folder,
and rename it once it is complete.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from orderstrata.operators.admission import file_issues
from orderstrata.plans.joins import join_small, release_persisted
from orderstrata.plans.live import live_bronze_view
from orderstrata.session import stored
from orderstrata.sources.folder import files_and_lines, text_lines
from orderstrata.sources.landing import forget_plans
from orderstrata.streaming.landing_stream import batch_dir

BRONZE_COLUMNS = ["order_id", "order_date", "customer_id", "product", "unit_price", "quantity", "discount_code", "revenue",
                  "source_file", "ingestion_timestamp"]
BATCH_BYTES = 4 << 30  # text that a batch takes from one folder


def watch_folders(spark: SparkSession, folders: list[str], bytes_per_trigger: int) -> DataFrame:
    """Stream of the lines of files that appear below ``folders``, as in ``text_lines``."""
    def watch(folder: str) -> DataFrame:
        # A file may arrive with an old time stamp.
        reader = spark.readStream.option("maxBytesPerTrigger", bytes_per_trigger).option("maxFileAge", "36500d")
        return text_lines(reader, folder)
    return reduce(DataFrame.unionAll, map(watch, folders))


def run_folder_stream(spark: SparkSession, folders: list[str], checkpoint: str,
                      handle: Callable[[DataFrame, DataFrame, int], None], bytes_per_trigger: int = BATCH_BYTES) -> None:
    """Hand every new file below ``folders`` to ``handle(files, lines, batch_id)`` once, then stop.

    After a crash the last batch comes again with the same files and number, so ``handle`` should replace what it
    wrote for that number. A batch takes whole files of up to ``bytes_per_trigger`` from each folder, and at least one. It
    counts bytes, not files, because a batch costs the same few dozen jobs whether it holds ten small files or thousands.
    """
    def take(batch: DataFrame, batch_id: int) -> None:
        files, lines = files_and_lines(batch)
        if not files.isEmpty():
            handle(stored(files), stored(lines), batch_id)
        release_persisted()
        forget_plans()

    watch_folders(spark, folders, bytes_per_trigger).writeStream.foreachBatch(take) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def run_drop_folders(spark: SparkSession, folders: list[str], bronze_dir: str, checkpoint: str,
                     bytes_per_trigger: int = BATCH_BYTES) -> None:
    """Append the rows of every new file to Bronze, all values as text; files with an issue give no rows.

    The rows of one file share the time at which their batch was processed.
    """
    def append(files: DataFrame, lines: DataFrame, batch_id: int) -> None:
        rows = live_bronze_view(files, lines, dt.datetime.now(dt.timezone.utc))
        good = join_small(rows, file_issues(files, lines).select("file_id"), "file_id", "left_anti")
        good.select(*BRONZE_COLUMNS).write.mode("overwrite").parquet(batch_dir(bronze_dir, batch_id))

    run_folder_stream(spark, folders, checkpoint, append, bytes_per_trigger)
