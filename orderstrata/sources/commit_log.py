"""Table history from commit-log lines (one JSON object per line of a commit file)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstrata.functions.json import STRICT, is_single_object
from orderstrata.functions.text import strip_ws

COMMIT_INFO = T.StructType([
    T.StructField("commitInfo", T.StructType([
        T.StructField("timestamp", T.LongType()),
        T.StructField("operation", T.StringType()),
        T.StructField("operationParameters", T.MapType(T.StringType(), T.StringType())),
        T.StructField("userName", T.StringType()),
        T.StructField("isBlindAppend", T.BooleanType()),
        T.StructField("engineInfo", T.StringType()),
    ])),
])


def table_history(entries: DataFrame) -> DataFrame:
    """One row per table and version with a parseable ``commitInfo`` line.

    Epoch milliseconds are shown as ``yyyy-MM-dd HH:mm:ss`` in UTC.  Cut-off
    lines and versions without commit information give no row.
    """
    t = strip_ws(F.col("entry"))
    parsed = (
        entries.filter(is_single_object(t))
        .select("table_path", "version", "line_no", F.from_json(t, COMMIT_INFO, STRICT)["commitInfo"].alias("c"))
        .filter(F.col("c").isNotNull())
    )
    first = parsed.groupBy("table_path", "version").agg(F.min_by("c", "line_no").alias("c"))
    c = F.col("c")
    return first.select(
        "table_path", "version",
        F.date_format(F.timestamp_millis(c["timestamp"]), "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        c["operation"].alias("operation"),
        c["operationParameters"].alias("operationParameters"),
        c["userName"].alias("userName"),
        c["isBlindAppend"].alias("isBlindAppend"),
        c["engineInfo"].alias("engineInfo"),
    )
