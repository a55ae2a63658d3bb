"""Defaults shared by every job: the as-of clock and canonical names."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in for "now": every check that compares with the clock takes it as a
# parameter so that results are repeatable.  Interpreted as UTC.
DEFAULT_AS_OF = "2025-07-01 00:00:00"

# Business columns of an order row, in their stored order.
ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "product",
    "unit_price",
    "quantity",
    "order_date",
    "discount_code",
]

# Columns a file must carry to be admitted.
REQUIRED_COLUMNS = ["order_id", "order_date"]

# Arrival order of stored rows: load time, then file, then line.
ARRIVAL_ORDER = ["ingestion_timestamp", "source_file", "line_no"]


def as_of_col(as_of: str | _dt.datetime | None = None) -> Column:
    """The as-of time as a TIMESTAMP literal, read in the session time zone (UTC)."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(as_of)).cast("timestamp")
