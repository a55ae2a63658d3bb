"""Lenient date and time parsing of order dates stored as text.

Three readings are used across the checks:

* ``valid_date``: the stored-layer rule.  After trimming, the text starts with
  year-month-day (four-digit year, one- or two-digit month and day) naming a
  real day, optionally followed by a space or ``T`` and a time.
* ``order_time``: the live rule.  After trimming, exactly ``yyyy-MM-dd`` or
  ``yyyy-MM-dd HH:mm:ss`` naming a real instant (UTC).
* ``strict_day``: exactly ``yyyy-MM-dd`` after trimming.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderstrata.functions.text import strip_ws

_DATE_PREFIX = (r"^(\d{4}-\d{1,2}-\d{1,2})"
                r"(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?: ?(?:Z|UTC|[+-]\d{2}:?\d{2}))?)?$")
_DAY = r"^\d{4}-\d{2}-\d{2}$"
_DAY_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_TRIMMED_TIME = r"^\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:\d{2})?\z"


def valid_date(c: Column) -> Column:
    """DATE for a text that begins with a real year-month-day, else NULL."""
    head = F.regexp_extract(strip_ws(c), _DATE_PREFIX, 1)
    return F.try_to_date(F.when(head != "", head), "yyyy-M-d")


def order_time(c: Column) -> Column:
    """TIMESTAMP for ``yyyy-MM-dd`` (midnight) or ``yyyy-MM-dd HH:mm:ss``, else NULL."""
    t = strip_ws(c)
    return (
        # Most texts have no white space around them; trimming each one costs more than reading it.
        F.when(c.rlike(_TRIMMED_TIME), c.try_cast("timestamp"))
        .when(t.rlike(_DAY_TIME), F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")))
        .when(t.rlike(_DAY), F.try_to_timestamp(t, F.lit("yyyy-MM-dd")))
    )


def order_day(c: Column) -> Column:
    """The day of ``order_time``."""
    return F.to_date(order_time(c))


def strict_day(c: Column) -> Column:
    """DATE for exactly ``yyyy-MM-dd`` of a real day (after trimming), else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(_DAY), F.try_to_date(t, "yyyy-MM-dd"))
