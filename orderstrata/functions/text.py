"""Text helpers: white space, blank tests and double-quote CSV splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space at either end of a text.
_EDGE_WS = r"(?U)^\s+|\s+$"
# A cell in double quotes, doubled inside it. Possessive repeats keep long cells linear.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# A comma and the cell behind it, read from left to right. A quote inside an unquoted cell is text.
_CELL = rf',({_QUOTED}(?=,|\z)|[^,]*+)'
BOM = "﻿"


def strip_ws(c: Column) -> Column:
    """Remove white space (any Unicode white space) at both ends."""
    return F.regexp_replace(c, _EDGE_WS, "")


def strip_spaces(c: Column) -> Column:
    """Remove only ASCII spaces at both ends, as SQL ``trim`` does."""
    return F.trim(c)


def is_blank(c: Column) -> Column:
    """NULL, empty, or only white space."""
    return c.isNull() | c.rlike(r"(?U)^\s*$")


def drop_cr(line: Column) -> Column:
    """A trailing carriage return belongs to the line end, not to the text."""
    return F.regexp_replace(line, "\r$", "")


def csv_cells(line: Column) -> Column:
    """Split one CSV line into cells with double-quote quoting.

    Lines without a quote take the fast literal split; quoted cells lose
    their enclosing quotes and doubled quotes become one.
    """
    raw = F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), F.lit(1))
    )
    return F.transform(
        raw,
        lambda c: F.when(
            c.rlike(rf"\A{_QUOTED}\z"),
            F.replace(c.substr(F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(c),
    )


def number(text: Column, kind: str) -> Column:
    """``text`` as a number of type ``kind``; NULL unless it is written in digits (no NaN, no 12d)."""
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast(kind))


def normalize_name(c: Column) -> Column:
    """Header name as compared: byte-order marks dropped, trimmed, lower-cased."""
    return F.lower(strip_ws(F.replace(c, F.lit(BOM), F.lit(""))))


def has_value(arr, value: str) -> Column:
    """True when ``arr`` holds ``value``; NULL elements (dropped names) never make it unknown."""
    arr = F.col(arr) if isinstance(arr, str) else arr
    return F.coalesce(F.array_contains(arr, F.lit(value)), F.lit(False))
