"""Strict tests of JSON texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text in single quotes and bare NaN are not JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def count_values(text: Column) -> Column:
    """How many complete JSON values ``text`` holds when read as an array body.

    Wrapping the text in brackets makes the parser consume every character,
    so trailing junk or a cut-off value gives NULL instead of a partial read.
    """
    return F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(T.StringType()), STRICT))


def is_single_object(text: Column) -> Column:
    """True when ``text`` (already trimmed) is exactly one complete JSON object."""
    return text.startswith("{") & text.endswith("}") & (F.coalesce(count_values(text), F.lit(0)) == 1)
