"""Type inference for text columns, as a CSV reader with ``inferSchema`` does.

One aggregate counts, per column, the non-empty values that fail each
candidate type; the narrowest type every value fits wins (bigint, double,
timestamp, string).  Only that one row of counts reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CANDIDATES = ("bigint", "double", "timestamp")


def infer_types(df: DataFrame, keep=("source_file",)) -> DataFrame:
    """``df`` with each string column cast to the narrowest type all its values fit."""
    text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name not in keep]
    aggs = []
    for c in text_cols:
        v = F.trim(F.col(c))
        present = v.isNotNull() & (v != "")
        for t in _CANDIDATES:
            aggs.append(F.count_if(present & v.try_cast(t).isNull()).alias(f"{c}__{t}"))
    if not aggs:
        return df
    fails = df.agg(*aggs).first().asDict()
    out = []
    for f in df.schema.fields:
        if f.name not in text_cols:
            out.append(F.col(f.name))
            continue
        chosen = next((t for t in _CANDIDATES if fails[f"{f.name}__{t}"] == 0), "string")
        v = F.when(F.trim(F.col(f.name)) != "", F.col(f.name))
        out.append((v if chosen == "string" else F.trim(v).try_cast(chosen)).alias(f.name))
    return df.select(*out)
