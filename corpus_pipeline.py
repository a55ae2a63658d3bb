"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on what its predecessor kept. All but the last
return the columns of ``docs``. A verdict holds for all rows that share a ``doc_id``;
rows without one can't be judged and stay until packing, which leaves them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderstrata.llm.decontamination import benchmark_matches
from orderstrata.llm.importance_resampling import resample_documents
from orderstrata.llm.near_duplicates import near_duplicates
from orderstrata.llm.packing import pack_documents
from orderstrata.llm.quality_rules import judge_documents
from orderstrata.llm.queries import good_texts
from orderstrata.llm.storage import stored
from orderstrata.sources.tables import table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` was not rejected."""
    return docs.join(stored(rejected.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _without(docs, judge_documents(docs).filter("not kept"))


def keep_target_like(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that importance resampling does not draw."""
    drawn = resample_documents(docs, good_texts(docs, table(spark, data_dir, "labels")))
    return _without(docs, docs.select("doc_id").dropna().join(drawn, "doc_id", "left_anti"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates (five-word shingles, 80 % alike), and one row of it."""
    kept = _without(docs, near_duplicates(docs).filter("not kept"))
    repeated = stored(docs.dropna(subset=["doc_id"]).groupBy("doc_id").count().filter("count > 1").select("doc_id"))
    once = kept.join(repeated, "doc_id", "left_anti")
    return once.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _without(docs, benchmark_matches(docs, table(spark, data_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good),
    ("quality_classifier", keep_target_like),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each result is written and read again."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
