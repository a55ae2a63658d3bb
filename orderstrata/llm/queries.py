"""The corpus operators applied to whole tables of a data folder, each as ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstrata.llm.decontamination import benchmark_matches
from orderstrata.llm.embedding_duplicates import embedding_duplicates
from orderstrata.llm.fill_in_middle import fill_in_middle, restored_text
from orderstrata.llm.importance_resampling import resample_documents
from orderstrata.llm.language_mixture import bounded_sample, identify_languages
from orderstrata.llm.near_duplicates import near_duplicates
from orderstrata.llm.packing import pack_documents
from orderstrata.llm.page_templates import extract_main_text
from orderstrata.llm.quality_rules import judge_documents
from orderstrata.llm.token_matrices import pack_token_matrices
from orderstrata.llm.toxicity import score_toxicity
from orderstrata.llm.whitening import whiten_embeddings
from orderstrata.sources.tables import table


def _share(parts: int):
    """A fixed share of the documents, as a number from 0 to ``parts`` - 1."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(table(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score per document; a quarter of the labels is held out to measure it."""
    scores = score_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), _share(4) != 2)
    return scores.select("doc_id", (_share(4) == 2).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document; a fifth of them is held out to measure it."""
    found = identify_languages(table(spark, data_dir, "documents"), _share(5) != 0)
    return found.select("doc_id", (_share(5) == 0).alias("held_out"), "lang_pred", "score", "languages")


def good_texts(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """Documents labelled as good, about ``most`` of them: the target of importance resampling.

    The bound keeps the chosen ids small enough to broadcast, so that no text is shuffled.
    """
    good = bounded_sample(labels.filter("quality = 1").select("doc_id").dropna(), "doc_id", most)
    return docs.join(F.broadcast(good), "doc_id", "left_semi")


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that importance resampling draws because they resemble good ones."""
    docs = table(spark, data_dir, "documents")
    return resample_documents(docs, good_texts(docs, table(spark, data_dir, "labels")))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are 85 % alike."""
    return near_duplicates(table(spark, data_dir, "documents"), words=3, percent=85)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return pack_documents(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, nearly or exactly."""
    return benchmark_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def token_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as rows of token ids of one width."""
    return pack_token_matrices(table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule counts of every document and whether it is kept."""
    return judge_documents(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality_probability")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is 0.93 or more."""
    return embedding_duplicates(table(spark, data_dir, "embeddings"))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut to fill in its middle, with digests of the output and of the text rebuilt from it."""
    return fill_in_middle(table(spark, data_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on its 16 main components, each of variance one (deviations beyond 64 bits are null)."""
    return whiten_embeddings(table(spark, data_dir, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS BIGINT)"))
