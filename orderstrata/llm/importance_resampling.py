"""Select documents that resemble a target corpus by importance resampling.

Bags of hashed n-grams, some over target texts and some over all raw texts, are generative
models; the ratio of their likelihoods is a document's importance weight. One pair of models sees how
texts are laid out, the others see words and word pairs, each within one language. Gumbel noise added to the
log weights and a top-k then draw documents without replacement in proportion to their weights.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstrata.llm.storage import stored
from orderstrata.llm.text_batches import GOLDEN, TextBatch, mix, text_blocks

BUCKETS = 1 << 14
GRAM = 5  # runs of characters
PRIOR = 5.0  # occurrences that a bucket needs before its ratio counts for much
INDEPENDENT = 200  # n-grams that a long text's evidence is worth
LANGUAGES = 64  # word models; languages beyond so many share one by chance
WORD_BUCKETS = 1 << 15  # of each word model
INDEPENDENT_WORDS = 20  # words that a text's wording is worth, as its topic decides on most of them
REPEATED_WORD = 0  # the bucket of word pairs that repeat one word
# Letters of any script, capitals A-Z and digits are one kind each, other characters their own.
_KIND = np.arange(256, dtype=np.uint64)
_KIND[128:] = _KIND[ord("a"):ord("z") + 1] = ord("a")
_KIND[ord("A"):ord("Z") + 1] = ord("A")
_KIND[ord("0"):ord("9") + 1] = ord("0")


def hashed_grams(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every n-gram: five runs of like characters, and pairs of equal words.

    The n-grams tell how a text is written, not in which language or on what: a clean text in a
    language that the target has little of must not look unlike it.
    """
    kind = _KIND[texts.bytes]
    begins = np.ones(len(kind), bool)
    begins[1:] = kind[1:] != kind[:-1]
    at = np.flatnonzero(begins)
    run = kind[at]
    n = max(0, len(run) - GRAM + 1)
    gram = np.zeros(n, np.uint64)
    for k in range(GRAM):
        gram = (gram << np.uint64(8)) | run[k:k + n]
    bucket = 1 + (mix(gram * GOLDEN) % np.uint64(BUCKETS - 1)).astype(np.int64)
    owner = np.searchsorted(texts.starts, at[:n], side="right") - 1
    equal = np.flatnonzero(texts.words[1:] == texts.words[:-1]) + 1
    pair_owner = texts.text_of(equal)
    pair_owner = pair_owner[texts.first[pair_owner] < equal]
    return (np.concatenate([bucket, np.full(len(pair_owner), REPEATED_WORD)]),
            np.concatenate([owner, pair_owner]))


def hashed_words(texts: TextBatch, language: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every word and word pair; each language has buckets of its own."""
    at = np.arange(len(texts.words))
    pairs, first = texts.windows(2)
    value, owner = np.concatenate([texts.words, pairs]), texts.text_of(np.concatenate([at, first]))
    return language[owner] * WORD_BUCKETS + (mix(value) % np.uint64(WORD_BUCKETS)).astype(np.int64), owner


def _with_language(docs: DataFrame) -> DataFrame:
    language = F.coalesce(F.pmod(F.xxhash64("lang"), F.lit(LANGUAGES)), F.lit(0)) if "lang" in docs.columns else F.lit(0)
    return docs.select("doc_id", "text", language.cast("long").alias("language")).filter("doc_id is not null")


def count_grams(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each bucket occurs in the texts: layouts, and a row of words per language.

    Tasks send one count per bucket, so the size of the models bounds what the driver gets.
    """

    def count(frames):
        layout, words = np.zeros(BUCKETS, np.int64), np.zeros(LANGUAGES * WORD_BUCKETS, np.int64)
        for rows in text_blocks(frames):
            texts = TextBatch(rows["text"])
            layout += np.bincount(hashed_grams(texts)[0], minlength=BUCKETS)
            found, n = np.unique(hashed_words(texts, rows["language"].to_numpy())[0], return_counts=True)
            words[found] += n
        total = np.concatenate([layout, words])
        some = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": some, "n": total[some]})

    counts = _with_language(docs).mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(BUCKETS + LANGUAGES * WORD_BUCKETS)
    out[counts["bucket"].to_numpy(np.int64)] = counts["n"]
    return out[:BUCKETS], out[BUCKETS:].reshape(LANGUAGES, WORD_BUCKETS)


def _log_ratio(wanted: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in the target; 0 where nothing is known of it."""
    share = wanted.sum(axis=-1, keepdims=True) / np.maximum(raw.sum(axis=-1, keepdims=True), 1)
    return np.log((wanted + PRIOR) / (raw * share + PRIOR)).astype(np.float32)


def importance_weights(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id, n_grams, log_weight``: log-likelihood of each whole text as target minus as raw text.

    Neighbouring n-grams repeat much of what they say, so a text's mean ratio counts as often as it has
    n-grams, but at most ``INDEPENDENT`` times for its layout and ``INDEPENDENT_WORDS`` times for its words;
    else the least bias would decide on a long text. All n-grams of a text enter its mean.
    """
    (wanted, wanted_words), (raw, raw_words) = count_grams(target), count_grams(docs)
    layout = _log_ratio(wanted, raw)
    used = np.flatnonzero(raw_words.any(axis=1))
    words, place = _log_ratio(wanted_words[used], raw_words[used]).ravel(), np.zeros(LANGUAGES, np.int64)
    place[used] = np.arange(len(used))

    def weigh(frames):
        for rows in text_blocks(frames):
            texts = TextBatch(rows["text"])
            weight, n_grams = np.zeros(len(texts)), 0
            for (bucket, owner), ratio, most in ((hashed_grams(texts), layout, INDEPENDENT),
                                                 (hashed_words(texts, place[rows["language"].to_numpy()]), words, INDEPENDENT_WORDS)):
                n = np.bincount(owner, minlength=len(texts))
                weight += np.bincount(owner, ratio[bucket], len(texts)) * np.minimum(1, most / np.maximum(n, 1))
                n_grams = n_grams + n
            yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "n_grams": n_grams, "log_weight": weight})

    return _with_language(docs).mapInPandas(weigh, "doc_id long, n_grams long, log_weight double")


def kth_largest(values: DataFrame, column: str, k: int, enough: int = 10_000) -> float:
    """The exact k-th largest value, from histograms that zoom in on it until few values are left."""
    low, high, n = values.agg(F.min(column), F.max(column), F.count(column)).first()
    if k <= 0 or not n:
        return float("inf")
    if k >= n:
        return low
    value = F.col(column)
    while True:
        inside = values.filter((value >= low) & (value <= high))
        if n <= enough or low == high:
            return sorted((r[0] for r in inside.select(column).limit(n).toLocalIterator()), reverse=True)[k - 1] if low < high else low
        width = (high - low) / 1000
        cell = F.least(F.floor((value - low) / width), F.lit(999)).alias("cell")
        found = inside.groupBy(cell).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(found.collect(), key=lambda r: -r["cell"]):  # at most 1,000 cells
            if k <= row["n"]:
                low, high, n = row["low"], row["high"], row["n"]
                break
            k -= row["n"]


def resample_documents(docs: DataFrame, target: DataFrame, evidence: float = 5.0, seed: int = 1) -> DataFrame:
    """The documents drawn: ``doc_id, n_grams, log_weight``.

    Reads ``doc_id``, ``text`` and, if there is one, ``lang``: words are compared within a language, so a
    clean text isn't held against for being in one that the target has little of.

    As many are drawn as rejection sampling would accept: each counts with its
    importance weight, at most as one. A document is held against only when its weight says
    so by more than ``evidence`` nats, as short clean texts lie near zero. The noise of a document
    depends on its ``doc_id`` and ``seed`` alone. Null and empty texts have weight zero and count as
    undecided, so they are drawn. Rows without ``doc_id`` are left out, repeated
    rows are drawn together. Without any target text, all weights are near zero or below
    and say nothing; give the operator target texts.
    """
    weights = stored(importance_weights(docs, target))
    weight = F.col("log_weight")
    draws = weights.agg(F.sum(F.exp(F.least(weight + evidence, F.lit(0.0))))).first()[0] or 0.0
    even = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    keyed = weights.withColumn("key", weight - F.log(-F.log(even)))
    return keyed.filter(F.col("key") >= kth_largest(keyed, "key", round(draws))).drop("key")
