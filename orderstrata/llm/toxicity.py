"""Toxicity scores from gradient-boosted trees over a few dense features.

A lexicon learned from labelled texts finds words, and word beginnings, that are far more common in
toxic ones. The trees see how dense such words are, how near to "you" they stand, and how
much a text shouts or disguises words; isotonic regression turns their output into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstrata.llm.language_mixture import bounded_sample
from orderstrata.llm.storage import stored
from orderstrata.llm.text_batches import identified, text_blocks

WORD = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"[^\W\d_]+(?:[0-9@$*!|+]+[^\W\d_]+)+")
INSIDE_WORD = re.compile(r"[0-9@$*!|+](?<=[^\W\d_].)[0-9@$*!|+]*[^\W\d_]")
NOT_CAPITAL = bytes(set(range(256)) - set(range(65, 91)))
PLAIN = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i",
                       "|": "l", "+": "t", "*": ""})
#: Second-person words in English, German, French and Spanish.
YOU = frozenset("""you your yours yourself u ur du dich dir dein deine deinen ihr euch sie ihnen
tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros""".split())
NEAR = 5  # words
STEM_LENGTHS = (4, 5, 6)
FOLDS = 5
TRAINING_TEXTS = 20_000  # about so many labelled texts are learned from
LEAST_TOXIC_TEXTS = 3
KNOWN_WORDS = 500_000
STRONG = 2.0  # log-odds from which a word counts as toxic
FEATURES = ("hits", "density", "strongest", "total", "near_you", "capitals", "marks", "disguised", "length")


def stems(word: str) -> set[str]:
    """The word itself and its beginnings, which are marked by a hyphen."""
    return {word, *(word[:k] + "-" for k in STEM_LENGTHS if len(word) >= k)}


class Lexicon:
    """Per stem, the toxic and clean texts that hold it, by fold of the labelled texts."""

    def __init__(self, counts: dict[str, np.ndarray], totals: np.ndarray):
        self.counts, self.totals = counts, totals  # arrays of shape (2, FOLDS): clean, toxic

    def without(self, fold: int | None) -> dict[str, float]:
        """Log-odds of the strong stems; texts of ``fold`` must not vouch for themselves."""
        keep = np.arange(FOLDS) != (-1 if fold is None else fold)
        clean, toxic = self.totals[:, keep].sum(axis=1)
        out = {}
        for stem, counts in self.counts.items():
            c, t = counts[:, keep].sum(axis=1)
            odds = math.log((t + 0.5) / (toxic + 1)) - math.log((c + 0.5) / (clean + 1))
            if t >= 2 and odds >= STRONG:
                out[stem] = odds
        return out


def learn_lexicon(teachers: DataFrame) -> Lexicon:
    """Count stems in the labelled texts (``fold, toxic, text``): first those of toxic texts, then
    how often clean texts hold the same ones. Rare stems count too: the number of labelled texts
    bounds the lexicon."""

    def count(wanted):
        def run(frames):
            found: Counter = Counter()
            for rows in text_blocks(frames):
                for fold, text in zip(rows["fold"].tolist(), rows["text"]):
                    own = set().union(*map(stems, set(WORD.findall(text.lower()))))
                    found.update((fold, stem) for stem in (own if wanted is None else own & wanted))
            yield pd.DataFrame([(f, s, n) for (f, s), n in found.items()], columns=["fold", "stem", "n"]).astype(
                {"fold": "int64", "stem": object, "n": "int64"})
        return run

    def by_stem(toxic: int, wanted=None):
        found = teachers.filter(F.col("toxic") == toxic).select("fold", "text").mapInPandas(
            count(wanted), "fold long, stem string, n long")
        per_fold = [F.sum(F.when(F.col("fold") == k, F.col("n")).otherwise(0)) for k in range(FOLDS)]
        return found.groupBy("stem").agg(F.sum("n").alias("n"), F.array(*per_fold).alias("folds"))

    toxic = by_stem(1).filter(F.col("n") >= LEAST_TOXIC_TEXTS).collect()
    counts = {row["stem"]: np.array([[0] * FOLDS, row["folds"]], float) for row in toxic}
    if counts:
        for row in by_stem(0, frozenset(counts)).collect():
            counts[row["stem"]][0] = row["folds"]
    totals = np.zeros((2, FOLDS))
    for row in teachers.groupBy("toxic", "fold").count().collect():
        totals[row["toxic"], row["fold"]] = row["count"]
    return Lexicon(counts, totals)


class Reader:
    """Computes the features of texts with one set of strong stems."""

    def __init__(self, strong: dict[str, float]):
        self.strong = strong
        self.clean: set[str] = set()  # words found to have no strong stem

    def odds(self, words: set[str]) -> dict[str, float]:
        """The log-odds of those words that have a strong stem."""
        out = {}
        for word in words - self.clean:
            odds = [self.strong[s] for s in stems(word) if s in self.strong]
            if odds:
                out[word] = max(odds)
            else:
                self.clean.add(word)
        if len(self.clean) > KNOWN_WORDS:
            self.clean.clear()
        return out

    def features(self, text: str | None) -> list[float]:
        text = text if isinstance(text, str) else ""
        words = WORD.findall(text.lower())
        odds = self.odds(set(words))
        disguised = DISGUISED.findall(text) if INSIDE_WORD.search(text) else []
        plain = [w.lower().translate(PLAIN) for w in disguised]
        hidden = self.odds(set(plain))
        at = [k for k, w in enumerate(words) if w in odds] if odds else []
        near = sum(not YOU.isdisjoint(words[max(0, k - NEAR):k + NEAR + 1]) for k in at)
        values = [odds[words[k]] for k in at] + [hidden[w] for w in plain if w in hidden]
        n = max(len(words), 1)
        return [float(len(values)), 100 * len(values) / n, max(values, default=0.0), min(sum(values), 100.0),
                near / max(len(at), 1), len(text.encode("utf-8", "replace").translate(None, NOT_CAPITAL)) / max(len(text), 1),
                (text.count("!") + text.count("?")) / n, len(disguised) / n, math.log(n)]


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column,
                   training_texts: int = TRAINING_TEXTS, threshold: float = 0.3) -> DataFrame:
    """``doc_id, score, predicted`` and the features of every document.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null: unlabelled); only its rows where
    ``learn_from`` holds are learned from, about ``training_texts`` of them at most. A score reads the
    whole text and nothing else; null and empty texts are scored like any text without words.
    ``predicted`` is 1 from ``threshold`` on. If the labels lack one of the classes, every
    score is the share of toxic labels (0 without labels). Repeated rows give repeated results; rows
    without ``doc_id`` are left out.
    """
    labelled = labels.filter(learn_from).select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().filter(
        "toxic in (0, 1)").dropDuplicates(["doc_id"])
    chosen = bounded_sample(labelled, "doc_id", training_texts)
    fold = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(FOLDS)).cast("int").alias("fold")
    teachers = stored(identified(docs).join(F.broadcast(chosen), "doc_id").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic", fold))
    lexicon = learn_lexicon(teachers)
    everything = lexicon.without(None)
    columns = ["doc_id", *FEATURES]

    def read(frames):
        reader = Reader(everything)
        for rows in text_blocks(frames):
            values = [reader.features(t) for t in rows["text"]]
            yield pd.DataFrame([[i, *v] for i, v in zip(rows["doc_id"].tolist(), values)], columns=columns)

    def read_teachers(frames):
        readers = [Reader(lexicon.without(k)) for k in range(FOLDS)]
        for rows in text_blocks(frames):
            yield pd.DataFrame([[y, f, *readers[f].features(t)] for y, f, t in zip(rows["toxic"], rows["fold"], rows["text"])],
                               columns=["toxic", "fold", *FEATURES])

    numbers = ", ".join(f"{c} double" for c in FEATURES)
    vector = array_to_vector(F.array(*FEATURES)).alias("features")
    read_docs = identified(docs).mapInPandas(read, f"doc_id long, {numbers}")
    clean, toxic = lexicon.totals.sum(axis=1)
    if not clean or not toxic:
        score = F.lit(float(toxic / max(clean + toxic, 1)))
        return read_docs.select("doc_id", score.alias("score"), (score >= threshold).cast("int").alias("predicted"), *FEATURES)
    known = stored(teachers.select("toxic", "fold", "text").mapInPandas(read_teachers, f"toxic int, fold int, {numbers}")
                   .select(F.col("toxic").cast("double").alias("toxic"), "fold", vector))
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=1).fit(known)
    chance = vector_to_array("probability")[1].alias("chance")
    calibrate = IsotonicRegression(featuresCol="chance", labelCol="toxic").fit(trees.transform(known).select("toxic", chance))
    calibrate.setPredictionCol("calibrated")
    scored = trees.transform(read_docs.select("*", vector)).select("doc_id", chance, *FEATURES)
    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), 0.98 * F.col("calibrated") + 0.02 * F.col("chance")))
    return calibrate.transform(scored).select(
        "doc_id", score.alias("score"), (score >= threshold).cast("int").alias("predicted"), *FEATURES)
