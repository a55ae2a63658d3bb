"""Document quality from rules that vote, combined by weak supervision.

Every rule votes good, bad or abstains. No single vote decides: expectation-maximisation over
all documents estimates how often each rule is right for good and for bad documents, and the
posterior probability of the votes replaces an all-must-pass filter.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstrata.llm.storage import stored
from orderstrata.llm.text_batches import SPACE, TextBatch, identified, text_blocks

ABSTAIN, GOOD, BAD = 0, 1, 2
ASCII_SPACE = " \t\n\r\x0b\x0c"
_codes = np.arange(256)
STARTS_CHAR = (_codes & 0xC0) != 0x80
SYMBOL = np.isin(_codes, list(b"#*$%&|<>"))
CAPITAL = (_codes >= 65) & (_codes <= 90)
LETTER = CAPITAL | ((_codes >= 97) & (_codes <= 122)) | (_codes >= 0xC3)
SHOUT = _codes == ord("!")


@dataclass(frozen=True)
class Rule:
    """Votes good up to ``good``, bad from ``bad`` on and abstains in between."""

    name: str
    measure: str
    good: float
    bad: float


RULES = (
    Rule("symbols", "n_symbols / n_words", 0.05, 0.15),
    Rule("repeated_words", "n_repeat_words / n_words", 0.25, 0.5),
    Rule("repeated_lines", "n_dup_lines / n_lines", 0.1, 0.3),
    Rule("capitals", "n_capitals / n_letters", 0.2, 0.4),
    Rule("exclamations", "n_exclamations / n_words", 0.05, 0.15),
    Rule("long_words", "word_chars / n_words", 12.0, 20.0),
)
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
           "n_capitals", "n_letters", "n_exclamations")


def measure_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules read, over each whole text (null: no words)."""
    schema = "doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS)

    def measure(frames):
        for rows in text_blocks(frames):
            texts = TextBatch(rows["text"])
            lines = [[x for x in t.split("\n") if x.strip(ASCII_SPACE)] if isinstance(t, str) else []
                     for t in rows["text"]]
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].to_numpy(),
                "n_words": texts.n_words(),
                "word_chars": texts.count(STARTS_CHAR & ~SPACE),
                "n_symbols": texts.count(SYMBOL),
                "n_dup_lines": [len(x) - len(set(x)) for x in lines],
                "n_repeat_words": repeated_words(texts),
                "n_lines": [len(x) for x in lines],
                "n_capitals": texts.count(CAPITAL),
                "n_letters": texts.count(LETTER),
                "n_exclamations": texts.count(SHOUT),
            })

    return identified(docs).mapInPandas(measure, schema)


def repeated_words(texts: TextBatch, size: int = 3) -> np.ndarray:
    """Per text, the words that lie in a run of ``size`` words found twice or more in that text."""
    run, at = texts.windows(size)
    run = run ^ (texts.text_of(at).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(run, kind="stable")
    same = run[order][1:] == run[order][:-1]
    twice = np.zeros(len(run), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(texts.words) + 1, np.int64)
    for k in range(size):
        covered[at[twice] + k] = 1
    total = np.concatenate([[0], np.cumsum(covered)])
    return total[texts.first[1:]] - total[texts.first[:-1]]


def votes(rules=RULES):
    """One column per rule: 0 abstains, 1 good, 2 bad. Documents without words get no vote."""
    out = []
    for rule in rules:
        top, bottom = (F.col(x) for x in rule.measure.split(" / "))
        ratio = F.when(bottom > 0, top / bottom)
        out.append(F.when(ratio <= rule.good, GOOD).when(ratio >= rule.bad, BAD).otherwise(ABSTAIN)
                   .alias(f"vote_{rule.name}"))
    return out


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, steps: int = 200,
                        false_alarms: float = 0.005) -> np.ndarray:
    """Posterior probability of being good for each vote pattern.

    ``patterns`` has a row per distinct combination of votes and ``counts`` its documents.
    Documents belong to the good class or to one class of faults per rule, since documents that
    fail in different ways have nothing else in common. Votes are independent given the class.
    Each class starts from its rule being right nine times in ten. A rule condemns at most the
    share ``false_alarms`` of good documents: without that bound, a fault that no second rule
    sees would pass for noise. A few pseudo-documents that vote like the start keep empty
    tables and silent rules defined.
    """
    n_rules = patterns.shape[1]
    start = np.ones((1 + n_rules, n_rules, 3))  # class, rule, vote; abstaining says nothing
    start[0, :, GOOD], start[0, :, BAD] = 1 - false_alarms, false_alarms
    start[1:, :, GOOD], start[1:, :, BAD] = 0.7, 0.3
    own = np.arange(n_rules)
    start[own + 1, own, GOOD], start[own + 1, own, BAD] = 0.1, 0.9
    chance = start.copy()
    prior = np.concatenate([[0.8], np.full(n_rules, 0.2 / n_rules)])
    good = np.full(len(patterns), 0.5)
    for _ in range(steps):
        score = np.log(prior) + np.log(chance[:, own, patterns]).sum(axis=2).T
        belongs = np.exp(score - score.max(axis=1, keepdims=True))
        belongs /= belongs.sum(axis=1, keepdims=True)
        moved, good = np.abs(belongs[:, 0] - good).max(initial=0), belongs[:, 0]
        if moved < 1e-9:
            break
        weight = belongs * counts[:, None]
        prior = (weight.sum(axis=0) + 1) / (counts.sum() + len(prior))
        for vote in (GOOD, BAD):
            chance[:, :, vote] = weight.T @ (patterns == vote) + 5 * start[:, :, vote]
        chance[:, :, GOOD:] /= chance[:, :, GOOD:].sum(axis=2, keepdims=True)
        chance[0, :, BAD] = np.minimum(chance[0, :, BAD], false_alarms)
        chance[0, :, GOOD] = 1 - chance[0, :, BAD]
    return good


def judge_documents(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                    min_probability: float = 0.5) -> DataFrame:
    """Measure, vote and decide: one row per row of ``docs``.

    Returns ``doc_id``, the counts, ``base_failed`` (fewer than ``min_words`` words, or more
    than ``max_repeat_percent`` of them in repeated three-word runs), ``quality_probability``
    and ``kept``. Base failures are never kept. Null and empty texts have zero counts and fail.
    Repeated rows are judged alike, other columns of ``docs`` are not read.
    """
    measured = stored(measure_documents(docs))
    cast = measured.select("*", *votes())
    names = [f"vote_{r.name}" for r in RULES]
    judged = cast.filter(F.col("n_words") > 0).groupBy(names).count().toPandas()  # at most 3 ** rules rows
    every = np.array(list(itertools.product((ABSTAIN, GOOD, BAD), repeat=len(RULES))))
    code = 3 ** np.arange(len(RULES))[::-1]
    counts = np.zeros(len(every))
    counts[judged[names].to_numpy(np.int64) @ code] = judged["count"]
    good = estimate_accuracies(every, counts)
    place = sum((F.col(n) * int(k) for n, k in zip(names, code)), F.lit(0))
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    table = F.array(*(F.lit(round(float(p), 9)) for p in good))
    return cast.select(
        "doc_id", *_COUNTS, failed.alias("base_failed"),
        F.element_at(table, place.cast("int") + 1).alias("quality_probability"),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality_probability") >= min_probability))
