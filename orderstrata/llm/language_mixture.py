"""Language identification that takes a document for a mixture of languages.

Every learned language is a letter trigram model that gives each word a likelihood.
Expectation-maximisation estimates the proportions in which a document's words come from the
languages, and languages are dropped as long as the penalised likelihood improves.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstrata.llm.text_batches import identified, text_blocks

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
TRAINING_TEXTS = 20_000  # about so many labelled texts are learned from
SMOOTHING = 0.5
EM_STEPS = 8
CACHE_WORDS = 300_000


def count_words(text: str) -> Counter:
    """How often each word occurs, in lower case; a word has at least one letter (``½`` has none)."""
    words = Counter(WORD.findall(text.lower()))
    for word in [w for w in words if not w.isalpha() and not any(map(str.isalpha, w))]:
        del words[word]
    return words


def bounded_sample(labelled: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` of the labelled rows, chosen by a hash of their key, or all if there are fewer."""
    share = most / max(labelled.count(), 1)
    return labelled if share >= 1 else labelled.filter(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < int(share * (1 << 20)))


def count_trigrams(labelled: DataFrame) -> pd.DataFrame:
    """``lang, gram, n`` over the sample's words, each framed by spaces. The sample bounds their number."""

    def count(frames):
        found: Counter = Counter()
        for rows in text_blocks(frames):
            for lang, text in zip(rows["lang"], rows["text"]):
                for word, n in count_words(text).items():
                    word = f"  {word} "
                    for k in range(len(word) - 2):
                        found[lang, word[k:k + 3]] += n
        yield pd.DataFrame([(lang, gram, n) for (lang, gram), n in found.items()], columns=["lang", "gram", "n"]
                           ).astype({"lang": object, "gram": object, "n": "int64"})

    grams = labelled.select("lang", "text").dropna().mapInPandas(count, "lang string, gram string, n long")
    return grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()


def _codes(text: str, length: int) -> np.ndarray:
    """One number for every run of ``length`` (at most 3) characters."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    n = max(0, len(points) - length + 1)
    out = np.zeros(n, np.int64)
    for k in range(length):
        out = (out << 21) | points[k:k + n]
    return out


class LanguageModels:
    """Log-likelihoods of words under the trigram model of each language."""

    def __init__(self, counts: pd.DataFrame):
        self.langs = sorted(counts["lang"].unique())
        grams, place = np.unique(_codes("".join(counts["gram"]), 3)[::3], return_inverse=True)
        times = np.zeros((len(grams), len(self.langs)))
        np.add.at(times, (place, np.searchsorted(self.langs, counts["lang"]) if len(counts) else place), counts["n"])
        pairs, place = np.unique(grams >> 21, return_inverse=True)
        after = np.zeros((len(pairs), len(self.langs)))
        np.add.at(after, place, times)
        letters = max(30, len(np.unique(grams & ((1 << 21) - 1))))
        after = np.log(after + SMOOTHING * letters)
        # The last row of each table stands for what was never seen.
        self.grams, self.pairs = np.append(grams, -1), np.append(pairs, -1)
        self.gram_score = np.concatenate([np.log(times + SMOOTHING) - after[place], np.zeros((1, len(self.langs)))])
        self.pair_score = np.concatenate([np.log(SMOOTHING) - after, np.full((1, len(self.langs)), -np.log(letters))])

    def score(self, words: list[str]) -> np.ndarray:
        """A row per word, framed by spaces, with a column per language."""
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 3
        starts = np.cumsum(lengths) - lengths
        gram = np.append(_codes("".join([f"  {w} " for w in words]), 3), [0, 0])
        place = np.searchsorted(self.grams[:-1], gram)
        new = self.grams[place] != gram
        score = self.gram_score[place]
        pair = gram[new] >> 21
        place = np.searchsorted(self.pairs[:-1], pair)
        place[self.pairs[place] != pair] = len(self.pairs) - 1
        score[new] = self.pair_score[place]
        ends = starts + lengths
        score[ends - 1] = score[ends - 2] = 0  # runs that reach into the next word
        return np.add.reduceat(score, starts, axis=0)


def estimate_mixtures(score: np.ndarray, times: np.ndarray, doc: np.ndarray, n_docs: int) -> np.ndarray:
    """Language proportions per document.

    ``score`` has a row per distinct word of a document with its log-likelihood in each
    language, ``times`` how often it occurs and ``doc`` (sorted) where. All documents are
    estimated together. Starting with every language, a document gives up its smallest
    share if the likelihood then loses less than half the logarithm of its word count (the
    Bayesian information criterion), until no document changes.
    """
    n_langs = score.shape[1]
    top = score.max(axis=1, initial=-np.inf)
    chance = np.exp(score - top[:, None])
    starts = np.searchsorted(doc, np.arange(n_docs))
    has = np.bincount(doc, minlength=n_docs) > 0
    words = np.bincount(doc, times, n_docs)

    def sums(values):
        out = np.zeros((n_docs, *values.shape[1:]), np.float32)
        out[has] = np.add.reduceat(values, starts[has], axis=0) if len(values) else 0
        return out

    def settle(share, steps):
        for _ in range(steps):
            part = chance * share[doc]
            part *= (times / np.maximum(part.sum(axis=1), 1e-30))[:, None]
            share = sums(part) / np.maximum(words, 1).astype(np.float32)[:, None]
        return share, sums(times * np.log(np.maximum((chance * share[doc]).sum(axis=1), 1e-30)))

    share, fit = settle(np.full((n_docs, n_langs), 1 / n_langs, np.float32), EM_STEPS)
    for _ in range(n_langs - 1):
        least = np.where(share > 0, share, np.inf).argmin(axis=1)
        fewer = share.copy()
        fewer[np.arange(n_docs), least] = 0
        rest = fewer.sum(axis=1, keepdims=True)
        fewer = np.divide(fewer, rest, out=share.copy(), where=rest > 0)
        fewer, fit_fewer = settle(fewer, EM_STEPS // 2)
        better = (rest[:, 0] > 0) & (fit - fit_fewer < 0.5 * np.log(np.maximum(words, 2)))
        if not better.any():
            break
        share[better], fit[better] = fewer[better], fit_fewer[better]
    return share


def identify_languages(docs: DataFrame, learn_from: Column, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """``doc_id, lang_pred, score`` and ``languages`` (proportions by language) for every document.

    Only rows where ``learn_from`` holds and ``lang`` is known teach the models; a
    prediction reads the whole text and nothing else. ``lang_pred`` is the language with the largest
    share, which is ``score``. A null text, one without letters, or a lack of
    teachers gives ``und`` with score 0. Repeated rows give repeated results; rows without ``doc_id``
    are left out.
    """
    teachers = docs.filter(learn_from).select("doc_id", "lang", "text").dropna()
    models = LanguageModels(count_trigrams(bounded_sample(teachers, "doc_id", training_texts)))

    def identify(frames):
        langs, known = models.langs, {}
        table = np.zeros((0, len(langs)), np.float32)
        for rows in text_blocks(frames):
            if len(known) > CACHE_WORDS:
                known, table = {}, table[:0]
            found = [count_words(text) if isinstance(text, str) and langs else {}
                     for text in rows["text"]]
            new = list(set().union(*found).difference(known))
            if new:
                known.update(zip(new, range(len(known), len(known) + len(new))))
                table = np.concatenate([table, models.score(new).astype(np.float32)])
            places, times, sizes = [], [], []
            for words in found:
                places += map(known.__getitem__, words)
                times += words.values()
                sizes.append(len(words))
            sizes = np.array(sizes, np.int64)
            out = rows[["doc_id"]].assign(lang_pred=UNKNOWN, score=0.0, languages=[{} for _ in sizes])
            if langs:
                share = estimate_mixtures(table[np.array(places, np.int64)], np.array(times, np.float32),
                                          np.repeat(np.arange(len(sizes)), sizes), len(sizes))
                best = share.argmax(axis=1)
                some = sizes > 0
                out["lang_pred"] = pd.Series(np.where(some, np.array(langs, object)[best], UNKNOWN), out.index, dtype=object)
                out["score"] = np.where(some, share.max(axis=1), 0.0).clip(0, 1)
                out["languages"] = [{lang: p for lang, p in zip(langs, row) if p > 0} if ok else {}
                                    for ok, row in zip(some.tolist(), share.tolist())]
            out["lang_pred"] = out["lang_pred"].astype(object)
            yield out

    return identified(docs).mapInPandas(
        identify, "doc_id long, lang_pred string, score double, languages map<string,double>")
