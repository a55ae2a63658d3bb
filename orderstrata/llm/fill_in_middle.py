"""Rearrange texts so that a model learns to fill in their middle, cutting only between lines.

Where the k-th line of a text starts is read from a learned index: short straight segments
predict the place of every boundary within a fixed error, and one byte per boundary corrects
the prediction exactly. It takes a fraction of the room of the boundaries themselves.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstrata.llm.text_batches import identified, text_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ERROR = 127  # the farthest a prediction may lie from its boundary, so that corrections fit one byte
FORMS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class RankIndex:
    """Find the k-th of many growing offsets: piecewise-linear prediction plus a stored correction.

    A segment starts at an offset and takes in the following ones for as long as one slope
    passes all of them within ``ERROR``.
    """

    def __init__(self, offsets: np.ndarray):
        firsts, slopes, at, reach = [], [], 0, 64
        while at < len(offsets):
            run = offsets[at + 1:at + 1 + reach] - offsets[at]
            step = np.arange(1, len(run) + 1)
            low = np.maximum.accumulate((run - (ERROR - 1)) / step)
            high = np.minimum.accumulate((run + (ERROR - 1)) / step)
            fits = int(np.searchsorted(low > high, True))
            if fits == len(run) and at + 1 + fits < len(offsets):
                reach *= 4  # the segment goes on: look at more offsets at once
                continue
            firsts.append(at)
            slopes.append((low[fits - 1] + high[fits - 1]) / 2 if fits else 0.0)
            at, reach = at + 1 + fits, max(64, 2 * fits)
        self._first = np.array(firsts, np.int64)
        self._base = offsets[self._first]
        self._slope = np.array(slopes)
        self._correction = (offsets - self._predict(np.arange(len(offsets)))).astype(np.int8)

    def _predict(self, rank: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self._first, rank, side="right") - 1
        return self._base[segment] + np.rint(self._slope[segment] * (rank - self._first[segment])).astype(np.int64)

    def __getitem__(self, rank: np.ndarray) -> np.ndarray:
        """The offsets of the given ranks."""
        return self._predict(rank) + self._correction[rank]

    def segments(self) -> int:
        return len(self._first)


def _draws(seed: int, doc_id: int) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the document only."""
    digits = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    return [int(digits[k:k + 8], 16) for k in range(0, 32, 8)]


def _arrange(rows: pd.DataFrame, seed: int, percent: int, spm_percent: int) -> pd.DataFrame:
    texts = [t.encode("utf-8", "replace") if isinstance(t, str) else b"" for t in rows["text"]]
    starts = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
    whole = np.frombuffer(b"".join(texts), np.uint8)
    # A line ends after its line feed; the last one ends with its text.
    bounds = np.union1d(np.flatnonzero(whole == 10) + 1, starts)
    index = RankIndex(bounds)
    first = np.searchsorted(bounds, starts)
    lines = np.diff(first)
    draws = np.array([_draws(seed, i) for i in rows["doc_id"].tolist()], np.int64).reshape(-1, 4)
    cuts = np.sort(draws[:, :2] % (lines + 1)[:, None], axis=1)
    cuts = index[first[:-1, None] + cuts] - starts[:-1, None]
    out = []
    for text, n, (a, b), draw in zip(texts, lines.tolist(), cuts.tolist(), draws.tolist()):
        marked = any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE))
        if not text or marked or draw[2] % 100 >= percent:
            out.append((n, "plain", None, None, text.decode()))
            continue
        prefix, middle, suffix = text[:a].decode(), text[a:b].decode(), text[b:].decode()
        if draw[3] % 100 < spm_percent:
            form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
        else:
            form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
        out.append((n, form, len(prefix), len(middle), output))
    result = pd.DataFrame(out, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
    result[["prefix_chars", "middle_chars"]] = result[["prefix_chars", "middle_chars"]].astype("Int64")
    result.insert(0, "doc_id", rows["doc_id"].to_numpy())
    return result


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """Cut each text in three between lines and put its middle last.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``n`` (lines),
    ``form``, ``prefix_chars``, ``middle_chars`` and ``output``:

    - ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    - ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle, for ``spm_percent`` % of the texts
    - ``plain``: the text as it is, where it is null or empty, holds one of the marks, or is not
      among the ``percent`` % that are rearranged; its character counts are null

    Cuts depend on ``seed`` and ``doc_id`` alone, so repeated rows are cut alike, and any parts may
    be empty. No row moves between partitions. Rows without ``doc_id`` are left out.
    """

    def arrange(frames):
        for rows in text_blocks(frames):
            yield _arrange(rows, seed, percent, spm_percent)

    return identified(docs).mapInPandas(arrange, FORMS)


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The original text, put together again from a rearranged one."""
    part = F.split(F.col(output), f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    psm, spm = F.concat(part[1], part[3], part[2]), F.concat(part[2], part[3], part[1])
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(F.col(output))
