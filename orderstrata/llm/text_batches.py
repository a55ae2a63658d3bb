"""Word hashes and byte counts of many texts at once, as numpy arrays.

Words are runs of anything but the six ASCII white-space characters. A batch of texts is laid
out as one byte buffer, so that hashing and counting cost a few array operations per byte
rather than Python steps per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

BLOCK_CHARS = 1 << 20  # characters handled at once; a longer text forms its own block
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D  # odd, so that it has an inverse modulo 2**64
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_VALUE = np.where(SPACE, 0, np.random.default_rng(11).integers(1, 1 << 63, 256)).astype(np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def identified(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the rows that have a ``doc_id``; nothing can be said of others."""
    return docs.select("doc_id", "text").filter("doc_id is not null")


def text_blocks(frames: Iterable[pd.DataFrame], text: str = "text") -> Iterator[pd.DataFrame]:
    """Cut the frames into runs of rows that hold about ``BLOCK_CHARS`` characters each."""
    for frame in frames:
        block = frame[text].str.len().fillna(0).astype("int64").cumsum() // BLOCK_CHARS
        for _, rows in frame.groupby(block.to_numpy(), sort=False):
            yield rows


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(name: str, base: int, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:n]


class TextBatch:
    """The texts of a block: ``words`` holds each word's hash, ``first`` where each text's words start.

    A missing text counts as an empty one. ``lower`` folds A to Z only.
    """

    def __init__(self, texts: Iterable[str | None], lower: bool = False):
        parts = [t.encode("utf-8", "replace") if isinstance(t, str) else b"" for t in texts]
        if lower:
            parts = [p.lower() for p in parts]
        self.bytes = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
        lengths = np.fromiter((len(p) + 1 for p in parts), np.int64, len(parts))
        self.starts = np.concatenate([[0], np.cumsum(lengths)])
        space = SPACE[self.bytes]
        before = np.concatenate([[True], space[:-1]])
        begin, end = np.flatnonzero(~space & before), np.flatnonzero(space & ~before)
        self.first = np.searchsorted(begin, self.starts)
        self.word_begin, self.word_end = begin, end
        n = len(self.bytes)
        total = np.concatenate([[np.uint64(0)], np.cumsum(_VALUE[self.bytes] * _power("up", _BASE, n))])
        down = _power("down", pow(_BASE, -1, 1 << 64), n) if n else np.zeros(0, np.uint64)
        self.words = mix((total[end] - total[begin]) * down[begin] + GOLDEN)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def count(self, chosen: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are marked in ``chosen`` (256 flags)."""
        total = np.concatenate([[0], np.cumsum(chosen[self.bytes], dtype=np.int64)])
        return total[self.starts[1:]] - total[self.starts[:-1]]

    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words inside one text, and the index of each run's first word."""
        if len(self.words) < size:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        n = len(self.words) - size + 1
        run = np.zeros(n, np.uint64)
        for k in range(size):
            run = mix(run * GOLDEN + self.words[k:k + n])
        last = np.repeat(self.first[1:], self.n_words())[:n]
        at = np.flatnonzero(np.arange(n) + size <= last)
        return run[at], at

    def text_of(self, word: np.ndarray) -> np.ndarray:
        """The text that each word index belongs to."""
        return np.searchsorted(self.first, word, side="right") - 1
