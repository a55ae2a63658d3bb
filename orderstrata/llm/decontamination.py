"""Benchmark passages in training documents, found by edit distance over words.

The CGK embedding turns edit distance into Hamming distance: a random walk copies a sequence
into a longer one, advancing or staying at each step as the current word and a shared coin
decide, so that two walks fall back into step after an edit. Sampled coordinates of
the embedding are the locality-sensitive hash. Candidates are confirmed by their exact edit
distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from orderstrata.llm.text_batches import GOLDEN, TextBatch, identified, mix, text_blocks

REPETITIONS, SAMPLED = 8, 2
ITEMS_AT_ONCE = 50_000
MATCHES = "doc_id long, item_id long, first_word long, n_words long, edits long"


class BenchmarkIndex:
    """Window starts of benchmark items with the sampled coordinates of their embeddings.

    An item of n words may lie in a document with up to ``max_edits`` of its words inserted,
    deleted or changed. Of the anchors, one more than that, at least one is intact: they are the
    longest words of the item's first half, as those are rare elsewhere. The window that starts at an
    anchor reaches to the item's end. Windows are compared only where their first words agree, since
    the first coordinate is always sampled.
    """

    def __init__(self, item_ids: list[int], texts: list[str | None], edit_percent: int):
        batch = TextBatch(texts, lower=True)
        self.items: list[tuple[int, np.ndarray]] = []
        anchors = []
        for k in range(len(batch)):
            a, b = batch.first[k:k + 2]
            n = int(b - a)
            if not n:
                continue
            max_edits = n * edit_percent // 100
            length = (batch.word_end - batch.word_begin)[a:a + max(max_edits + 1, (n + 1) // 2)]
            anchors += [(batch.words[a + o], len(self.items), o, n - o)
                        for o in np.argsort(-length, kind="stable")[:max_edits + 1].tolist()]
            self.items.append((item_ids[k], batch.words[a:b].copy()))
        anchors.sort(key=lambda x: x[0])
        word, item, offset, length = zip(*anchors) if anchors else ((), (), (), ())
        self.word = np.array(word, np.uint64)
        self.item, self.offset, self.length = (np.array(x, np.int64) for x in (item, offset, length))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.word >> np.uint64(44)] = True
        draw = np.random.default_rng(7).random((REPETITIONS, SAMPLED))
        self.at = np.sort((1 + draw[:, :, None] * np.maximum(2 * self.length - 1, 1)).astype(np.int64), axis=1)
        words = np.concatenate([np.zeros(0, np.uint64), *(w for _, w in self.items)])
        starts = np.cumsum([0, *(len(w) for _, w in self.items)])
        self.expected = np.zeros(self.at.shape, np.uint64)
        if len(self.word):
            begin, every = starts[self.item] + self.offset, np.arange(len(self.word))
            for turn in range(REPETITIONS):
                for k, _, value in sampled_walk(words, begin, starts[self.item + 1], self.at[turn][:, every], turn):
                    self.expected[turn, k] = value

    def candidates(self, batch: TextBatch) -> np.ndarray:
        """(word position, anchor) pairs of the batch that agree on a sample."""
        start = np.flatnonzero(self.maybe[batch.words >> np.uint64(44)])
        low = np.searchsorted(self.word, batch.words[start])
        n = np.searchsorted(self.word, batch.words[start], side="right") - low
        start, anchor = np.repeat(start, n), np.repeat(low, n) + _within(n)
        end = batch.first[batch.text_of(start) + 1] if len(start) else start
        found = np.zeros(len(start), bool)
        for turn in range(REPETITIONS):
            left = np.flatnonzero(~found)
            if not len(left):
                break
            walk = sampled_walk(batch.words, start[left], end[left], self.at[turn][:, anchor[left]], turn)
            rows, agree = next(walk)[1:], None
            k = 0
            while True:
                agree = rows[1] == self.expected[turn, k, anchor[left[rows[0]]]]
                k += 1
                if k == SAMPLED:
                    found[left[rows[0][agree]]] = True
                    break
                rows = walk.send(agree)[1:]
        return np.stack([start[found], anchor[found]], axis=1)


def _within(n: np.ndarray) -> np.ndarray:
    """0, 1, ... inside each group of the given sizes."""
    return np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)


def sampled_walk(words: np.ndarray, start: np.ndarray, end: np.ndarray, at: np.ndarray, turn: int):
    """Walk the embedding of every window at once and stop at its sampled coordinates.

    ``at`` has a row per sample, in rising order, and a column per window. Yields (sample, windows,
    values); the caller may send back which of those windows go on. Past a window's end the
    embedding holds zeros.
    """
    windows, place, done = np.arange(len(start)), start.copy(), np.zeros(len(start), np.int64)
    for k in range(len(at)):
        goal = at[k][windows]
        value = np.zeros(len(windows), np.uint64)
        going = np.flatnonzero(place < end[windows])
        while len(going):
            value[going] = words[place[going]]
            arrived = done[going] == goal[going]
            going = going[~arrived]
            coin = mix(words[place[going]] + (done[going] + turn * 4096).astype(np.uint64) * GOLDEN)
            place[going] += (coin & np.uint64(1)).astype(np.int64)
            done[going] += 1
            over = place[going] >= end[windows[going]]
            value[going[over]] = 0
            going = going[~over]
        stay = yield k, windows, value
        if stay is not None:
            windows, place, done = windows[stay], place[stay], done[stay]


def best_match(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """(edits, first word, words) of the stretch of ``words`` nearest to ``item`` by edit distance."""
    n = len(item)
    for k in np.flatnonzero(words[:len(words) - n + 1] == item[0]) if len(words) >= n else ():
        if np.array_equal(words[k:k + n], item):
            return 0, int(k), n
    row = [(0, -k) for k in range(len(words) + 1)]  # edits so far, minus the start; free at any place
    text = words.tolist()
    for i, word in enumerate(item.tolist(), 1):
        above, row = row, [(i, 0)]
        for j, other in enumerate(text, 1):
            edits, begin = above[j - 1]
            row.append(min((edits + (word != other), begin), (above[j][0] + 1, above[j][1]),
                           (row[j - 1][0] + 1, row[j - 1][1])))
    edits, begin, end = min((e, b, j) for j, (e, b) in enumerate(row))
    return edits, -begin, end + begin


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, edit_percent: int = 10) -> DataFrame:
    """Every benchmark item that a document contains within ``edit_percent`` % of its words edited.

    Reads ``doc_id, text`` and ``item_id, text``. Returns one row per document and item:
    the nearest stretch of words and its number of ``edits``. A-Z count as a-z and white space
    only separates words. Null and empty texts, on either side, match nothing; equal items
    are all reported. Repeated documents give repeated rows.
    The benchmark is compared in blocks of 50,000 items, which bounds what each task holds.
    """
    items = benchmark.select("item_id", "text").filter("item_id is not null and trim(text) <> ''")
    found = None
    block: list = []
    for row in items.toLocalIterator():
        block.append(row)
        if len(block) == ITEMS_AT_ONCE:
            more = _matches(docs, block, edit_percent)
            found, block = more if found is None else found.unionByName(more), []
    last = _matches(docs, block, edit_percent)
    return last if found is None else found.unionByName(last)


def _matches(docs: DataFrame, items: list, edit_percent: int) -> DataFrame:
    ids, texts = [r["item_id"] for r in items], [r["text"] for r in items]

    def match(frames):
        index = BenchmarkIndex(ids, texts, edit_percent)
        for rows in text_blocks(frames):
            batch = TextBatch(rows["text"], lower=True)
            doc_ids, best = rows["doc_id"].to_numpy(), {}
            for start, anchor in index.candidates(batch).tolist():
                item_id, item = index.items[index.item[anchor]]
                doc = int(batch.text_of(start))
                edits = len(item) * edit_percent // 100
                if best.get((doc, item_id), (1,))[0] == 0:
                    continue
                first = int(batch.first[doc])
                begin = max(first, start - int(index.offset[anchor]) - edits)
                end = min(int(batch.first[doc + 1]), begin + len(item) + 3 * edits)
                off, at, n = best_match(item, batch.words[begin:end])
                if off <= edits:
                    near = (off, begin - first + at, n)
                    best[doc, item_id] = min(near, best.get((doc, item_id), near))
            yield pd.DataFrame([(doc_ids[d], i, at, n, off) for (d, i), (off, at, n) in best.items()],
                               columns=["doc_id", "item_id", "first_word", "n_words", "edits"])

    return identified(docs).mapInPandas(match, MATCHES)
