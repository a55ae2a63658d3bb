"""Pack documents into training sequences in their order, cutting where it costs least.

The tokens of a partition form one stream. Dynamic programming picks the cuts that minimise
padding plus penalties: nothing for a cut between documents, little for one between sentences,
more for one inside a sentence.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from orderstrata.llm.text_batches import identified, text_blocks
from orderstrata.llm.tokens import TextEncoder, tokenizer_file

WIDTH = 1024
HALF = WIDTH // 2
SENTENCE_CUT, WORD_CUT = 2, 8  # in padded tokens
STRETCH = 1 << 19  # tokens solved at once; the tokens after the last cut start the next stretch
_SHIFT = 21  # room for a position below the costs in one integer
_FAR = 1 << 40
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def plan_cuts(penalty: np.ndarray, last: bool) -> np.ndarray:
    """Sequence bounds (from 0 on) for a stream of ``len(penalty) - 1`` tokens.

    ``penalty[p]`` is the price of a cut before token p. Sequences are half full to full; the
    cheapest way to end at p takes the least cost over a sliding window of starts. As no
    start lies within half a sequence of its end, half a sequence of ends is solved at once, and the
    monotone queue of the sliding minimum becomes two running minima that meet in the middle.
    Unless ``last``, the stream goes on and the cuts stop at the cheapest place near its end.
    At the very end, the rest becomes one padded sequence or sequences whose lengths are
    powers of two, which need no padding.
    """
    n = len(penalty) - 1
    cost = np.full(n + 1 + HALF, _FAR, np.int64)
    origin = np.zeros(n + 1 + HALF, np.int64)
    cost[0] = 0
    place = np.arange(n + 1 + HALF)
    penalty = np.concatenate([penalty, np.full(HALF, _FAR)])
    key = np.full(WIDTH + n + 1 + HALF, _FAR << _SHIFT, np.int64)  # of start p at WIDTH + p
    key[WIDTH] = 0
    for p in range(HALF, n + 1, HALF):
        to = slice(p, p + HALF)
        early = np.minimum.accumulate(key[p:p + HALF][::-1])[::-1]
        late = np.minimum.accumulate(key[p + HALF:p + WIDTH])
        least = early.copy()
        least[1:] = np.minimum(early[1:], late[:-1])
        padded = (least >> _SHIFT) + WIDTH - place[to]
        half = cost[p - HALF:p]
        use_half = half <= padded
        cost[to] = np.minimum(np.where(use_half, half, padded) + penalty[to], _FAR)
        origin[to] = np.where(use_half, place[to] - HALF, least & ((1 << _SHIFT) - 1))
        key[WIDTH + p:WIDTH + p + HALF] = ((cost[to] + place[to]) << _SHIFT) | place[to]
    ends = np.arange(max(0, n - WIDTH + 1), n + 1)
    rest = n - ends
    parts = np.bitwise_count(rest.astype(np.uint64)).astype(np.int64)
    split = WORD_CUT * parts < WIDTH - rest
    tail = np.where(rest == 0, 0, np.where(split, WORD_CUT * parts, WIDTH - rest)) if last else 0
    best = int(np.argmin(cost[ends] + tail))
    cuts = [int(ends[best])]
    while cuts[-1] > 0:
        cuts.append(int(origin[cuts[-1]]))
    cuts.reverse()
    if last and rest[best]:
        left = int(rest[best])
        sizes = [1 << b for b in range(10, -1, -1) if left >> b & 1] if split[best] else [left]
        cuts += (cuts[-1] + np.cumsum(sizes)).tolist()
    return np.array(cuts)


def pack_documents(docs: DataFrame, file: str | None = None) -> DataFrame:
    """Pack every row of ``docs`` (``doc_id``, ``text``) into sequences of at most 1,024 tokens.

    A document is its token ids, then id 0; a null or empty text is that id alone. Returns one
    row per piece: where it starts in its document, its ``length``, the CRC-32 of its ids as
    little-endian 32-bit numbers, the document's tokens, and its sequence and ``offset`` there.
    Each id lies in exactly one piece. Documents keep their order within a partition, and no row
    moves between partitions. Repeated rows are packed as often as they occur; other columns are
    not read.
    """
    file = file or tokenizer_file()

    def pack(frames):
        encoder = TextEncoder(file)
        sequence = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 40
        held = _Stream()
        for rows in text_blocks(frames):
            for doc_id, text in zip(rows["doc_id"].tolist(), rows["text"]):
                held.add(doc_id, np.append(encoder.ids(text), np.uint32(0)))
                if held.size >= STRETCH:
                    pieces, sequence = held.cut(encoder.ends_sentence, sequence, last=False)
                    yield pieces
        if held.size:
            yield held.cut(encoder.ends_sentence, sequence, last=True)[0]

    return identified(docs).mapInPandas(pack, PIECES)


class _Stream:
    """Documents not yet packed: id, tokens in all, tokens packed before, ids left."""

    def __init__(self):
        self.docs: list[tuple[int, int, int, np.ndarray]] = []
        self.size = 0

    def add(self, doc_id: int, ids: np.ndarray, start: int = 0) -> None:
        self.docs.append((doc_id, start + len(ids), start, ids))
        self.size += len(ids)

    def cut(self, ends_sentence: np.ndarray, sequence: int, last: bool) -> tuple[pd.DataFrame, int]:
        docs, size = self.docs, self.size
        bounds = np.concatenate([[0], np.cumsum([len(d[3]) for d in docs])])
        ids = np.concatenate([d[3] for d in docs])
        cuts = []
        done = 0
        while done < size:  # one stretch, or several where a document is very long
            until = min(size, done + 2 * STRETCH)
            penalty = np.empty(until - done + 1, np.int64)
            penalty[0] = 0
            penalty[1:] = np.where(ends_sentence[ids[done:until]], SENTENCE_CUT, WORD_CUT)
            penalty[bounds[(bounds >= done) & (bounds <= until)] - done] = 0
            found = plan_cuts(penalty, last and until == size) + done
            cuts.append(found[:-1])
            done = int(found[-1])
            if until == size:
                break
        cuts = np.concatenate([*cuts, [done]])
        edges = np.union1d(cuts, bounds[bounds < done])
        begin, end = edges[:-1], edges[1:]
        doc = np.searchsorted(bounds, begin, side="right") - 1
        row = np.searchsorted(cuts, begin, side="right") - 1
        data = memoryview(ids.astype("<u4").tobytes())
        doc_ids, total, before = (pd.Series([d[k] for d in docs], dtype="object" if k == 0 else "int64") for k in range(3))
        pieces = pd.DataFrame({
            "doc_id": doc_ids.iloc[doc].to_numpy(),
            "start": before.to_numpy()[doc] + begin - bounds[doc],
            "length": end - begin,
            "ids_crc32": [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(begin.tolist(), end.tolist())],
            "doc_tokens": total.to_numpy()[doc],
            "sequence_id": sequence + row,
            "offset": begin - cuts[row],
        })
        self.docs, self.size = [], 0
        if done < size:
            at = int(np.searchsorted(bounds, done, side="right")) - 1
            for k in range(at, len(docs)):
                skip = max(0, done - int(bounds[k]))
                self.add(docs[k][0], docs[k][3][skip:], docs[k][2] + skip)
        return pieces, sequence + len(cuts) - 1
