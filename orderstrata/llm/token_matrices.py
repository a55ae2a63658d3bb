"""Fixed-width token matrices: best-fit-decreasing packing that never cuts a document needlessly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from orderstrata.llm.text_batches import identified, text_blocks
from orderstrata.llm.tokens import TextEncoder, tokenizer_file

WIDTH = 1024
STRETCH = 1 << 21  # tokens packed together
ROWS = ("sequence_id long, ids binary, cumulative_lengths array<int>, doc_ids array<long>, "
        "first_positions array<long>")


class CapacityTree:
    """A segment tree over free capacities that finds the tightest open row for a piece."""

    def __init__(self, width: int):
        self.leaves = 1 << width.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(width + 1)]

    def _add(self, capacity: int, change: int) -> None:
        node = self.leaves + capacity
        while node:
            self.open[node] += change
            node >>= 1

    def put(self, capacity: int, row: int) -> None:
        self.rows[capacity].append(row)
        self._add(capacity, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (capacity, row) with the least capacity of ``size`` or more."""
        node = self.leaves + size
        while not self.open[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        capacity = node - self.leaves
        self._add(capacity, -1)
        return capacity, self.rows[capacity].pop()


def best_fit(sizes: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """The row of each piece when pieces go, largest first, to the tightest row that holds them."""
    tree, n_rows = CapacityTree(width), 0
    row_of = np.zeros(len(sizes), np.int64)
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        found = tree.take(size)
        if found is None:
            found, n_rows = (width, n_rows), n_rows + 1
        row_of[piece] = found[1]
        if found[0] > size:
            tree.put(found[0] - size, found[1])
    return row_of


def pack_token_matrices(docs: DataFrame, file: str | None = None, end_id: int = 0) -> DataFrame:
    """Rows of a token matrix, 1,024 ids wide, for every row of ``docs`` (``doc_id``, ``text``).

    A document is its ids followed by ``end_id`` (alone for a null or empty text). One
    that fits is never cut; a longer one fills whole rows and its remainder is placed like a short
    document, so no id is lost. ``ids`` holds 1,024 little-endian unsigned 16-bit ids per row, zeros
    after the last segment. ``cumulative_lengths`` begins with 0 and tells segments apart,
    ``doc_ids`` names them, and ``first_positions`` is where positions restart: 0, or the place
    at which a later piece continues its document. ``read_documents`` is the inverse.
    """
    file = file or tokenizer_file()

    def pack(frames):
        encoder = TextEncoder(file)
        if max(len(encoder.ends_sentence) - 1, end_id) >= 1 << 16:
            raise ValueError("the vocabulary has ids that do not fit 16 bits")
        first = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 40
        pieces: list[tuple[int, int, np.ndarray]] = []
        held = 0
        for rows in text_blocks(frames):
            for doc_id, text in zip(rows["doc_id"].tolist(), rows["text"]):
                ids = np.append(encoder.ids(text), np.uint32(end_id)).astype("<u2")
                pieces += [(doc_id, k, ids[k:k + WIDTH]) for k in range(0, len(ids), WIDTH)]
                held += len(ids)
            if held >= STRETCH:
                yield from _matrix(pieces, first)
                first += len(pieces)
                pieces, held = [], 0
        if pieces:
            yield from _matrix(pieces, first)

    return identified(docs).mapInPandas(pack, ROWS)


def _matrix(pieces: list[tuple[int, int, np.ndarray]], first: int):
    row_of = best_fit(np.array([len(p[2]) for p in pieces]))
    order = np.argsort(row_of, kind="stable")
    rows = []
    for members in np.split(order, np.flatnonzero(np.diff(row_of[order])) + 1):
        own = [pieces[k] for k in members.tolist()]
        ends = np.cumsum([0, *(len(p[2]) for p in own)])
        ids = b"".join(p[2].tobytes() for p in own)
        rows.append((first + len(rows), ids.ljust(2 * WIDTH, b"\0"), ends.astype(np.int32),
                     [p[0] for p in own], [p[1] for p in own]))
        if len(rows) % 2000 == 0:
            yield pd.DataFrame(rows[-2000:], columns=_names())
    if len(rows) % 2000:
        yield pd.DataFrame(rows[-(len(rows) % 2000):], columns=_names())


def _names() -> list[str]:
    return [column.split()[0] for column in ROWS.split(", ")]


def read_documents(matrix: DataFrame) -> DataFrame:
    """``doc_id, first_position, ids`` (16-bit, as bytes) per segment of the packed rows."""
    return matrix.selectExpr(
        "ids as packed", "cumulative_lengths as ends", "posexplode(doc_ids) as (segment, doc_id)", "first_positions",
    ).selectExpr(
        "doc_id", "first_positions[segment] as first_position",
        "substring(packed, 2 * ends[segment] + 1, 2 * (ends[segment + 1] - ends[segment])) as ids")
