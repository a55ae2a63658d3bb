"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, components.

Texts with the same set of shingles form one class, so copies cost one aggregate however many
there are. Classes that share a band of their signatures are compared on their full sets. A
large bucket is never turned into pairs: its members are first compared with one leader, and
those that stay apart are compared with the others in blocks, which report only the links
that join groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstrata.llm.components import connected_components
from orderstrata.llm.storage import stored
from orderstrata.llm.text_batches import GOLDEN, TextBatch, mix, identified, text_blocks

BANDS, ROWS = 30, 5  # a pair at similarity 0.8 shares no band once in 150,000 times
MARGIN = 4  # standard deviations by which a signature may fall short of the similarity asked for
LARGE_BUCKET = 32  # members; smaller buckets give pairs, larger ones blocks
BLOCK = 512  # documents on either side of a block
COLUMNS = 4096  # shingles multiplied at once


def shingle_sets(texts: TextBatch, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, text after text and sorted, and where each text starts.

    A text with fewer words than a shingle has its whole sequence as the only one; a text
    without words has none.
    """
    run, at = texts.windows(words)
    owner = texts.text_of(at)
    for size in range(1, words):
        short = np.flatnonzero(texts.n_words() == size)
        first = texts.first[:-1][short]
        value = np.full(len(short), np.uint64(size))
        for k in range(size):
            value = mix(value * GOLDEN + texts.words[first + k])
        run, owner = np.concatenate([run, value]), np.concatenate([owner, short])
    order = np.lexsort((run, owner))
    run, owner = run[order], owner[order]
    new = np.ones(len(run), bool)
    new[1:] = (run[1:] != run[:-1]) | (owner[1:] != owner[:-1])
    return run[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def super_minhash(sets: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SuperMinHash signatures: one row of ``size`` (at most 256) values per set.

    Every element visits the slots in its own random order; in step j it offers the value
    j plus a random fraction to its j-th slot, and each slot keeps the least offer. So
    a slot filled in an early step is final, and a set stops once all its slots are filled: long
    sets after a step or two, short ones after at most ``size`` steps. All sets take
    each step together. Empty sets keep the largest value everywhere.
    """
    n_sets = len(starts) - 1
    signature = np.full(n_sets * size, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(n_sets), np.diff(starts))
    order = None
    for step in range(size):
        if step:
            open_sets = (signature.reshape(n_sets, size).max(axis=1, initial=0) == np.iinfo(np.uint64).max)
            going = open_sets[owner]
            if not going.any():
                break
            if order is None:
                order = np.tile(np.arange(size, dtype=np.uint8), (int(going.sum()), 1))
                rows = np.arange(len(order))
                first = slot[going]
                order[rows, first], order[:, 0] = 0, first
            elif not going.all():
                order = order[going]
            sets, owner = sets[going], owner[going]
        draw = mix(sets + np.uint64((step + 1) * int(GOLDEN) % (1 << 64)))
        pick = step + (((draw & np.uint64(0xFFFFFFFF)) * np.uint64(size - step)) >> np.uint64(32)).astype(np.int64)
        if step:
            rows = np.arange(len(sets))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, step]
        else:
            slot = pick
        np.minimum.at(signature, owner * size + slot, (np.uint64(step) << np.uint64(32)) | (draw >> np.uint64(32)))
    return signature.reshape(n_sets, size)


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per set and band; different bands never share keys on purpose."""
    key = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(signatures), 1))
    parts = signatures.reshape(len(signatures), bands, rows)
    for k in range(rows):
        key = mix(key * GOLDEN + parts[:, :, k])
    return key.view(np.int64)


def sign_documents(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, same`` (128 bits that equal sets share), ``bands`` and ``signature`` (a byte per value)."""

    def sign(frames):
        for rows in text_blocks(frames):
            sets, starts = shingle_sets(TextBatch(rows["text"], lower=True), words)
            n = np.diff(starts)
            signatures = super_minhash(sets, starts, BANDS * ROWS)
            keys = band_keys(signatures, BANDS, ROWS)
            total = [np.concatenate([[np.uint64(0)], np.cumsum(mix(sets + np.uint64(k)))]) for k in (3, 5)]
            same = [t[starts[1:]] - t[starts[:-1]] for t in total]
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].to_numpy(), "n_shingles": n,
                "same": [a + b for a, b in zip(*([x.tobytes() for x in s] for s in same))],
                "bands": list(keys), "signature": [row.tobytes() for row in signatures.astype(np.uint8)],
            })

    return identified(docs).mapInPandas(
        sign, "doc_id long, n_shingles long, same binary, bands array<long>, signature binary")


def _promising(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose signatures leave the similarity possible, so that few full sets have to move."""
    similarity = percent / 100
    needed = BANDS * ROWS * similarity - MARGIN * (BANDS * ROWS * similarity * (1 - similarity)) ** 0.5

    def compare(frames):
        for frame in frames:
            x, y = (np.frombuffer(b"".join(frame[c]), np.uint8).reshape(-1, BANDS * ROWS) for c in ("x", "y"))
            yield frame.loc[(x == y).sum(axis=1) >= needed, ["a", "b"]]

    def side(node: str, name: str) -> DataFrame:
        return signatures.select(F.col("doc_id").alias(node), F.col("signature").alias(name))

    return pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").mapInPandas(compare, "a long, b long")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets reach the similarity."""

    def confirm(frames):
        for frame in frames:
            keep = []
            for x, y in zip(frame["set_a"], frame["set_b"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield frame.loc[keep, ["a", "b"]]

    left = sets.join(pairs.select(F.col("a").alias("doc_id")), "doc_id", "left_semi").select(
        F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    return stored(pairs.join(right, "b").join(left, "a").select("a", "b", "set_a", "set_b")
                  .mapInPandas(confirm, "a long, b long"))


def joining_links(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between the asking and the other documents of a block that join different groups.

    Common shingles are counted by matrix products over the shingles that occur more than once. Of all
    links found, one per merger is returned, so the result never outgrows the block.
    """
    sets = [np.frombuffer(x, np.uint64) for x in block["shingles"]]
    sizes = np.array([len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.cumsum(times > 1) - 1
    doc = np.repeat(np.arange(len(sets)), sizes)[times[column] > 1]
    column = rank[column[times[column] > 1]]
    order = np.argsort(column, kind="stable")
    doc, column = doc[order], column[order]
    asks = block["asks"].to_numpy(bool)
    common = np.zeros((asks.sum(), (~asks).sum()), np.float32)
    for low in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[doc[part], column[part] - low] = 1
        common += has[asks] @ has[~asks].T
    alike = 100 * common >= percent * (sizes[asks][:, None] + sizes[~asks] - common)
    group, ids = block["group"].to_numpy(), block["id"].to_numpy()
    found = []
    while True:
        left, right = group[asks], group[~asks]
        joins = alike & (left[:, None] != right)
        at = np.flatnonzero(joins.any(axis=1))
        if not len(at):
            return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
        for i, j in zip(at.tolist(), joins[at].argmax(axis=1).tolist()):
            x, y = group[asks][i], group[~asks][j]
            if x != y:
                found.append((ids[asks][i], ids[~asks][j]))
                group = np.where(group == max(x, y), min(x, y), group)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles are ``percent`` % alike or more.

    Reads ``doc_id`` (distinct) and ``text``; other columns are ignored. A-Z count as a-z.
    Returns ``doc_id, n_shingles, component_id`` (the smallest ``doc_id`` that links lead to,
    itself included) and ``kept`` (one document per component). Null and empty texts have
    no shingles and link with nothing. Rows without ``doc_id`` are left out.
    Links are confirmed on full sets, so none is wrong; a pair at exactly ``percent`` % is missed with a
    chance of about one in 30,000, a closer one more rarely.
    """
    signed = stored(sign_documents(docs, words))
    classes = stored(signed.filter("n_shingles > 0").groupBy("same").agg(
        F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first"))
        .select("same", F.col("first.doc_id").alias("id"), F.col("first.n_shingles").alias("n"), "first.bands"))
    rows = classes.select("id", "n", F.explode("bands").alias("bucket"))
    # Small tables of ids are stored before they meet texts or sets: Spark then knows their size, and
    # broadcasts them where they are small enough instead of shuffling the texts.
    shared = stored(rows.groupBy("bucket").agg(F.count("*").alias("size"), F.min("id").alias("leader"), F.min_by("n", "id").alias("n_leader"))
                    .filter("size > 1"))
    members = stored(rows.join(shared, "bucket"))
    ids = stored(members.select(F.col("id").alias("doc_id")).distinct())

    def collect_sets(frames):
        for part in text_blocks(frames):
            sets, starts = shingle_sets(TextBatch(part["text"], lower=True), words)
            yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "shingles": [
                sets[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])]})

    sets = stored(identified(docs).join(ids, "doc_id", "left_semi")
                  .mapInPandas(collect_sets, "doc_id long, shingles binary"))

    signatures = stored(signed.select("doc_id", "signature").join(ids, "doc_id", "left_semi"))

    def near(pairs: DataFrame) -> DataFrame:
        return _confirm(stored(_promising(pairs, signatures, percent)), sets, percent)

    def alike(x: str, y: str):
        """Sets of too different sizes can't reach the similarity."""
        return F.least(x, y) * 100 >= F.greatest(x, y) * percent

    led = members.filter((F.col("id") != F.col("leader")) & alike("n", "n_leader"))
    links = near(led.select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct())

    found = connected_components(links)
    groups = stored(members.join(found, members["id"] == found["node"], "left").select(
        "bucket", "id", "n", "size", F.coalesce("component", "id").alias("group")))
    main = groups.groupBy("bucket", "group").count().groupBy("bucket").agg(
        F.max(F.struct("count", "group")).alias("main"), F.count("*").alias("groups"),
        F.sum("count").alias("members")).filter("groups > 1")
    main = main.select("bucket", F.col("main.group").alias("main"), (F.col("members") - F.col("main.count")).alias("apart"))
    groups = stored(groups.join(main, "bucket"))
    apart = groups.filter("group <> main")

    few = F.col("size") <= LARGE_BUCKET
    asking = apart.filter(few).select("bucket", F.col("id").alias("x"), F.col("n").alias("n_x"), F.col("group").alias("group_x"))
    pairs = asking.join(groups.filter(few), "bucket").filter("group <> group_x and (group = main or id < x)").filter(
        alike("n", "n_x")).select(F.least("id", "x").alias("a"), F.greatest("id", "x").alias("b")).distinct()

    def blocks(rows: DataFrame, asks: bool) -> DataFrame:
        """Each row with every block of the other side; blocks are dealt out by a hash of the id."""
        count = {True: F.ceil(F.col("apart") / BLOCK), False: F.ceil(F.col("size") / BLOCK)}
        own = F.pmod(F.xxhash64("id"), count[asks])
        other = F.explode(F.sequence(F.lit(0).cast("long"), count[not asks] - 1))
        return rows.filter(~few).select("bucket", "id", "group", F.lit(asks).alias("asks"), own.alias("own"), other.alias("other")).select(
            "bucket", "id", "group", "asks", F.col("own" if asks else "other").alias("left"), F.col("other" if asks else "own").alias("right"))

    large = stored(blocks(apart, True).unionByName(blocks(groups, False))).join(
        sets.withColumnRenamed("doc_id", "id"), "id")
    joined = large.groupBy("bucket", "left", "right").applyInPandas(
        lambda block: joining_links(block, percent), "a long, b long")
    links = links.unionByName(near(pairs)).unionByName(stored(joined))

    found = connected_components(links)
    placed = classes.join(found, classes["id"] == found["node"], "left").select(
        "same", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return signed.drop("bands", "signature").join(placed, "same", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
