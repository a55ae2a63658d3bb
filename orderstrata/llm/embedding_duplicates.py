"""Near-duplicate embeddings: collisions on many one-dimensional projections, then exact cosines.

Two families of random directions are added in pairs, which gives four million projections.
Each vector takes part in the 25 on which it lies farthest out, where the sorted order is thin.
The window around its value there holds few strangers but most of its near neighbours. Pairs that
meet in enough windows are compared. All windows of a projection are in one task, which hands on
counts and a spanning forest of the links, never the pairs.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstrata.llm.components import connected_components, spanning_forest
from orderstrata.llm.storage import stored

FAMILY = 1024  # directions of a family; each counts once forwards and once backwards
LEADS = 5  # directions of each family on which a vector takes part
SCALE = 4096  # steps per unit of a projection, whose standard deviation is one
WINDOW = 2 * SCALE  # half the width of a window; pairs at cosine 0.93 differ by more once in 500 times
LOSS = 0.015  # the share of pairs at the cosine asked for that the collision count may cost
PART = 8192  # members of a projection that one task compares with as many others
PAIRS = 1 << 18  # pairs looked at together
SKETCH = "vec_id long, copies long, label {label}, size int, a array<int>, b array<int>, sketch binary"


@cache
def _directions(size: int) -> np.ndarray:
    """Both families, as small whole numbers, so that projections come out equal on any machine."""
    drawn = np.random.default_rng(size).normal(size=(2 * FAMILY, size))
    drawn /= np.abs(drawn).max(axis=1, keepdims=True)
    return np.rint(127 * drawn).astype(np.float32).T


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length, scaled to length one in double precision."""
    matrix = np.stack(vectors.to_numpy()).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def leads(small: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and values of the projections on which each vector lies farthest out.

    Both have one row per vector: ``LEADS`` ascending codes of the first family, then of the second.
    """
    directions = _directions(small.shape[1])
    values = small.astype(np.float32) @ directions
    length = np.linalg.norm(small.astype(np.float64), axis=1)[:, None] * np.linalg.norm(directions, axis=0)
    values = np.rint(values / length * (SCALE * np.sqrt(small.shape[1]))).astype(np.int32)
    codes, chosen = [], []
    for family in (values[:, :FAMILY], values[:, FAMILY:]):
        far = np.argpartition(-np.abs(family), LEADS, axis=1)[:, :LEADS]
        far.sort(axis=1)
        value = np.take_along_axis(family, far, axis=1)
        codes.append(2 * far + (value < 0))
        chosen.append(np.minimum(np.abs(value), 32767))
    return np.hstack(codes).astype(np.int16), np.hstack(chosen).astype(np.int16)


def collisions(codes: np.ndarray, values: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each pair x, y: on which of the projections of x their values share a window (25 flags)."""
    apart = []
    for family in (slice(0, LEADS), slice(LEADS, 2 * LEADS)):
        same = codes[x, family][:, :, None] == codes[y, family][:, None, :]
        difference = values[x, family].astype(np.int32)[:, :, None] - values[y, family].astype(np.int32)[:, None, :]
        apart.append(np.where(same, difference, 0).sum(axis=2) + np.where(same.any(axis=2), 0, 1 << 20))
    return (np.abs(apart[0][:, :, None] + apart[1][:, None, :]) <= WINDOW).reshape(len(x), -1)


@cache
def collisions_needed(size: int, cosine: float) -> int:
    """The largest count that all but ``LOSS`` of the colliding pairs at exactly this cosine reach."""
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(2, 4000, size))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y = cosine * x + np.sqrt(1 - cosine ** 2) * y / np.maximum(np.linalg.norm(y, axis=1, keepdims=True), 1e-9)
    codes, values = leads(_small(np.concatenate([x, y])))
    counts = collisions(codes, values, np.arange(4000), np.arange(4000, 8000)).sum(axis=1)
    needed = 1
    while (counts > needed).mean() >= (counts > 0).mean() - LOSS and (counts > needed).any():
        needed += 1
    return needed


def _small(units: np.ndarray) -> np.ndarray:
    """The vectors in steps of 1/127 of their largest entry."""
    return np.rint(127 * units / np.abs(units).max(axis=1, keepdims=True)).astype(np.int8)


def _sketch(frames):
    """Codes, their values, the vector in small steps and what this rounding costs, as one binary."""
    for frame in frames:
        for size, rows in frame.groupby("size"):
            units = unit_vectors(rows["embedding"])
            small = _small(units)
            codes, values = leads(small)
            rounded = small / np.linalg.norm(small.astype(np.float64), axis=1, keepdims=True)
            error = np.linalg.norm(units - rounded, axis=1, keepdims=True) * 1.0001 + 1e-6
            packed = np.hstack([np.ascontiguousarray(part).view(np.uint8) for part in (codes, values, error.astype("<f4"), small)])
            out = rows[["vec_id", "copies", "label", "size"]].copy()
            out["a"], out["b"] = list(codes[:, :LEADS].astype(np.int32)), list(codes[:, LEADS:].astype(np.int32))
            out["sketch"] = [row.tobytes() for row in packed]
            yield out


def _runs(frames, keys: list[str]):
    """Frames that hold whole runs of rows with equal keys; the rows come in the order of the keys."""
    held = []
    for frame in frames:
        if not len(frame):
            continue
        new = (frame[keys] != frame[keys].shift()).any(axis=1).to_numpy()
        new[0] = bool(held) and (held[-1][keys].iloc[-1] != frame[keys].iloc[0]).any()
        starts = np.flatnonzero(new)
        if len(starts):
            done = pd.concat([*held, frame.iloc[:starts[-1]]])
            held = [frame.iloc[starts[-1]:]]
            if len(done):
                yield done
        else:
            held.append(frame)
    if held:
        yield pd.concat(held)


def _compare(rows: pd.DataFrame, keys: list[str], cosine: float):
    """Links among the rows of each run: counts per vector, a forest, and pairs too close to call."""
    run = (rows[keys] != rows[keys].shift()).any(axis=1).to_numpy().cumsum()
    packed = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), -1)
    size = packed.shape[1] - 8 * LEADS - 4
    codes = packed[:, :4 * LEADS].copy().view("<i2")
    values = packed[:, 4 * LEADS:8 * LEADS].copy().view("<i2")
    error = packed[:, 8 * LEADS:8 * LEADS + 4].copy().view("<f4")[:, 0].astype(np.float64)
    small = packed[:, 8 * LEADS + 4:].view(np.int8).astype(np.float32)
    length = np.linalg.norm(small.astype(np.float64), axis=1)
    a, b = rows["cell"].to_numpy() // (2 * FAMILY), rows["cell"].to_numpy() % (2 * FAMILY)
    value = (np.where(codes[:, :LEADS] == a[:, None], values[:, :LEADS].astype(np.int64), 0).sum(axis=1)
             + np.where(codes[:, LEADS:] == b[:, None], values[:, LEADS:].astype(np.int64), 0).sum(axis=1))
    place = run.astype(np.int64) * (1 << 20) + value
    order = np.argsort(place, kind="stable")
    partners = np.searchsorted(place[order], place[order] + WINDOW, side="right") - np.arange(len(rows)) - 1
    ids, copies, part = (rows[c].to_numpy() for c in ("vec_id", "copies", "part"))
    between = (rows["low"] != rows["high"]).to_numpy()
    needed, done = collisions_needed(size, cosine), np.concatenate([[0], np.cumsum(partners)])
    for first in range(0, int(done[-1]), PAIRS):
        at = np.arange(first, min(first + PAIRS, int(done[-1])))
        left = np.searchsorted(done, at, side="right") - 1
        x, y = order[left], order[left + 1 + at - done[left]]
        chosen = (ids[x] != ids[y]) & ~(between[x] & (part[x] == part[y]))
        x, y = x[chosen], y[chosen]
        met = collisions(codes, values, x, y)
        # A pair meets in many windows; it is compared in the first one only.
        home = met.argmax(axis=1)
        rank = np.arange(len(x))
        here = (codes[x, home // LEADS] == a[x]) & (codes[x, LEADS + home % LEADS] == b[x])
        chosen = here & (met.sum(axis=1) >= needed)
        x, y = x[chosen], y[chosen]
        near = np.einsum("ij,ij->i", small[x], small[y]).astype(np.float64) / (length[x] * length[y])
        slack = error[x] + error[y] + error[x] * error[y]
        sure, open_ = near - slack >= cosine, np.abs(near - cosine) < slack
        i, j = x[sure], y[sure]
        counts = pd.DataFrame({"a": np.concatenate([ids[i], ids[j]]), "n": np.concatenate([copies[j], copies[i]])})
        yield counts.groupby("a", as_index=False)["n"].sum().assign(b=None, kind="count")
        for forest in spanning_forest([pd.DataFrame({"a": ids[i], "b": ids[j]})]):
            yield forest.assign(n=0, kind="link")
        i, j = x[open_], y[open_]
        yield pd.DataFrame({"a": np.concatenate([ids[i], ids[j]]), "b": np.concatenate([ids[j], ids[i]]),
                            "n": np.concatenate([copies[j], copies[i]]), "kind": "open"})


def _usable(embedding: str) -> Column:
    """Whether a vector has a direction: entries all finite, not all zero."""
    finite = F.forall(embedding, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    return finite & F.exists(embedding, lambda v: v != 0)


def embedding_duplicates(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is ``cosine`` or more.

    Reads ``vec_id`` (distinct), ``label`` and ``embedding``; other columns are ignored. Returns per
    row ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the smallest ``vec_id``
    that links lead to, itself included) and ``kept`` (one vector per component).

    Every link is checked in double precision. About 3 % of the pairs at exactly 0.93 never collide
    often enough and are missed, 1 % at 0.95 and fewer than 1 in 500 from 0.97 on. Exact copies are one
    vector with a count, so any number of them costs one comparison. Rows without a label, with vectors that
    are null, empty or all zero, or with a missing or non-finite entry link with nothing, nor do vectors of
    different lengths. Rows without ``vec_id`` are left out; repeated rows count as copies.
    """
    own = vectors.select("vec_id", "label", "embedding").filter("vec_id is not null")
    usable = own.filter("label is not null").filter(_usable("embedding"))
    hashed = usable.select("vec_id", "label", F.xxhash64(F.lit(1), "embedding").alias("h1"), F.xxhash64(F.lit(2), "embedding").alias("h2"))
    same = ["label", "h1", "h2"]
    classes = stored(hashed.groupBy(same).agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1"))
    copied = stored(hashed.join(classes, same).groupBy("vec_id").agg(F.min("first").alias("first"), F.max("copies").alias("copies")))

    alone = usable.join(copied, "vec_id", "left_anti").withColumn("copies", F.lit(1).cast("long"))
    firsts = usable.join(copied.filter("vec_id = first").select("vec_id", "copies"), "vec_id").dropDuplicates(["vec_id"])
    schema = SKETCH.format(label=own.schema["label"].dataType.simpleString())
    sketched = stored(alone.unionByName(firsts).withColumn("size", F.size("embedding")).mapInPandas(_sketch, schema))

    cells = sketched.withColumn("a", F.explode("a")).withColumn("b", F.explode("b")).select(
        "vec_id", "label", "size", (F.col("a") * (2 * FAMILY) + F.col("b")).alias("cell"))
    projection = ["label", "size", "cell"]
    shared = stored(cells.groupBy(projection).count().filter("count > 1"))
    members = stored(cells.join(shared, projection).select("vec_id", "cell", F.ceil(F.col("count") / PART).alias("parts")))
    # A projection with many members is cut into parts, and every two parts meet in a run of their own.
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    rows = sketched.select("vec_id", "copies", "label", "size", "sketch").join(members, "vec_id").select(
        "*", part.alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    rows = rows.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("parts", "other")
    keys = [*projection, "low", "high"]

    def compare(frames):
        for run in _runs(frames, keys):
            for _, alike in run.groupby("size", sort=False):
                yield from _compare(alike, keys, cosine)

    found = stored(rows.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(compare, "kind string, a long, b long, n long"))

    def confirm(frames):
        for frame in frames:
            if len(frame):
                exact = (unit_vectors(frame["left"]) * unit_vectors(frame["right"])).sum(axis=1) if len(set(
                    frame["left"].map(len))) == 1 else np.array([
                        (unit_vectors(frame["left"].iloc[[k]]) @ unit_vectors(frame["right"].iloc[[k]]).T).item() for k in range(len(frame))])
                yield frame.loc[exact >= cosine, ["a", "b", "n"]]

    ends = usable.select("vec_id", "embedding")
    close = found.filter("kind = 'open'").select("a", "b", "n")
    close = stored(close.join(ends.select(F.col("vec_id").alias("a"), F.col("embedding").alias("left")), "a")
                   .join(ends.select(F.col("vec_id").alias("b"), F.col("embedding").alias("right")), "b")
                   .mapInPandas(confirm, "a long, b long, n long"))
    counts = found.filter("kind = 'count'").select("a", "n").unionByName(close.select("a", "n")).groupBy("a").agg(F.sum("n").alias("n"))
    groups = connected_components(found.filter("kind = 'link'").select("a", "b").unionByName(close.select("a", "b")))

    node = F.coalesce("first", "vec_id")
    placed = own.select("vec_id").join(copied, "vec_id", "left").select("vec_id", "copies", node.alias("node"))
    placed = placed.join(counts.withColumnRenamed("a", "node"), "node", "left").join(groups, "node", "left")
    component = F.coalesce("component", "node")
    return placed.select(
        "vec_id", (F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
