"""Whiten embeddings: rotate them onto their main components and scale each to variance one.

Entries become integers first, so the covariance is exact, and with it the rank and the number of
equal eigenvalues. Spark sums the products of all distinct vectors; what leaves the executors
is one matrix of the vectors' width, whatever the number of rows.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstrata.llm.characteristic_polynomial import (
    GUARD_BITS, coefficient_bits, combine_residues, nth_root, null_vector, polynomial_modulo, primes_below, roots_above)
from orderstrata.llm.storage import stored

STEPS = 64  # an entry c becomes floor(STEPS * c)
LARGEST = float(1 << 40)  # entries beyond can't be summed exactly
EXACT = 1 << 53  # whole numbers up to this one are exact in double precision
WIDTHS = ("<i1", "<i2", "<i4", "<i8")


def _matrices(frames, column: str):
    """The usable vectors of each frame, one matrix per length, with the positions of its rows."""
    for frame in frames:
        vectors = frame[column]
        length = vectors.map(lambda v: -1 if v is None else len(v)).to_numpy()
        for width in np.unique(length[length > 0]).tolist():
            at = np.flatnonzero(length == width)
            matrix = np.stack(vectors.iloc[at].to_numpy()).astype(np.float64)
            usable = (np.abs(matrix) <= LARGEST).all(axis=1)  # false for missing entries as well
            if usable.any():
                yield frame.iloc[at[usable]], np.floor(STEPS * matrix[usable]).astype(np.int64)


def _packed(rows: np.ndarray) -> list[bytes]:
    """Each row in the narrowest whole numbers that hold it; equal rows have equal bytes."""
    largest = np.maximum(rows, -rows - 1).max(axis=1)
    kind = np.searchsorted([1 << 7, 1 << 15, 1 << 31], largest, side="right")
    out = np.empty(len(rows), object)
    for k in np.unique(kind).tolist():
        at = np.flatnonzero(kind == k)
        out[at] = [bytes([k]) + row.tobytes() for row in rows[at].astype(WIDTHS[k])]
    return out.tolist()


def _unpacked(frames):
    """Matrices of whole numbers, one per frame and width."""
    for frame in frames:
        rows = [np.frombuffer(v, WIDTHS[v[0]], offset=1) for v in frame["vector"]]
        width = np.array([len(r) for r in rows])
        for w in np.unique(width).tolist():
            yield np.stack([rows[k] for k in np.flatnonzero(width == w)]).astype(np.int64)


def _products(x: np.ndarray) -> np.ndarray:
    """Exact sums of all products of two columns."""
    largest = max(int(np.abs(x).max()), 1)
    rows = EXACT // largest ** 2
    if rows == 0:
        return x.T.astype(object) @ x.astype(object)
    total = np.zeros((x.shape[1],) * 2, object)
    for k in range(0, len(x), rows):
        part = x[k:k + rows].astype(np.float64)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def _sum_products(frames):
    """Per width, the sums of products of this partition's vectors, each with a one at its end."""
    total: dict[int, np.ndarray] = {}
    for x in _unpacked(frames):
        products = _products(np.hstack([x, np.ones((len(x), 1), np.int64)]))
        total[x.shape[1]] = total.get(x.shape[1], 0) + products
    for width, products in total.items():
        i, j = np.triu_indices(width + 1)
        yield pd.DataFrame({"width": width, "i": i, "j": j, "total": [Decimal(v) for v in products[i, j]]})


def _by_key(rows, size: int, dtype) -> np.ndarray:
    matrix = np.zeros((size, size), dtype)
    for r in rows:
        matrix[r["i"], r["j"]] = matrix[r["j"], r["i"]] = int(r["total"]) if dtype is object else r["total"]
    return matrix


def fit_components(spark, scatter: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of an integer matrix and their unit eigenvectors, as rows.

    The characteristic polynomial is computed modulo many primes, which tasks share, and then put
    together. Tasks also share the components: each isolates its root and solves for its null space.
    """
    primes = primes_below(1 << 31, coefficient_bits(scatter))

    def reduce(frames):
        for frame in frames:
            if len(frame):
                yield pd.DataFrame({"prime": frame["prime"], "residues": list(
                    polynomial_modulo(scatter, frame["prime"].to_numpy()))})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    found = (spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
             .mapInPandas(reduce, "prime long, residues array<long>").collect())
    polynomial = combine_residues(np.array([r["residues"] for r in found]), [r["prime"] for r in found])
    rank = min(most, roots_above(polynomial, 0))
    bits = max(0, GUARD_BITS - sum(scatter.diagonal().tolist()).bit_length())

    def solve(frames):
        for frame in frames:
            for k in frame["id"].tolist():
                root = nth_root(polynomial, k, bits)
                shifted = scatter << bits
                shifted[np.diag_indices(len(shifted))] -= root
                yield pd.DataFrame({"k": [k], "root": [root / (1 << bits)], "vector": [null_vector(shifted, k)]})

    rows = (spark.range(1, rank + 1, numPartitions=max(1, min(rank, tasks)))
            .mapInPandas(solve, "k long, root double, vector array<double>").collect())
    rows.sort(key=lambda r: r["k"])
    roots = np.array([r["root"] for r in rows])
    # Vectors of equal eigenvalues span their space but aren't orthogonal yet; the others stay as they are.
    vectors = np.linalg.qr(np.array([r["vector"] for r in rows]).T)[0].T if rows else np.zeros((0, len(scatter)))
    return roots, vectors


def whiten_embeddings(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Project every vector on the main components of all distinct ones, scaled to variance one.

    Reads ``vec_id`` and ``embedding``; other columns are ignored. An entry c counts as
    floor(64 c). Mean and covariance are those of the distinct vectors of whole numbers, so copies
    don't weigh more. Returns one row per vector and component, numbered from 1 by falling variance:

    - ``n``: distinct vectors; ``deviation``: the vector's squared distance to the mean, times n squared
      (exact, ``decimal(38,0)``)
    - ``whitened``: the scaled projection; ``explained``: the component's share of the whole variance
    - ``identity_error``: the largest entry of (covariance of ``whitened`` - identity), over the distinct vectors

    Left out are vectors that are null, empty, or hold a missing or non-finite entry or one beyond
    2**40, and those whose length is not the most frequent one (the longer one, if two are). Components
    without variance don't exist: equal vectors give no rows. Repeated rows and null ids are kept.
    """
    spark = vectors.sparkSession
    own = vectors.select("vec_id", "embedding")

    def pack(frames):
        for _, x in _matrices(frames, "embedding"):
            yield pd.DataFrame({"vector": _packed(x)})

    distinct = stored(own.select("embedding").mapInPandas(pack, "vector binary").distinct())
    sums = (distinct.mapInPandas(_sum_products, "width int, i int, j int, total decimal(38,0)")
            .groupBy("width", "i", "j").agg(F.sum("total").alias("total")))
    result = "vec_id long, deviation decimal(38,0), whitened array<double>"
    counts = sums.filter("i = width and j = width").orderBy(F.desc("total"), F.desc("width")).first()
    width, n = (counts["width"], int(counts["total"])) if counts else (0, 0)
    products = _by_key(sums.filter(F.col("width") == width).collect(), width + 1, object)
    total = products[:width, width]
    scatter = n * products[:width, :width] - np.outer(total, total)  # n squared times the covariance
    variance = sum(scatter.diagonal().tolist())
    roots, axes = fit_components(spark, scatter, components) if variance else (np.zeros(0), np.zeros((0, width)))
    scaled = (axes / np.sqrt(roots)[:, None]).T

    def centred(x: np.ndarray) -> np.ndarray:
        """n times the distance to the mean."""
        if n * int(np.abs(x).max()) + int(np.abs(total).max()) < 1 << 62:
            return n * x - total.astype(np.int64)
        return n * x.astype(object) - total

    def squares(away: np.ndarray) -> np.ndarray:
        if away.dtype != object and width * int(np.abs(away).max()) ** 2 < 1 << 62:
            return (away ** 2).sum(axis=1)
        return (away.astype(object) ** 2).sum(axis=1)

    def project(frames):
        for rows, x in _matrices(frames, "embedding"):
            if x.shape[1] == width:
                away = centred(x)
                yield pd.DataFrame({"vec_id": rows["vec_id"].astype("Int64"), "deviation": [Decimal(int(v)) for v in squares(away)],
                                    "whitened": list(away.astype(np.float64) @ scaled)})

    def check(frames):
        k = len(roots)
        moments = np.zeros((k + 1, k + 1))
        for x in _unpacked(frames):
            if x.shape[1] == width:
                z = np.hstack([centred(x).astype(np.float64) @ scaled, np.ones((len(x), 1))])
                moments += z.T @ z
        i, j = np.triu_indices(k + 1)
        yield pd.DataFrame({"i": i, "j": j, "total": moments[i, j]})

    error = 0.0
    if len(roots):
        moments = _by_key(distinct.mapInPandas(check, "i int, j int, total double").groupBy("i", "j")
                          .agg(F.sum("total").alias("total")).collect(), len(roots) + 1, np.float64) / n
        mean = moments[:-1, -1]
        error = float(np.abs(moments[:-1, :-1] - np.outer(mean, mean) - np.eye(len(roots))).max())
    shares = F.array(*[F.lit(r / variance) for r in roots.tolist()]).cast("array<double>")
    return own.mapInPandas(project, result).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"))
