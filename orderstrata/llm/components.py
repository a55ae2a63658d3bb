"""Connected components of a link table, without gathering the links anywhere."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstrata.llm.storage import stored


def spanning_forest(frames):
    """Union-find over the links `a, b` of all frames: each node with the smallest one it reaches."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for frame in frames:
        for a, b in zip(frame["a"].tolist(), frame["b"].tolist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    links = pd.DataFrame({"a": nodes, "b": [root(x) for x in nodes]}, dtype="int64")
    yield links[links["a"] != links["b"]]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node with a link.

    ``links`` has the columns ``a`` and ``b`` (long, never null); repeated links, both
    directions and self-links do no harm, though a node with only a self-link is left out.
    Union-find first reduces every partition to a forest. Then each node hands its
    larger and its smaller neighbours to its smallest one in turn, until all are linked with it directly; the
    number of passes grows with the logarithm of the longest chain. A node with
    very many neighbours is reduced by aggregates and joins only.
    """
    forest = stored(links.select("a", "b").mapInPandas(spanning_forest, "a long, b long").distinct())
    while not _settled(forest):
        both = forest.unionByName(forest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = stored(larger.distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = smaller.filter("a <> b").unionByName(least.select("a", F.col("least").alias("b")))
        forest = stored(smaller.distinct())
    return forest.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _settled(forest: DataFrame) -> bool:
    """Whether every node has one link only, to a node that has none itself."""
    ends = forest.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("end")).select("end.*")
    open_nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1 and up > 0")
    return open_nodes.agg(F.count("*")).first()[0] == 0
