"""Connected components of a large graph, without ever holding one component in a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import stored


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each of ``size`` nodes' component under the links (a, b)."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (a, b):
            np.minimum.at(new, root[end], least)
            np.minimum.at(new, end, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def component_roots(links: DataFrame) -> DataFrame:
    """For links (a, b) of long node ids: a row (node, root) for every node that has a link to
    another, where root is the smallest node of its component.

    Links are rewired in rounds: every node's larger neighbours are linked to its smallest one,
    then its smaller neighbours likewise. The links of a component become a star around its
    smallest node in a number of rounds that grows with the logarithm of its size. Each round
    groups with partial minima and joins, so a node with very many links is not gathered.
    """
    def toward_least(directed: DataFrame, larger_only: bool) -> DataFrame:
        least = directed.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        wired = directed.join(least, "a")
        if larger_only:
            return wired.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return wired.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least")).where("a > b")

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = stored(stars)
    before = state(stars)
    while before[0]:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = stored(toward_least(toward_least(both, True).distinct(), False).distinct())
        now = state(stars)
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        stars.select("b", "b").distinct())


def smallest_member(nodes: DataFrame, links: DataFrame, value: str) -> DataFrame:
    """``nodes`` (node, ``value``, ...) with component_id: the least ``value`` in the component."""
    roots = stored(component_roots(links))
    linked = nodes.select("node", value).join(roots, "node")
    least = linked.groupBy("root").agg(F.min(value).alias("_least"))
    named = roots.join(least, "root").select("node", "_least")
    return nodes.join(named, "node", "left").withColumn("component_id", F.coalesce("_least", value)).drop("_least")
