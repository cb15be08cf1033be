"""SimHash fingerprints of texts, and near-copies found with vantage-point trees.

Distinct fingerprints are the points of a metric space under the Hamming distance. A tree of
vantage points divides them by their distance to each vantage point. If two points differ by at
most ``reach`` bits, their distances to any third point differ by no more (the triangle
inequality), so a point only has to be compared in its own shard and in those whose boundary
lies within reach. The top of the tree deals points to shards, and each shard divides its own
points in the same way down to small leaves, in which all are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.components import local_roots, smallest_member
from ordermart.llm.storage import fresh_name, small_batches, stored, text_bytes

#: Distinct fingerprints that a shard holds on average. The top of the tree is fitted on
#: SAMPLE of them for each shard; every fingerprint is then dealt and compared.
SHARD_POINTS, SAMPLE = 1 << 14, 32
LEAF = 512


def fingerprint(text: bytes, words: int, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles: a bit is set if it is in over half the hashes."""
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    first = np.append(0, ends[:-1] + 1)
    count = max(1, len(parts) - words + 1)
    last = ends[words - 1:] if len(parts) >= words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 14):
        hashes = np.array([digest(joined[a:b], seed) for a, b in zip(first[at:at + (1 << 14)].tolist(), last[at:at + (1 << 14)].tolist())], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > count, bitorder="little").view("<i8")[0])


def fingerprint_column(words: int) -> Column:
    """The SimHash of the column text as a long; a NULL text or one without words has 0."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return of(text_bytes())


def distance(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count(points ^ other)


def divide(points: np.ndarray, home: np.ndarray, vantage: np.uint64, radius: int, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the points to compare within ``radius`` of ``vantage`` and beyond it, each
    with a flag for those at home there. Others only visit, because a point at home may be in
    reach. A pair at home on either side of the boundary meets outside."""
    far = distance(points, vantage).astype(np.int16)
    near = np.flatnonzero(np.where(home, far <= radius, far <= radius + reach))
    out = np.flatnonzero(far > radius - reach)
    return near, home[near], out, home[out] & (far[out] > radius)


def radius_of(far: np.ndarray) -> int | None:
    """The distance that splits points most evenly into two non-empty sides, if there is one."""
    counts = np.cumsum(np.bincount(far))
    usable = np.flatnonzero((counts > 0) & (counts < len(far)))
    return int(usable[np.abs(counts[usable] * 2 - len(far)).argmin()]) if len(usable) else None


def close_pairs(points: np.ndarray, home: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of positions within ``reach`` bits of which one at least is at home."""
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    todo = [(np.arange(len(points)), home)]
    while todo:
        at, own = todo.pop()
        here = at[own]
        if not len(here) or len(at) < 2:
            continue
        radius = None
        if len(at) > LEAF:
            vantage = points[here[len(here) // 2]]
            radius = radius_of(distance(points[here], vantage))
        if radius is None:
            for first in range(0, len(here), 1 << 10):
                block = here[first:first + (1 << 10)]
                a, b = np.nonzero(distance(points[block][:, None], points[at][None, :]) <= reach)
                found_a.append(block[a])
                found_b.append(at[b])
            continue
        near, near_own, out, out_own = divide(points[at], own, vantage, radius, reach)
        todo += [(at[near], near_own), (at[out], out_own)]
    a, b = np.concatenate(found_a), np.concatenate(found_b)
    return a[a != b], b[a != b]


def top_tree(sample: np.ndarray, depth: int) -> list[tuple[np.uint64, int] | None]:
    """Vantage points and radii of ``depth`` levels, level by level; None where points can't be divided."""
    tree, level = [], [sample]
    for _ in range(depth):
        below = []
        for points in level:
            radius = radius_of(distance(points, points[len(points) // 2])) if len(points) > 1 else None
            if radius is None:
                tree.append(None)
                below += [points, points[:0]]
                continue
            vantage = points[len(points) // 2]
            tree.append((vantage, radius))
            far = distance(points, vantage)
            below += [points[far <= radius], points[far > radius]]
        level = below
    return tree


def linked_fingerprints(prints: DataFrame, reach: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column node) that connect everything within
    ``reach`` bits. Each shard only returns a star for each of its components."""
    count = prints.count()
    shards = 1 << max(0, int(np.ceil(np.log2(max(count, 1) / SHARD_POINTS))))
    sample = prints.orderBy(F.xxhash64("node"), "node").limit(SAMPLE * shards).toPandas()["node"].to_numpy(np.int64)
    tree = top_tree(sample.view(np.uint64), int(np.log2(shards)))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch["node"].to_numpy(np.int64).view(np.uint64)
            level = [(np.arange(len(points)), np.ones(len(points), bool))]
            node = 0
            while len(level) < shards:
                below = []
                for at, own in level:
                    if tree[node] is None:
                        below += [(at, own), (at[:0], own[:0])]
                    else:
                        near, near_own, out, out_own = divide(points[at], own, *tree[node], reach)
                        below += [(at[near], near_own), (at[out], out_own)]
                    node += 1
                level = below
            for shard, (at, own) in enumerate(level):
                if len(at):
                    yield pd.DataFrame({"shard": shard, "node": points[at].view(np.int64), "home": own})

    def links(shard: pd.DataFrame) -> pd.DataFrame:
        points = shard["node"].to_numpy(np.int64)
        a, b = close_pairs(points.view(np.uint64), shard["home"].to_numpy(bool), reach)
        root = local_roots(len(points), a, b)
        moved = np.flatnonzero(root != np.arange(len(points)))
        return pd.DataFrame({"a": points[moved], "b": points[root[moved]]})

    return prints.mapInPandas(deal, "shard int, node long, home boolean").groupBy("shard").applyInPandas(links, "a long, b long")


def near_copies(docs: DataFrame, words: int = 3, reach: int = 2) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most ``reach`` bits.

    Takes doc_id and text; returns doc_id, fingerprint (16 lower-case hex digits) and
    component_id, the smallest doc_id of the group. Repeated rows stay. A text without words
    (also NULL) has fingerprint zero and links like any other. A NULL doc_id is never the
    smallest unless its group has no other.
    """
    small_batches(docs.sparkSession)
    prints = stored(docs.select("doc_id", fingerprint_column(words).alias("node")))
    points = stored(prints.groupBy("node").agg(F.min("doc_id").alias("least")))
    named = smallest_member(points, linked_fingerprints(points.select("node"), reach), "least")
    return prints.join(named.select("node", "component_id"), "node").select(
        "doc_id", F.lpad(F.lower(F.hex("node")), 16, "0").alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, words: int = 3, reach: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near-copies: a row with the smallest doc_id.

    Among rows that share that doc_id, the one with the smallest fingerprint stays, or any one
    of equal rows. All columns are kept.
    """
    node, row, best = (fresh_name(docs, name) for name in ("_node", "_row", "_best"))
    small_batches(docs.sparkSession)
    kept = stored(docs.withColumn(node, fingerprint_column(words)).withColumn(row, F.monotonically_increasing_id()))
    points = stored(kept.groupBy(F.col(node).alias("node")).agg(F.min(F.struct(
        F.col("doc_id").isNull(), "doc_id", F.col(row))).alias("first")))
    links = linked_fingerprints(points.select("node"), reach)
    named = smallest_member(points, links, "first")
    chosen = named.where("first = component_id").select(F.col("first")[row].alias(best))
    return kept.join(chosen, F.col(row) == F.col(best), "left_semi").select(*docs.columns)
