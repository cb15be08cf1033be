"""Clusters of vectors around centroids, with whole numbers throughout.

Vectors are scaled and rounded down to whole numbers, so that distances, sums and centroids are
exact and the same on every cluster of machines. The nearest centroid is found by an equal-average
equal-variance search: centroids are sorted by the sum of their components, each vector looks
outward from its own sum, and whatever the sums or the deviations prove to be too far is passed
over without computing a distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import stored

#: Scaled components stay below this size, so that a squared distance fits 63 bits.
LARGEST = 1 << 27
#: Bounds from rounded square roots count only if they hold by this margin.
MARGIN = 1e-9


@dataclass
class Index:
    """Centroids sorted by the sum of their components."""
    number: np.ndarray
    points: np.ndarray
    sums: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> Index:
        order = np.argsort(centroids.sum(axis=1), kind="stable")
        points = centroids[order]
        return cls(order, points, points.sum(axis=1), spread(points))


def spread(points: np.ndarray) -> np.ndarray:
    """The length of each vector's difference from its own mean."""
    return np.linalg.norm(points - points.mean(axis=1, keepdims=True), axis=1)


def nearest(vectors: np.ndarray, index: Index) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid (the smallest of several) and its squared distance."""
    count, size = vectors.shape
    sums, spreads = vectors.sum(axis=1), spread(vectors)
    best = np.full(count, np.iinfo(np.int64).max)
    chosen = np.full(count, len(index.number))
    right = np.searchsorted(index.sums, sums)
    left = right - 1
    open_rows = np.arange(count)
    padded = np.concatenate([index.sums.astype(float), [np.inf, -np.inf]])  # beyond either end
    while len(open_rows):
        own = sums[open_rows]
        below, above = own - padded[left[open_rows]], padded[right[open_rows]] - own
        gap = np.minimum(below, above)
        # All centroids further out have sums that differ by as much or more.
        within = np.isfinite(gap) & (gap * gap / size * (1 - MARGIN) <= best[open_rows])
        open_rows, gap, lower = open_rows[within], gap[within], (below <= above)[within]
        at = np.where(lower, left[open_rows], right[open_rows])
        left[open_rows[lower]] -= 1
        right[open_rows[~lower]] += 1
        bound = gap * gap / size + (spreads[open_rows] - index.spread[at]) ** 2
        near = bound * (1 - MARGIN) - MARGIN <= best[open_rows]
        rows, at = open_rows[near], at[near]
        apart = vectors[rows] - index.points[at]
        distance = np.einsum("ij,ij->i", apart, apart)
        number = index.number[at]
        better = (distance < best[rows]) | ((distance == best[rows]) & (number < chosen[rows]))
        best[rows[better]], chosen[rows[better]] = distance[better], number[better]
        # Past the last centroid on the left the place -1 names the entry -inf, which is never nearer.
    return chosen, best


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """vec_id and the components times ``scale``, rounded down, as little-endian 32-bit integers."""
    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
            rows = np.floor(values * scale).astype("<i4").reshape(-1, size)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([r.tobytes() for r in rows], pa.binary())], names=["vec_id", "v"])

    limit = LARGEST // scale
    usable = (F.size("embedding") == size) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return stored(rows.where(usable).mapInArrow(scaled, "vec_id long, v binary"))


def matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("v").to_pylist()), "<i4").reshape(-1, size).astype(np.int64)


def moved(whole: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the rounded-down mean of its vectors; one without vectors stays."""
    size = centroids.shape[1]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, totals, counts = Index.of(centroids), np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors = matrix(batch, size)
            cluster, _ = nearest(vectors, index)
            order = np.argsort(cluster, kind="stable")
            held, first = np.unique(cluster[order], return_index=True)
            if len(held):
                totals[held] += np.add.reduceat(vectors[order], first, axis=0)
            counts += np.bincount(cluster, minlength=len(counts))
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held]), pa.array(totals[held].tolist(), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "total"])

    parts = whole.mapInArrow(summed, "cluster long, n long, total array<long>")
    # One row for each centroid comes to the driver.
    sums = [F.sum(F.col("total")[i]).alias(f"c{i}") for i in range(size)]
    new = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*sums).alias("total")).collect():
        new[row["cluster"]] = [total // row["n"] for total in row["total"]]
    return new


def clustered(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """Clusters of ``vectors`` (vec_id, embedding): a row for each with its cluster, squared
    distance, cluster_inertia and inertia (the distances of its cluster and of all, summed) and
    centroid (its whole components).

    The first centroids are the vectors whose ids, with ``seed``, have the smallest SHA-256 hashes. In each
    round every vector goes to its nearest centroid, and every centroid to the mean of its
    vectors. Left out are vectors with another number of components than ``size``, with missing or
    non-finite ones, or with any beyond ``LARGEST / scale``, whose distances no long could hold.
    Repeated rows count each; with fewer vectors than ``clusters``, each vector is a first centroid.
    """
    whole = whole_vectors(vectors, size, scale)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = whole.select(drawn.alias("drawn"), "v").orderBy("drawn", "v").limit(clusters).collect()  # one row for each centroid
    centroids = np.array([np.frombuffer(r["v"], "<i4") for r in first], np.int64).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(whole, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index.of(centroids)
        for batch in batches:
            cluster, distance = nearest(matrix(batch, size), index)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    rows = stored(whole.mapInArrow(assigned, "vec_id long, cluster int, distance long"))
    inertia = {r["cluster"]: r["inertia"] for r in rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    table = vectors.sparkSession.createDataFrame(
        [(at, inertia[at], sum(inertia.values()), centroids[at].tolist()) for at in sorted(inertia)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return rows.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def digest(centroid: str = "centroid"):
    """The SHA-256 of a centroid's components, as decimal integers joined by commas."""
    return F.sha2(F.array_join(F.col(centroid).cast("array<string>"), ",").cast("binary"), 256)
