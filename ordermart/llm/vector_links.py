"""Near-duplicate vectors by random-hyperplane hashing, exact cosines and connected components.

The signs of a vector's products with random directions form its bucket in each of several
tables. The number of tables follows from the number of signs, so that a pair at the threshold
shares a bucket with a probability of at least ``recall``; closer pairs do so more often. All
pairs of a bucket are verified, and a pair counts in the first table whose bucket it shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.components import local_roots, smallest_member
from ordermart.llm.storage import stored

#: Vectors that a bucket should hold on average, and those that one task compares at most with
#: as many others. A larger bucket is cut into blocks, and each pair of blocks is one task's.
BUCKET, BLOCK = 1 << 11, 1 << 12


def plan_tables(count: int, threshold: float, recall: float) -> tuple[int, int]:
    """Signs for each table, and tables, for ``count`` vectors."""
    bits = min(30, max(3, int(np.ceil(np.log2(max(count, 1) / BUCKET)))))
    same = (1 - np.arccos(threshold) / np.pi) ** bits
    return bits, int(np.ceil(np.log(1 - recall) / np.log(1 - same)))


def linked_vectors(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.9999, seed: int = 7) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id and kept.

    Vectors with a cosine of at least ``threshold`` are linked; n_links counts the other vectors
    linked directly, copies included, and component_id is the smallest vec_id reachable. kept is
    true where that is the row's own. A vector that is NULL, empty or all zero, or that has a
    NULL or non-finite component, links with nothing; neither do vectors of different lengths.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = stored(vectors.select("vec_id", F.when(usable, F.col("embedding").cast("array<double>")).alias("v")))
    distinct = (rows.where("v IS NOT NULL").groupBy("v").agg(F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("copies"))
                .withColumn("node", F.monotonically_increasing_id()))
    distinct = stored(distinct)
    bits, tables = plan_tables(distinct.count(), threshold, recall)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions: dict[int, np.ndarray] = {}
        for whole in batches:
            sizes = np.array([len(v) for v in whole.column("v")])
            for size in np.unique(sizes):
                batch = whole.take(pa.array(np.flatnonzero(sizes == size)))
                values = batch.column("v").flatten().to_numpy().reshape(-1, size)
                values = values / np.abs(values).max(axis=1, keepdims=True)
                if size not in directions:
                    directions[size] = np.random.default_rng([seed, size]).standard_normal((size, bits * tables))
                signs = (values @ directions[size] > 0).reshape(-1, tables, bits)
                keys = (signs @ (1 << np.arange(bits))).astype("<i4")
                unit = values / np.linalg.norm(values, axis=1, keepdims=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), batch.column("copies"), pa.array(np.full(len(unit), size, np.int32)),
                     pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, tables, dtype=np.int32)), pa.array(keys.ravel())),
                     pa.array([u.tobytes() for u in unit], pa.binary())], names=["node", "copies", "size", "keys", "unit"])

    points = stored(distinct.select("node", "copies", "v").mapInArrow(
        hashed, "node long, copies long, size int, keys array<int>, unit binary"))
    places = points.select("node", "copies", "size", "keys", "unit", F.posexplode("keys").alias("t", "key"))
    bucket = ["t", "key", "size"]
    large = places.groupBy(*bucket).count().where(F.col("count") > BLOCK).select(
        *bucket, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    dealt = places.join(large, bucket, "left").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        *bucket, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "copies", "keys", "unit")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        t, i, j = (int(block[c].iat[0]) for c in ("t", "i", "j"))
        units = np.frombuffer(b"".join(block["unit"]), np.float64).reshape(len(block), -1)
        earlier = np.stack(block["keys"].to_numpy())[:, :t]
        own, copies = block["own"].to_numpy(), block["copies"].to_numpy(np.int64)
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        links, ends = np.zeros(len(block), np.int64), [np.zeros((2, 0), np.int64)]
        for at in range(0, len(left), 512):
            a, b = np.nonzero(units[left[at:at + 512]] @ units[right].T >= threshold)
            a, b = left[at + a], right[b]
            new = a < b if i == j else np.ones(len(a), bool)
            a, b = a[new], b[new]
            for first in range(0, len(a), 1 << 18):
                x, y = a[first:first + (1 << 18)], b[first:first + (1 << 18)]
                first_met = ~(earlier[x] == earlier[y]).any(axis=1)
                x, y = x[first_met], y[first_met]
                links += np.bincount(x, copies[y], len(block)).astype(np.int64) + np.bincount(y, copies[x], len(block)).astype(np.int64)
                # A star for each component so far takes the place of its links.
                root = local_roots(len(block), *np.concatenate([*ends, np.stack([x, y])], axis=1))
                moved = np.flatnonzero(root != np.arange(len(block)))
                ends = [np.stack([moved, root[moved]])]
        a, b = ends[0]
        root = np.arange(len(block))
        root[a] = b
        node, some = block["node"].to_numpy(), np.flatnonzero(links)
        return pd.DataFrame({"a": node[some], "b": node[root[some]], "links": links[some]})

    found = stored(dealt.groupBy(*bucket, "i", "j").applyInPandas(compare, "a long, b long, links long"))
    named = smallest_member(distinct.select("node", "least"), found.select("a", "b"), "least")
    counted = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    result = distinct.join(named.select("node", "component_id"), "node").join(counted, "node", "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.join(result, "v", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"))
