"""Splitting a corpus into shards of nearly equal bytes that keep equal texts together.

Texts are ordered by a 64-bit hash; all rows with one hash are an atomic group. The smallest
capacity is sought for which walking along the groups and opening a shard whenever the next
group does not fit needs no more than the wanted number of shards. The search starts from the
sizes of hash ranges. Only ranges in which some cut can still fall are split further, down to
single groups, so the driver sees a bounded table and the result is that of a search over all
groups.
"""

from __future__ import annotations

import bisect
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ordermart.llm.storage import fresh_name, new_folder, stored

#: Each search round splits an open hash range into this many (as a power of two).
FIRST_BITS, NEXT_BITS = 14, 8

Range = tuple[int, int, int, int]  # first hash, bits below, bytes, number of hashes (1: a single group)


def group_hash() -> Column:
    """A non-negative 63-bit hash of the text; NULL counts as a text of its own."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit("")), F.col("text").isNull()), 1)


def row_bytes() -> Column:
    """UTF-8 bytes of the text (NULL: none) plus one."""
    return F.coalesce(F.octet_length("text").cast("long"), F.lit(0)) + 1


def shard_end(ends: Sequence[int], start: int, capacity: int, divisible: Sequence[bool] = ()) -> int:
    """Where a shard that starts at byte ``start`` ends if it takes as much as fits. ``ends`` are
    the running sums of sizes, from 0; a divisible size may be cut anywhere."""
    at = bisect.bisect_right(ends, start + capacity) - 1
    return start + capacity if divisible and at < len(ends) - 1 and divisible[at] else ends[at]


def smallest_capacity(ends: Sequence[int], shards: int, divisible: Sequence[bool] = ()) -> int:
    """The least capacity with which shards that take as much as fits need at most ``shards``."""
    low, high = -(-ends[-1] // shards), max(ends[-1], 1)
    while low < high:
        middle, start = (low + high) // 2, 0
        for _ in range(shards):
            start = shard_end(ends, start, middle, divisible)
        low, high = (low, middle) if start == ends[-1] else (middle + 1, high)
    return low


def even_cuts(ends: Sequence[int], capacity: int, shards: int) -> list[int]:
    """First positions of shards 1, 2, ...: no shard exceeds ``capacity``, and each takes an even
    part of what is left, so that one large group doesn't leave other shards empty."""
    needed = [0] * len(ends)  # shards that the groups from here on need
    for at in range(len(ends) - 2, -1, -1):
        needed[at] = 1 + needed[bisect.bisect_right(ends, ends[at] + capacity) - 1]
    cuts, first = [], 0
    for left in range(shards - 1, 0, -1):
        aim = ends[first] + (ends[-1] - ends[first]) / (left + 1)
        at = bisect.bisect_left(ends, aim)
        at -= at > first + 1 and ends[at] - aim > aim - ends[at - 1]
        at = min(at, bisect.bisect_right(ends, ends[first] + capacity) - 1)
        while needed[at] > left:
            at += 1
        cuts.append(at)
        first = at
    return cuts


def open_ranges(ranges: Sequence[Range], shards: int) -> set[int]:
    """Positions of those ranges of several groups in which a cut may still fall."""
    ends = [0, *accumulate(r[2] for r in ranges)]
    several = [r[3] > 1 for r in ranges]
    # The least capacity lies between what ranges that can be cut anywhere need, and what
    # ranges that can't be cut need. Each shard's end lies between those of two such walks.
    low, high = smallest_capacity(ends, shards, several), smallest_capacity(ends, shards)
    found, first, last = set(), 0, 0
    for _ in range(shards):
        first, last = shard_end(ends, first, low), shard_end(ends, last, high, several)
        found.update(i for i in range(bisect.bisect_right(ends, first) - 1, bisect.bisect_left(ends, last)) if several[i])
    return found


def balanced_cuts(docs: DataFrame, shards: int) -> list[int]:
    """The hashes at which shards 1, 2, ... begin."""
    rows = docs.select(group_hash().alias("h"), row_bytes().alias("size"))

    def measured(part: DataFrame, below: int) -> list[Range]:
        least = F.shiftright("h", below)
        found = part.groupBy(least.alias("range")).agg(F.sum("size").alias("size"), F.min("h").alias("a"), F.max("h").alias("b"))
        return [(r["range"] << below, below, r["size"], 1 if r["a"] == r["b"] else 2) for r in found.orderBy("range").collect()]

    below = 63 - FIRST_BITS
    ranges = measured(rows, below)
    while wanted := open_ranges(ranges, shards):
        inside = F.lit(False)
        for bits in {ranges[i][1] for i in wanted}:
            inside = inside | F.shiftright("h", bits).isin([ranges[i][0] >> bits for i in wanted if ranges[i][1] == bits])
        below = max(0, min(ranges[i][1] for i in wanted) - NEXT_BITS)
        ranges = sorted([r for i, r in enumerate(ranges) if i not in wanted] + measured(rows.where(inside), below))
    ends = [0, *accumulate(r[2] for r in ranges)]
    cuts = even_cuts(ends, smallest_capacity(ends, shards), shards)
    return [ranges[at][0] if at < len(ranges) else (1 << 63) - 1 for at in cuts]


def write_shards(docs: DataFrame, shards: int, path: str | None = None) -> DataFrame:
    """Write ``docs`` (any columns, among them text) as ``shards`` folders and read them back.

    The result has two more columns: shard (0 and up) and slot (a row's place in its shard,
    without gaps). Rows with equal texts share a shard, repeated rows stay, NULL texts are one
    group, and an empty table gives no rows. If ``docs`` has columns of these names, the new
    ones get underscores at their end.
    """
    spark = docs.sparkSession
    shard, slot, key = (fresh_name(docs, name) for name in ("shard", "slot", "_group"))
    cuts = F.array(*[F.lit(c).cast("long") for c in balanced_cuts(docs, shards)]).cast("array<long>")
    keyed = docs.withColumn(key, group_hash())
    path = path or new_folder(spark)
    order = [key] + [c for c in ("doc_id",) if c in docs.columns]
    (keyed.repartitionByRange(*order)  # a large group is dealt over several tasks by doc_id
     .withColumn(shard, F.size(F.filter(cuts, lambda c: c <= F.col(key))))
     .drop(key).write.partitionBy(shard).option("compression", "zstd").parquet(path))
    schema = StructType([*docs.schema.fields, StructField(shard, IntegerType())])
    written = spark.read.schema(schema).parquet(path)
    file, row, base = (fresh_name(written, name) for name in ("_file", "_row", "_base"))
    placed = written.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(row))
    files = placed.groupBy(shard, file).agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy(shard).orderBy(file).rowsBetween(Window.unboundedPreceding, -1)
    # Stored, so that the planner knows the size: one row for each file.
    bases = stored(files.select(file, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias(base)))
    return placed.join(bases, file).withColumn(slot, F.col(base) + F.col(row)).drop(file, row, base)
