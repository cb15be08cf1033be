"""Token ids in patched frame-of-reference blocks.

Ids are cut into blocks of 128. A block stores its minimum and the ids' distances from it,
packed at the width that holds nine tenths of them. The high bits of the few larger ones go
to an exception list. Widths differ, so an index holds where each block starts.

A token table is a folder of Parquet files. A row is a segment: whole documents in order,
their ids packed together, and the number of ids before it in the same part. A part is what one
task writes. Spark commits the files, so a repeated task leaves no second copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.storage import stored, text_bytes
from ordermart.llm.token_ids import encoder, slices

BLOCK = 128
#: Ids of a block that the packed width must hold: nine tenths.
HELD = BLOCK * 9 // 10
#: Bytes of text that go into one segment; a longer document is a segment of its own.
SEGMENT_BYTES = 1 << 20

SEGMENTS = ("part int, before long, n_ids long, doc_ids array<long>, doc_tokens array<long>, minima binary, "
            "widths binary, block_starts binary, packed binary, exception_at binary, exception_high binary")


def pack(ids: np.ndarray) -> dict[str, bytes]:
    """The packed form of unsigned 32-bit ids: one entry for each binary column of a segment."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    padded[:len(ids)] = ids
    values = padded.reshape(blocks, BLOCK)
    minima = values.min(axis=1) if blocks else np.zeros(0, np.uint32)
    above = values - minima[:, None]
    held = np.partition(above, HELD - 1, axis=1)[:, HELD - 1] if blocks else minima
    widths = np.ceil(np.log2(held + 1.0)).astype(np.uint8)
    high = (above.astype(np.uint64) >> widths[:, None].astype(np.uint64)).astype(np.uint32).ravel()
    outliers = np.flatnonzero(high)
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * 4)])
    packed = np.zeros(starts[-1], np.uint32)
    for width in map(int, np.unique(widths[widths > 0])):
        at = np.flatnonzero(widths == width)
        low = (above[at] & np.uint32((1 << width) - 1)).reshape(-1, 32, 4)
        words = np.zeros((len(at), width + 1, 4), np.uint32)
        for i in range(32):
            word, shift = divmod(i * width, 32)
            words[:, word] |= low[:, i] << np.uint32(shift)
            if shift + width > 32:
                words[:, word + 1] |= low[:, i] >> np.uint32(32 - shift)
        packed[starts[at][:, None] + np.arange(4 * width)] = words[:, :width].reshape(len(at), -1)
    return {"minima": minima.astype("<u4").tobytes(), "widths": widths.tobytes(),
            "block_starts": starts[:-1].astype("<u4").tobytes(), "packed": packed.astype("<u4").tobytes(),
            "exception_at": outliers.astype("<u4").tobytes(), "exception_high": high[outliers].astype("<u4").tobytes()}


def unpack(segment: dict[str, bytes], n_ids: int) -> np.ndarray:
    """The ids that ``pack`` was given."""
    read = {name: np.frombuffer(segment[name], "<u4")
            for name in ("minima", "block_starts", "packed", "exception_at", "exception_high")}
    widths = np.frombuffer(segment["widths"], np.uint8)
    above = np.zeros((len(widths), BLOCK), np.uint32)
    for width in map(int, np.unique(widths[widths > 0])):
        at = np.flatnonzero(widths == width)
        words = read["packed"][read["block_starts"][at].astype(np.int64)[:, None] + np.arange(4 * width)].reshape(-1, width, 4)
        low = np.empty((len(at), 32, 4), np.uint32)
        for i in range(32):
            word, shift = divmod(i * width, 32)
            low[:, i] = words[:, word] >> np.uint32(shift)
            if shift + width > 32:
                low[:, i] |= words[:, word + 1] << np.uint32(32 - shift)
        above[at] = (low & np.uint32((1 << width) - 1)).reshape(-1, BLOCK)
    at = read["exception_at"].astype(np.int64)
    shifted = read["exception_high"].astype(np.uint64) << widths[at // BLOCK].astype(np.uint64)
    above.reshape(-1)[at] |= shifted.astype(np.uint32)
    return (above + read["minima"][:, None]).reshape(-1)[:n_ids]


def write_token_table(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the ids to the folder ``path``.

    Documents lie in ascending doc_id order (NULL first); documents with the same doc_id all
    stay, in any order. A NULL or empty text is the end id alone.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids, texts = batch.column("doc_id"), batch.column("bytes").to_pylist()
            for first, last in slices([len(t) for t in texts], SEGMENT_BYTES):
                end = np.array([end_id], "<u4").tobytes()
                encoded = [ids + end for ids in encoder(tokenizer_path).encode(texts[first:last])]
                ids = np.frombuffer(b"".join(encoded), "<u4")
                row = {"part": part, "before": before, "n_ids": len(ids), "doc_ids": doc_ids[first:last].to_pylist(),
                       "doc_tokens": [len(e) // 4 for e in encoded]} | pack(ids)
                before += len(ids)
                yield pa.RecordBatch.from_pylist([row], schema=SEGMENT_SCHEMA)

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("bytes"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(segments, SEGMENTS).write.parquet(path))


SEGMENT_SCHEMA = pa.schema(
    [("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
     ("doc_tokens", pa.list_(pa.int64()))]
    + [(name, pa.binary()) for name in ("minima", "widths", "block_starts", "packed", "exception_at", "exception_high")])


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token table: doc_id, start (ids of all documents before it), n_tokens
    and ids (little-endian unsigned 32-bit)."""
    segments = spark.read.schema(SEGMENTS).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("here"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Stored, so that the planner knows its size: one row for each writing task.
    bases = stored(parts.select("part", F.coalesce(F.sum("here").over(earlier), F.lit(0)).alias("base")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids = unpack(row, row["n_ids"]).astype("<u4", copy=False).tobytes()
                counts = np.array(row["doc_tokens"], np.int64)
                starts = np.concatenate([[0], np.cumsum(counts)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["base"] + row["before"] + starts[:-1]), pa.array(counts),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(starts[:-1], starts[1:])], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return segments.join(bases, "part").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
