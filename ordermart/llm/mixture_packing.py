"""Packing documents into fixed-length training sequences with a steady mixture of sources.

Every source has a queue of its documents' tokens. Deficit round-robin serves the queues: in
each round a queue's deficit grows by its share of a sequence, and the queue sends as many
whole quanta as its deficit covers; the rest is carried to the next round. What all queues have
sent by the end of a round follows from the round's number alone, so every task knows the
deficits at its first token and packs on from there. The stream of sent tokens is cut every
``length`` tokens, so only the last sequence has padding.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.storage import small_batches, stored, text_bytes
from ordermart.llm.token_ids import CACHE_BYTES, encoder, slices

#: Sources with at least this part of the text (so at most this many) have their own queue. The
#: others share some queues by a hash of their name.
OWN_QUEUES, SHARED_QUEUES = 512, 16
#: A shared queue is served in so many turns, over which each of its sources is spread evenly.
TURNS = 64
GOLDEN = 0.6180339887498949


class Schedule:
    """Where each token of each queue lies in the stream of all sent tokens."""

    def __init__(self, totals: np.ndarray, shares: np.ndarray, length: int, quantum: int):
        self.totals, self.quantum = totals.astype(np.int64), quantum
        self.rate = shares * length / quantum  # quanta that a round adds to each deficit

    def sent(self, rounds: np.ndarray, queue=slice(None)) -> np.ndarray:
        """Tokens that each queue (or one queue for each round) has sent before these rounds."""
        rate, totals = self.rate[queue], self.totals[queue]
        served = rounds[:, None] * rate if isinstance(queue, slice) else rounds * rate
        return np.minimum(np.floor(served).astype(np.int64) * self.quantum, totals)

    def positions(self, queue: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Stream positions of the tokens at ``start`` of each ``queue``."""
        turn = np.ceil((start // self.quantum + 1) / self.rate[queue]).astype(np.int64) - 1
        turn = np.maximum(turn, 0)
        for _ in range(2):  # the division may be off by one round
            turn -= (self.sent(turn, queue) > start) & (turn > 0)
            turn += self.sent(turn + 1, queue) <= start
        out = np.empty(len(start), np.int64)
        columns = np.arange(len(self.totals))
        step = max(1, (1 << 20) // len(columns))
        for at in range(0, len(start), step):
            part = slice(at, at + step)
            before, after = self.sent(turn[part]), self.sent(turn[part] + 1)
            earlier = columns < queue[part, None]
            own = before[np.arange(len(before)), queue[part]]
            out[part] = np.where(earlier, after, before).sum(axis=1) + start[part] - own
        return out


def pieces(schedule: Schedule, queue: np.ndarray, first: np.ndarray, size: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut documents (``size`` tokens from position ``first`` of their queue) into pieces that
    lie together in one sequence: document's row, start in the document, tokens, stream position."""
    quantum = schedule.quantum
    counts = (first + size - 1) // quantum - first // quantum + 1
    doc = np.repeat(np.arange(len(size)), counts)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = np.maximum((first[doc] // quantum + nth) * quantum, first[doc])
    end = np.minimum((first[doc] // quantum + nth + 1) * quantum, first[doc] + size[doc])
    place = schedule.positions(queue[doc], begin)
    joined = np.zeros(len(doc), bool)
    joined[1:] = (doc[1:] == doc[:-1]) & (place[1:] == place[:-1] + (end - begin)[:-1])
    heads = np.flatnonzero(~joined)
    doc, begin, place = doc[heads], begin[heads], place[heads]
    end = end[np.append(heads[1:], len(joined)) - 1] if len(heads) else end
    spans = (place + end - begin - 1) // length - place // length + 1
    row = np.repeat(np.arange(len(doc)), spans)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(spans) - spans, spans)
    low = np.maximum((place[row] // length + nth) * length, place[row])
    high = np.minimum((place[row] // length + nth + 1) * length, (place + end - begin)[row])
    return doc[row], begin[row] - first[doc[row]] + low - place[row], high - low, low


def queue_tokens(docs: DataFrame, tokenizer_path: str, end_id: int, cache_bytes: int) -> DataFrame:
    """Encode ``docs`` and note each document's place in its queue and turn within the writing task."""
    small_batches(docs.sparkSession)
    counts = stored(docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    own = {row["source"]: at for at, row in enumerate(  # at most OWN_QUEUES rows
        counts.where(F.col("n") * OWN_QUEUES >= total).orderBy(F.desc("n"), "source").collect())}
    end = np.array([end_id], "<u4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, used, met = TaskContext.get().partitionId(), {}, {}
        for batch in batches:
            texts, sources = batch.column("bytes").to_pylist(), batch.column("source").to_pylist()
            for a, b in slices([len(t) for t in texts], 1 << 22):
                ids = [e + end for e in encoder(tokenizer_path, cache_bytes).encode(texts[a:b])]
                queues, turns, starts = [], [], []
                for source, tokens in zip(sources[a:b], ids):
                    queue, turn = own.get(source), 0
                    if queue is None:
                        name = crc32((source or "").encode())
                        queue = OWN_QUEUES + name % SHARED_QUEUES
                        # Steps of the golden ratio leave no turn out for long, wherever a task begins.
                        met[source] = met.get(source, (name * GOLDEN + part * GOLDEN ** 2) % 1) + GOLDEN
                        turn = int(met[source] % 1 * TURNS)
                    queues.append(queue)
                    turns.append(turn)
                    starts.append(used.get((queue, turn), 0))
                    used[queue, turn] = starts[-1] + len(tokens) // 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b], pa.array([part] * (b - a), pa.int32()), pa.array(queues, pa.int32()),
                     pa.array(turns, pa.int32()), pa.array(starts, pa.int64()), pa.array([len(e) // 4 for e in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "part", "queue", "turn", "start", "n_tokens", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), text_bytes().alias("bytes"))
    return stored(rows.mapInArrow(encoded, "doc_id long, part int, queue int, turn int, start long, n_tokens long, ids binary"))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 2048, quantum: int = 512,
                   weights: Mapping[int, float] | None = None, cache_bytes: int = CACHE_BYTES) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, source, text) into sequences of ``length`` tokens.

    Returns a row for each piece: doc_id, start (its document's ids before it), length,
    doc_tokens, sequence_id, offset (in the sequence, without gaps) and ids (little-endian
    unsigned 32-bit). A NULL or empty text is the end id alone; repeated rows are packed each;
    a NULL source has a queue like any other. The target mixture is the corpus's own, unless
    ``weights`` gives queues (numbered by falling size) other shares; a queue that runs dry
    leaves its share to the rest. Small sources share queues and lie evenly spread in them.

    A larger ``quantum`` keeps more of a document together, a smaller one keeps the mixture closer
    within each sequence. ``cache_bytes`` bounds the memory for known words in each worker.
    """
    tokens = queue_tokens(docs, tokenizer_path, end_id, cache_bytes)
    parts = tokens.groupBy("queue", "turn", "part").agg(F.sum("n_tokens").alias("here"))
    earlier = Window.partitionBy("queue").orderBy("turn", "part").rowsBetween(Window.unboundedPreceding, -1)
    # Stored, so that the planner knows its size: a row for each queue, turn and writing task.
    bases = stored(parts.select("queue", "turn", "part", F.coalesce(F.sum("here").over(earlier), F.lit(0)).alias("base")))
    totals = {r["queue"]: r["n"] for r in parts.groupBy("queue").agg(F.sum("here").alias("n")).collect()}  # a row for each queue
    queues = sorted(totals)
    sizes = np.array([totals[q] for q in queues], np.int64)
    shares = np.array([(weights or totals).get(q, 0) for q in queues], float)
    shares = np.maximum(shares, shares.sum() * 1e-6) if len(shares) else shares
    schedule = Schedule(sizes, shares / shares.sum(), length, quantum)
    index = np.full(OWN_QUEUES + SHARED_QUEUES, -1)
    index[queues] = np.arange(len(queues))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for a, b in slices(whole.column("n_tokens").to_pylist(), 1 << 20):
                batch = whole.slice(a, b - a)
                size = batch.column("n_tokens").to_numpy()
                first = batch.column("start").to_numpy() + batch.column("base").to_numpy()
                doc, start, count, place = pieces(schedule, index[batch.column("queue").to_numpy()], first, size, length)
                ids = batch.column("ids").to_pylist()
                cut = [ids[d][4 * s:4 * (s + n)] for d, s, n in zip(doc.tolist(), start.tolist(), count.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(count), pa.array(size[doc]),
                     pa.array(place // length), pa.array(place % length), pa.array(cut, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return tokens.join(bases, ["queue", "turn", "part"]).mapInArrow(
        packed, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
