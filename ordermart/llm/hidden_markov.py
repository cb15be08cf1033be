"""A hidden Markov language model over words.

Latent states emit words and the end of a text. The expected counts of Baum-Welch training are
summed over all partitions in each round. A text's probability is exact: a scaled forward
recursion sums over all state sequences.

Every word has a probability in each state. Those of frequent words are broadcast: a word is
frequent if it makes up at least 1 / FREQUENT of all tokens, so there are at most FREQUENT of them.
While the states are trained, all other words share one symbol. The last training pass also counts
in which states each of them occurs; these counts form a table that is joined to the texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import stored, text_bytes

FREQUENT = 1 << 18
STATES, ROUNDS = 8, 3
#: Distinct words that a task counts before it passes its counts on.
COUNTED = 1 << 18
#: Tokens whose forward probabilities a task holds at once; a longer text is held alone.
HELD = 1 << 19
#: Training cuts longer texts into stretches of so many tokens, which run side by side. What lies
#: before and behind each stretch is worked out first, so the cuts change no count.
STRETCH = 512
#: Tokens by whose weight a state's word shares are drawn to those of the corpus.
DRAWN = 200.0
#: The states in which a rare word lies are drawn to those of all rare words by so many tokens.
DRAWN_STATES = 2.0
#: Tasks pass their expected counts on in whole parts of so many to a token: the sums then don't
#: depend on the order of the tasks, and small counts take little space.
PARTS = 64
END = b""  # no word is empty


def held_out(doc_id: bytes, folds: int = 5, fold: int = 1) -> bool:
    """Whether a document is kept for testing: by the crc32 of its id as text (NULL: empty)."""
    return crc32(doc_id) % folds == fold


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    for batch in batches:
        for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("bytes").to_pylist()):
            if not held_out(doc_id):
                counts.update(text.lower().split())
                counts[END] += 1
                if len(counts) > COUNTED:
                    yield out()
                    counts.clear()
    if counts:
        yield out()


def by_place(ids: np.ndarray) -> bytes:
    """Numbers as all their lowest bytes, then all the next ones, and so on. Frequent words have small
    numbers, so most of the upper bytes are zero and take next to no space once compressed."""
    return ids.astype("<i4").view("u1").reshape(-1, 4).T.tobytes()


def from_places(held: bytes) -> np.ndarray:
    places = np.frombuffer(held, "u1").reshape(4, -1)
    ids = places[0].astype("<i4")
    for k in range(1, 4):
        if places[k].any():
            ids |= places[k].astype("<i4") << 8 * k
    return ids


def in_parts(counts: np.ndarray) -> np.ndarray:
    """Expected counts by state (columns) as whole PARTS of a token, one row for each state."""
    return np.rint(counts.T * PARTS).astype(np.int64)


class Model:
    """Start, transition and emission probabilities; the last symbol stands for all other words."""

    def __init__(self, start: np.ndarray, moves: np.ndarray, emits: np.ndarray):
        self.start, self.moves, self.emits = start, moves, emits

    @classmethod
    def fitted(cls, start: np.ndarray, moves: np.ndarray, emitted: np.ndarray, base: np.ndarray) -> Model:
        """From expected counts; emissions are drawn to the corpus's word shares by DRAWN tokens."""
        moves = moves + 0.1
        return cls((start + 1) / (start + 1).sum(), moves / moves.sum(axis=1, keepdims=True),
                   (emitted + DRAWN * base[:, None]) / (emitted.sum(axis=0) + DRAWN))

    def with_words(self, emits: np.ndarray) -> Model:
        """The model with a symbol for each row of ``emits`` in place of the last one."""
        return Model(self.start, self.moves, np.concatenate([self.emits[:-1], emits]))


def groups(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Texts by falling length, in groups that fill HELD tokens when padded to the first."""
    order, at = np.argsort(-sizes, kind="stable"), 0
    while at < len(order):
        most = max(1, HELD // int(sizes[order[at]]))
        yield order[at:at + most]
        at += most


def forward(model: Model, texts: list[np.ndarray], before: np.ndarray | None = None, keep: bool = False):
    """The log10 probability of each text (by falling length) and its state probabilities at the end;
    with ``keep`` also the scaled forward probabilities, their scales, the symbols by step and how
    many texts reach each step. ``before`` has each text's own start probabilities."""
    sizes = np.array([len(t) for t in texts])
    steps = int(sizes[0])
    inside = np.arange(steps)[:, None] < sizes
    symbols = np.zeros((steps, len(texts)), np.int32)
    symbols.T[inside.T] = np.concatenate(texts)
    active = inside.sum(axis=1)
    logs = np.zeros(len(texts))
    kept = np.zeros((steps if keep else 1, len(texts), len(model.start)))
    scales = np.ones((steps, len(texts)))
    state = np.broadcast_to(model.start, (len(texts), len(model.start))) if before is None else before
    last, ones = np.zeros((len(texts), len(model.start))), np.ones(len(model.start))
    for t in range(steps):
        n = active[t]
        last[n:len(state)] = state[n:]
        state = (state[:n] @ model.moves if t else state) * model.emits[symbols[t, :n]]
        scale = state @ ones
        state /= scale[:, None]
        scales[t, :n] = scale
        if keep:
            kept[t, :n] = state
    last[:len(state)] = state
    for first in range(0, steps, 1 << 12):
        logs += np.log10(scales[first:first + (1 << 12)]).sum(axis=0)
    return (logs, last, kept, scales, symbols, active) if keep else (logs, last)


def passages(model: Model, parts: list[np.ndarray]) -> np.ndarray:
    """For each stretch a matrix, up to a factor: the joint probability of its words and its last
    state (columns), given its first state (rows)."""
    k = len(model.start)
    logs, ends = np.zeros((len(parts), k)), np.zeros((len(parts), k, k))
    for group in groups(np.array([len(p) * k for p in parts])):
        found, last = forward(model, [parts[i] for i in group for _ in range(k)], np.tile(np.eye(k), (len(group), 1)))
        logs[group], ends[group] = found.reshape(-1, k), last.reshape(-1, k, k)
    return 10 ** (logs - logs.max(axis=1, keepdims=True))[:, :, None] * ends


def expected_counts(model: Model, texts: list[np.ndarray], start: np.ndarray, moves: np.ndarray, emitted: np.ndarray) -> None:
    """Add the texts' expected state and word counts (one Baum-Welch step) to the three arrays."""
    parts = [t[at:at + STRETCH] for t in texts for at in range(0, len(t), STRETCH)]
    spans = np.cumsum([0, *(-(-len(t) // STRETCH) for t in texts)])
    before, behind = np.tile(model.start, (len(parts), 1)), np.ones((len(parts), len(model.start)))
    opens = np.zeros(len(parts), bool)
    opens[spans[:-1]] = True
    cut = np.flatnonzero(~(opens & np.append(opens[1:], True)))
    through = dict(zip(cut.tolist(), passages(model, [parts[i] for i in cut])))
    for first, end in zip(spans[:-1].tolist(), spans[1:].tolist()):
        ends = {}
        for i in range(first, end - 1):
            ends[i] = before[i] @ through[i]
            ends[i] /= ends[i].sum()
            before[i + 1] = ends[i] @ model.moves
        for i in range(end - 2, first - 1, -1):
            ahead = model.moves * (through[i + 1] @ behind[i + 1])
            crossed = ends[i][:, None] * ahead
            moves += crossed / crossed.sum()
            behind[i] = ahead.sum(axis=1) / ahead.sum()
    for group in groups(np.array([len(p) for p in parts])):
        add_counts(model, [parts[i] for i in group], before[group], behind[group], opens[group], start, moves, emitted)


def add_counts(model: Model, parts: list[np.ndarray], before: np.ndarray, behind: np.ndarray, opens: np.ndarray,
               start: np.ndarray, moves: np.ndarray, emitted: np.ndarray) -> None:
    """The counts within a group of stretches, given the state probabilities before each, the
    weights of what lies behind it by last state, and whether it opens a text."""
    _, last, kept, scales, symbols, active = forward(model, parts, before, keep=True)
    behind = behind / (last * behind).sum(axis=1, keepdims=True)
    after = np.ones((0, len(model.start)))
    pairs = np.zeros_like(model.moves)
    for t in range(len(active) - 1, -1, -1):
        n, more = active[t], len(after)
        ahead = behind[:n].copy()
        if more:
            weighted = model.emits[symbols[t + 1, :more]] * after
            weighted /= scales[t + 1, :more, None]
            pairs += kept[t, :more].T @ weighted
            ahead[:more] = weighted @ model.moves.T
        kept[t, :n] *= ahead
        after = ahead
    moves += pairs * model.moves
    start += kept[0, opens].sum(axis=0)
    inside = np.arange(symbols.shape[1]) < active[:, None]
    used, shares = symbols[inside], kept[inside].T.copy()
    for k in range(len(model.start)):
        emitted[:, k] += np.bincount(used, shares[k], len(emitted))


def first_counts(texts: list[np.ndarray], base: np.ndarray, emitted: np.ndarray) -> None:
    """Word counts by first states: a text's state is given by the side of a few random planes on
    which its words lie, so texts with like words start in the same state."""
    planes = int(np.log2(emitted.shape[1]))
    weights = np.random.default_rng(11).standard_normal((len(base), planes))
    weights -= base @ weights
    used = np.concatenate(texts)
    starts = np.cumsum([0, *[len(t) for t in texts[:-1]]])
    side = np.add.reduceat(weights[used], starts, axis=0) > 0
    state = np.repeat(side @ (1 << np.arange(planes)), [len(t) for t in texts])
    emitted += np.bincount(used * emitted.shape[1] + state, minlength=emitted.size).reshape(emitted.shape)


def numbered(ids: list[np.ndarray], words: pa.ListArray, other: int, symbols: np.ndarray) -> list[np.ndarray]:
    """``ids`` whose values from ``other`` on, which number the text's own list in ``words``, number
    the ``symbols`` of all lists instead."""
    out, at = [], 0
    for text, size in zip(ids, words.value_lengths().to_pylist()):
        own = text >= other
        changed = text.copy()
        changed[own] = other + symbols[at:at + size][text[own] - other]
        out.append(changed)
        at += size
    return out


def score_texts(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Train on the documents of ``docs`` (doc_id, text) outside the test fold and score all.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability by smoothed word shares) and score (by the
    hidden Markov model). Letters A-Z count as lower case. A NULL or empty text is its end alone,
    repeated rows are scored each, and without training documents every token is unknown.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary").alias("id"), text_bytes().alias("bytes"))
    vocabulary = stored(texts.select("id", "bytes").mapInArrow(count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = vocabulary.where(F.col("n") * FREQUENT >= total).orderBy(F.desc("n"), "word").toPandas()  # FREQUENT rows at most
    words, counts = frequent["word"].map(bytes).tolist(), frequent["n"].to_numpy(np.int64)
    rare_total, rare_distinct = total - int(counts.sum()), distinct - len(words)
    spread = total + 0.5 * (distinct + 1)
    rare_spread = rare_total + 0.5 * (rare_distinct + 1)
    base = np.append((counts + 0.5) / spread, rare_spread / spread)
    other = len(words)
    spark = docs.sparkSession
    index = spark.sparkContext.broadcast(dict(zip(words, range(other))))
    shares = spark.sparkContext.broadcast(base)

    def symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("bytes").to_pylist()):
                found = text.lower().split()
                found.append(END)
                ids = np.fromiter((known.get(w, other) for w in found), "<i4", len(found))
                places, rare = np.flatnonzero(ids == other), {}
                ids[places] += np.fromiter((rare.setdefault(found[i], len(rare)) for i in places.tolist()), "<i4", len(places))
                rows.append((held_out(doc_id), len(found), by_place(ids), list(rare), np.bincount(ids[places] - other).tolist()))
            tested, sizes, ids, rare, times = zip(*rows) if rows else ((),) * 5
            offsets = pa.array(np.cumsum([0, *map(len, rare)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(tested, pa.bool_()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                 pa.ListArray.from_arrays(offsets, pa.array(list(chain.from_iterable(rare)), pa.binary())),
                 pa.ListArray.from_arrays(offsets, pa.array(list(chain.from_iterable(times)), pa.int64()))],
                names=["doc_id", "held_out", "n_tokens", "ids", "rare", "times"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    encoded = stored(texts.mapInArrow(symbols, f"doc_id {doc_type}, held_out boolean, n_tokens long, ids binary, rare array<binary>, times array<long>")
                     .withColumn("row", F.monotonically_increasing_id()))
    training = encoded.where("NOT held_out").select("ids", "rare")

    def gathered(model: Model | None, last: bool = False) -> tuple[Model, DataFrame, np.ndarray]:
        """The model after one pass over all training texts, in the ``last`` one with the state
        counts of each other word, and those of all other words together."""
        shared = spark.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start, moves, emitted = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((other + 1, STATES))
            for batch in batches:
                ids = [from_places(b) for b in batch.column("ids").to_pylist()]
                if not last:
                    ids = [np.minimum(i, other) for i in ids]
                    if shared.value is None:
                        first_counts(ids, shares.value, emitted)
                    else:
                        expected_counts(shared.value, ids, start, moves, emitted)
                    continue
                rare = batch.column("rare").flatten().dictionary_encode()
                word = np.asarray(rare.indices, dtype=np.int64)
                ids = numbered(ids, batch.column("rare"), other, word)
                size = len(rare.dictionary)
                counts = np.zeros((other + size, STATES))
                expected_counts(shared.value.with_words(np.repeat(shared.value.emits[other:], size, axis=0)), ids, start, moves, counts)
                emitted[:other] += counts[:other]
                emitted[other] += counts[other:].sum(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(size, other, np.int32)), rare.dictionary, *map(pa.array, in_parts(counts[other:]))],
                                                 names=["symbol", "word", *columns])
            seen = np.flatnonzero(emitted.any(axis=1))
            # Symbols below zero hold the start counts and the transitions from each state.
            symbol = np.concatenate([seen, [-1], -2 - np.arange(STATES)])
            values = np.concatenate([emitted[seen], start[None], moves])
            yield pa.RecordBatch.from_arrays([pa.array(symbol, pa.int32()), pa.nulls(len(symbol), pa.binary()), *map(pa.array, in_parts(values))],
                                             names=["symbol", "word", *columns])

        columns = [f"s{k}" for k in range(STATES)]
        found = training.mapInArrow(expect, "symbol int, word binary, " + ", ".join(f"{c} long" for c in columns)).groupBy("symbol", "word").agg(
            *[F.sum(c).alias(c) for c in columns])
        found = stored(found) if last else found
        sums = found.where("word IS NULL").toPandas()  # FREQUENT rows at most, and STATES + 2
        table = np.zeros((other + 1 + 1 + STATES, STATES))
        table[sums["symbol"].to_numpy()] = sums[columns].to_numpy() / PARTS
        emitted, start, moves = table[:other + 1], table[-1], table[-2:-2 - STATES:-1]
        if model is None:  # texts tend to stay in a state
            start, moves = emitted.sum(axis=0), np.diag(emitted.sum(axis=0)) * 0.9 + emitted.sum() * 0.1 / STATES ** 2
        return Model.fitted(start, moves, emitted, base), found.where("word IS NOT NULL"), emitted[other]

    model, by_state, in_state = gathered(None)
    for at in range(rounds):
        model, by_state, in_state = gathered(model, last=at == rounds - 1)
    final = spark.sparkContext.broadcast(model)

    # A rare word's share of each state's tokens is its share of the corpus, times the word's state
    # shares, over their mean. The state shares are kept in a byte each, all in one long.
    mean = (in_state + 1) / (in_state + 1).sum()
    places = range(STATES)

    def packed(shares_: list[Column]) -> Column:
        return reduce(Column.bitwiseOR, [F.shiftleft(F.greatest(F.rint(p * 255), F.lit(1)).cast("long"), 8 * k) for k, p in enumerate(shares_)])

    def one_byte(column: str, k: int) -> Column:
        return F.shiftrightunsigned(column, 8 * k).bitwiseAND(F.lit(255))

    known = stored(vocabulary.where(F.col("n") * FREQUENT < total).join(by_state, "word", "left").select("word", "n", packed(
        [(F.coalesce(F.col(f"s{k}") / PARTS, F.lit(0.0)) + DRAWN_STATES * float(mean[k])) / (F.col("n") + DRAWN_STATES) for k in places]).alias("states")))
    unseen = packed([F.lit(float(p)) for p in mean])
    sums = known.agg(*[F.coalesce(F.sum((F.col("n") + 0.5) * one_byte("states", k)), F.lit(0.0)) for k in places]).first()
    level = (np.array(sums) + 0.5 * np.maximum(np.rint(mean * 255), 1)) / rare_spread
    uses = encoded.select("row", F.posexplode(F.arrays_zip("rare", "times")).alias("at", "one")).select(
        "row", "at", F.col("one.rare").alias("word"), F.col("one.times").alias("times"))
    smoothed = F.coalesce("n", F.lit(0)) + 0.5
    rare = uses.join(known, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("known"),
        F.sum(F.col("times") * F.log10(smoothed)).alias("logs"),
        # Two lists of numbers, filled in the same order, take less space than one of pairs.
        F.collect_list("at").alias("at"), F.collect_list(F.coalesce("states", unseen)).alias("states")).withColumn(
        "words", F.sort_array(F.arrays_zip("at", "states")))
    columns = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs, model = np.log10(shares.value), final.value
        for batch in batches:
            ids = [from_places(b) for b in batch.column("ids").to_pylist()]
            words, rare_logs = batch.column("states"), batch.column("logs").to_numpy()
            emits = np.asarray(words.flatten(), dtype="<i8").view("u1").reshape(-1, STATES) / level * model.emits[other]
            ids = numbered(ids, words, other, np.arange(len(emits)))
            extended, scores = model.with_words(emits), np.zeros(len(ids))
            for group in groups(np.array([len(i) for i in ids])):
                scores[group] = forward(extended, [ids[i] for i in group])[0]
            frequent = [i[i < other] for i in ids]
            times = np.array([len(i) - len(f) for i, f in zip(ids, frequent)])
            base_scores = np.array([logs[i].sum() for i in frequent]) + rare_logs - times * np.log10(spread)
            scores += rare_logs - times * np.log10(rare_spread)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in columns[:3]], pa.array(np.array([len(i) for i in frequent]) + batch.column("known").to_numpy()),
                 pa.array(base_scores), pa.array(scores)], names=columns)

    return encoded.select("row", *columns[:3], "ids").join(rare, "row", "left").select(
        *columns[:3], "ids", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("known", "logs")],
        F.coalesce(F.col("words.states"), F.array().cast("array<long>")).alias("states")).mapInArrow(
        score, f"doc_id {doc_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double").select(
        *columns[:3], "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
