"""Encoding texts into the pieces of a SentencePiece model, and decoding them.

The segmentation is the one with the highest total score among all that cover the text. A
Viterbi search finds it while the text streams by: it holds back-pointers for as many
characters as the longest piece has, and as soon as all surviving paths go through one boundary,
the ids before it are final. Memory is bounded by the stretch between two such boundaries, not
by the text.

A piece's score is the logarithm of its probability under Zipf's law, by its place in the model's
list, since such lists are sorted by frequency but a byte-pair model has no probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import text_bytes
from ordermart.llm.token_ids import packed

SPACE = "▁"
#: Words whose ids a worker keeps, up to a length.
KNOWN_WORDS, KNOWN_LENGTH = 400_000, 40

LATIN, OTHER = "A-Za-zÀ-ÖØ-öø-ɏ", f"[^A-Za-zÀ-ÖØ-öø-ɏ{SPACE}\n]"
WORD = f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+"
#: Ways to cut a text into words, the finest first. It cuts a last sign, such as a comma, off a word of letters, but no
#: longer run of signs: of several ways to write "%%%" at one price, the choice would then no longer be that of the whole word.
CUTS = [re.compile(pattern).findall for pattern in (f"{SPACE}*[{LATIN}]+(?={OTHER}(?:[{SPACE}\n]|\\Z))|{WORD}", WORD)]


class KnownWords(dict):
    """The ids of each word, as bytes; a word that is missing is searched when it is looked up."""

    def __init__(self, search: Callable[[str], bytes]):
        super().__init__()
        self.search, self.older = search, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.search(word)
        if len(word) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_WORDS // 2:
                # Words that are met again move over from the older half; the others go with it.
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class PieceModel:
    """The pieces of a model file with their scores."""

    def __init__(self, path: str):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(count)]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in range(count) if model.is_byte(i)}
        usual = [i for i in range(count) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        spread = np.log(np.arange(1, len(usual) + 1)) + np.log(np.sum(1 / np.arange(1, len(usual) + 1)))
        self.score = {self.pieces[i]: (-float(s), i) for i, s in zip(usual, spread)}
        self.longest = max(map(len, self.score), default=1)
        #: All pieces by their characters from the last one on, so that a search backwards stops where no piece can follow.
        #: Each place holds a piece's score and id (-1 for none), and the places before it.
        self.ends: dict[str, list] = {}
        for p, scored in self.score.items():
            before = self.ends
            for char in reversed(p):
                place = before.setdefault(char, [0.0, -1, {}])
                before = place[2]
            place[:2] = scored
        #: A character without a piece is written as its bytes, at a price below any piece's.
        self.byte_score = -2 * float(spread[-1]) if usual else -1.0
        self.text = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for value, i in self.bytes.items():
            self.text[i] = bytes([value])
        self.known = KnownWords(self._ids)
        # Where no piece goes on over a cut, all paths meet there, and words can be searched alone.
        self.words = next((words for words in CUTS if all(len(words(p)) == 1 for p in self.score)), None)

    def search(self, text: str) -> Iterator[list[int]]:
        """The ids of a text in runs, each given out as soon as it is final."""
        base, due, last_char, byte_score = 0, 4 * self.longest, self.ends.get, self.byte_score  # base: the last final boundary
        best, starts, pieces = [0.0], [0], [-1]  # of the best path to each boundary from there on
        for end, char in enumerate(text, 1):
            top = best[-1] + (byte_score if char < "\x80" else byte_score * len(char.encode()))
            start = choice = end - 1
            piece, place = -1, last_char(char)
            while place:
                cost, found, before = place
                if found >= 0:
                    score = best[start - base] + cost
                    if score > top:
                        top, choice, piece = score, start, found
                if start == base or not before:
                    break
                start -= 1
                place = before.get(text[start])
            best.append(top)
            starts.append(choice)
            pieces.append(piece)
            if end - base >= due:
                # Later pieces start at one of the last boundaries: do the paths to them meet?
                alive = set(range(end - self.longest + 1, end + 1))
                while len(alive) > 1:
                    last = max(alive)
                    alive.remove(last)
                    alive.add(starts[last - base])
                meet = alive.pop() - base
                if meet:
                    yield self._trace(text, base, starts, pieces, base + meet)
                    best = [b - best[meet] for b in best[meet:]]
                    starts, pieces, base = starts[meet:], pieces[meet:], base + meet
                due = end - base + 4 * self.longest
        yield self._trace(text, base, starts, pieces, len(text))

    def _trace(self, text: str, base: int, starts: list[int], pieces: list[int], end: int) -> list[int]:
        ids: list[int] = []
        while end > base:
            start, piece = starts[end - base], pieces[end - base]
            ids += [piece] if piece >= 0 else [self.bytes[b] for b in reversed(text[start:end].encode())]
            end = start
        return ids[::-1]

    def _ids(self, text: str) -> bytes:
        return b"".join(map(packed, self.search(text)))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers. A text that isn't empty gets a space in front."""
        if not text:
            return b""
        marked = SPACE + text.replace(" ", SPACE)
        if self.words is None:
            return self._ids(marked)
        return b"".join(map(self.known.__getitem__, self.words(marked)))

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of ids."""
        return b"".join(map(self.text.__getitem__, ids.tolist()))[1:]


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id and ids (array of int) for every text of ``docs``; a NULL or empty text has no ids."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [model.encode(t.decode()) for t in part.column("bytes").to_pylist()]
                offsets = pa.array(np.cumsum([0, *[len(i) // 4 for i in ids]]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), "<i4")))], names=["doc_id", "ids"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_bytes().alias("bytes")).mapInArrow(encoded, f"doc_id {doc_type}, ids array<int>")


def with_round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """``encode_texts`` with two more columns: n_pieces, and same, whether the ids decode to the text."""
    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part.column("bytes").to_pylist()
                ids = [np.frombuffer(model.encode(t.decode()), "<i4") for t in texts]
                counts = [len(i) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), pa.array(np.concatenate(ids))),
                     pa.array(counts, pa.int64()), pa.array([model.decode(i) == t for i, t in zip(ids, texts)])],
                    names=["doc_id", "ids", "n_pieces", "same"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_bytes().alias("bytes")).mapInArrow(
        checked, f"doc_id {doc_type}, ids array<int>, n_pieces long, same boolean")


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids and the text that they stand for; no ids (also NULL) give an empty text."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = part.column("ids")
                texts = [model.decode(rows[i].values.to_numpy()).decode() if rows[i].is_valid else "" for i in range(len(rows))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), rows, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    doc_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", F.col("ids").cast("array<int>").alias("ids")).mapInArrow(decoded, f"doc_id {doc_type}, ids array<int>, text string")
