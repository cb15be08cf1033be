"""Fill-in-middle training texts: a part from the middle of a text moves to its end.

A text is cut between lines into prefix, middle and suffix, which are put in a new order with a mark
before each. Texts never travel whole: they are sent as pieces of some lines, keyed by document and
place in the output, and sorted by them within partitions. So a task streams through a document
of any length, and another sort of the same pieces, without another shuffle, restores the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import small_batches, text_bytes
from ordermart.llm.token_ids import slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}  # with their order in the text
#: Bytes of text in a piece. Lines stay whole, unless one alone is longer.
PIECE_BYTES = 1 << 16

ABOUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long"
PIECES = f"row long, place int, piece binary, {ABOUT}"
RESTORING = f"row long, part int, place int, piece binary, {ABOUT}, output_sha256 string"
DIGESTS = f"{ABOUT}, output_sha256 string, restored_sha256 string"


def line_end(text: bytes, lines: int) -> int:
    """Where the first ``lines`` lines of a text end."""
    at = 0
    for _ in range(lines):
        at = text.find(b"\n", at) + 1
        if not at:
            return len(text)
    return at


def arranged(doc_id: int | None, text: bytes, rate: int, suffix_first: int, seed: int) -> tuple[tuple, list[bytes]]:
    """What is to be known of a text (n, form, prefix_chars, middle_chars), and its parts in output order."""
    n = text.count(b"\n") + (text[-1:] not in (b"", b"\n"))
    drawn = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[at:at + 8], 16) for at in range(0, 32, 8)]
    if not text or any(mark in text for mark in MARKS) or h[2] % 100 >= rate:
        return (n, "plain", None, None), [text]
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    first = line_end(text, low)
    last = first + line_end(text[first:], high - low)
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    about = (len(prefix.decode()), len(middle.decode()))
    if h[3] % 100 < suffix_first:
        return (n, "spm", *about), [SUFFIX + suffix, PREFIX + prefix, MIDDLE + middle]
    return (n, "psm", *about), [PREFIX + prefix, SUFFIX + suffix, MIDDLE + middle]


def line_chunks(part: bytes, most: int = PIECE_BYTES) -> Iterator[bytes]:
    """``part`` in chunks of whole lines of up to ``most`` bytes; only a longer line is cut."""
    at = 0
    while len(part) - at > most:
        end = part.rfind(b"\n", at, at + most) + 1 or at + most
        yield part[at:end]
        at = end
    yield part[at:]


def batch_of(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
    names, types = zip(*[field.split() for field in schema.split(", ")])
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], names=list(names))


def output_pieces(docs: DataFrame, rate: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """The fill-in-middle texts of ``docs`` (doc_id, text) as pieces, sorted by ``row`` (one number for each
    row of ``docs``) and ``place`` within partitions, with all pieces of a text in one partition.

    Of 100 texts, ``rate`` are rearranged, and of these ``suffix_first`` have the suffix before the prefix
    (form "spm", else "psm"). Texts that are NULL, empty or hold one of the marks stay as they are (form
    "plain"). The first piece of each text also says what is to be known of it; prefix_chars and
    middle_chars are NULL in plain ones. Repeated rows have pieces each. A NULL doc_id draws like any other.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            texts = whole.column("text").to_pylist()
            for a, b in slices([len(t) for t in texts], 1 << 22):
                rows = []
                for row, doc_id, text in zip(whole.column("row")[a:b].to_pylist(), whole.column("doc_id")[a:b].to_pylist(), texts[a:b]):
                    about, parts = arranged(doc_id, text, rate, suffix_first, seed)
                    known = (doc_id, *about)
                    for place, piece in enumerate(p for part in parts for p in line_chunks(part)):
                        rows.append((row, place, piece, *known))
                        known = (None,) * 5
                yield batch_of(rows, PIECES)

    small_batches(docs.sparkSession)
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    return numbered.mapInArrow(cut, PIECES).repartition("row").sortWithinPartitions("row", "place")


def output_texts(pieces: DataFrame) -> DataFrame:
    """The whole fill-in-middle texts: doc_id, n (lines), form, prefix_chars, middle_chars, text."""
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        known: tuple | None = None
        for batch in batches:
            done = []
            for place, piece, *about in zip(*[batch.column(c).to_pylist() for c in ("place", "piece", *names)]):
                if place == 0:
                    if known is not None:
                        done.append((*known, b"".join(held).decode()))
                    held, known = [], tuple(about)
                held.append(piece)
            yield batch_of(done, f"{ABOUT}, text string")
        if known is not None:
            yield batch_of([(*known, b"".join(held).decode())], f"{ABOUT}, text string")

    names = [field.split()[0] for field in ABOUT.split(", ")]
    return pieces.mapInArrow(joined, f"{ABOUT}, text string")


def with_output_digests(pieces: DataFrame) -> DataFrame:
    """Digest each text's output, and give every piece its part of the original text by the marks.

    Each text gets one more, empty piece at its end, with what is known of it and the digest.
    """
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = (None,) * 6
        current, known, running, part = None, None, None, 0
        for batch in batches:
            rows = []
            for row, place, piece, *about in zip(*[c.to_pylist() for c in batch.columns]):
                if place == 0:
                    if known is not None:
                        rows.append((current, 3, 0, b"", *known, running.hexdigest()))
                    current, known, running, part = row, about, sha256(), 0
                running.update(piece)
                if known[2] != "plain" and piece[:3] in MARKS:
                    part, piece = MARKS[piece[:3]], piece[3:]
                rows.append((row, part, place, piece, *nothing))
            yield batch_of(rows, RESTORING)
        if known is not None:
            yield batch_of([(current, 3, 0, b"", *known, running.hexdigest())], RESTORING)

    return pieces.mapInArrow(digested, RESTORING)


def round_trip_digests(pieces: DataFrame) -> DataFrame:
    """A row for each text of ``output_pieces``: doc_id, n, form, prefix_chars, middle_chars, output_sha256,
    and restored_sha256, the digest of the text as restored from the output."""
    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running = sha256()
        for batch in batches:
            done = []
            for _, part, _, piece, *about in zip(*[c.to_pylist() for c in batch.columns]):
                running.update(piece)
                if part == 3:
                    done.append((*about, running.hexdigest()))
                    running = sha256()
            yield batch_of(done, DIGESTS)

    # The pieces of a text already lie in one partition, so this sort needs no shuffle.
    return with_output_digests(pieces).sortWithinPartitions("row", "part", "place").mapInArrow(restored, DIGESTS)
