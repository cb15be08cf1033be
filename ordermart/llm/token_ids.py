"""Token ids of whole texts with the tokenizers library."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache

#: Bytes of words and ids that one worker keeps. With less, rare words are encoded more often.
CACHE_BYTES = 192 << 20

#: Lower-case Latin letters with and without accents. None of them changes when a text is normalized.
LETTERS = "".join(c for c in map(chr, range(0x250)) if c.isalpha() and c == c.lower())
PLAIN = re.compile(f"[!-~{LETTERS}]+").fullmatch
RUNS = re.compile(f"[{LETTERS}]+|[^{LETTERS}]+").findall
#: The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, the others from U+0100 on.
PRINTED = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
BYTES = dict(zip([b for b in range(256) if b not in PRINTED], range(256, 512)))


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """The ids of each word, as bytes; a word that is missing is encoded when it is looked up."""

    def __init__(self, encode: Callable[[bytes], bytes], older: Mapping[bytes, bytes]):
        super().__init__()
        self.encode, self.older, self.held = encode, older, 0

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
        self[word] = ids
        self.held += len(word) + len(ids) + 130
        return ids


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens.

    A tokenizer that lower-cases and drops white space encodes every word alone, so such a
    tokenizer sees each distinct word once and the ids of a text are joined from its words'.
    In a word of Latin letters and ASCII signs the tokenizer also cuts wherever letters begin or end
    (an apostrophe may bind them), so runs of letters are looked up alone, in its byte-level vocabulary.
    Any other tokenizer gets the whole texts.
    """

    def __init__(self, path: str, cache_bytes: int = CACHE_BYTES):
        self.cache_bytes = cache_bytes
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokens = self.tokenizer.model.tokenize
        self.by_word = (self._ids([" \t\n\r\x0b\x0c"]) == [b""]
                        and self._ids(["One two.3x-"]) == [b"".join(self._ids(["one", "two", ".3", "x", "-"]))]
                        and self._ids(["voilà", "größe"]) == [self._letters("voilà"), self._letters("größe")])
        self.known = WordIds(self._word, {})

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [packed(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _letters(self, run: str) -> bytes:
        coded = run if run.isascii() else run.encode().decode("latin-1").translate(BYTES)
        return packed([t.id for t in self.tokens(coded)])

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if text.islower() and "'" not in text and "<" not in text and PLAIN(text):
            if text.isalpha():
                return self._letters(text)
            return b"".join([self.known[run.encode()] for run in RUNS(text)])
        return self._ids([text])[0]

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text, as bytes."""
        if not self.by_word:
            return self._ids([t.decode() for t in texts])
        if self.known.held > self.cache_bytes // 2:
            # Words that are met again move over from the older half; the others go with it.
            self.known = WordIds(self._word, dict(self.known))
        look = self.known.__getitem__
        # The spelling of a special token counts, so texts that may hold one keep their case.
        return [b"".join(map(look, (t if b"<|" in t else t.lower()).split())) for t in texts]


@lru_cache(maxsize=2)
def encoder(path: str, cache_bytes: int = CACHE_BYTES) -> TextEncoder:
    """One encoder for each tokenizer file and worker process."""
    return TextEncoder(path, cache_bytes)


def slices(sizes: Sequence[int], most: int):
    """(first, last) ranges over rows whose sizes sum to ``most`` or a single row."""
    first, total = 0, 0
    for at, size in enumerate(sizes):
        if at > first and total + size > most:
            yield first, at
            first, total = at, 0
        total += size
    if first < len(sizes):
        yield first, len(sizes)
