"""Fast whole-text encoding with a vocabulary file of the ``tokenizers`` library.

Running text repeats its words, so the encoder remembers the ids of each
space-separated chunk and asks the library only for new ones.  A single space
always starts a new unit for the library's vocabularies, except between two
white-space characters; texts with such a place are encoded whole.  A chunk that
begins with a word of Latin letters is cut behind it, and new words go straight
to the library's model.
"""

from __future__ import annotations

import os
import re
import struct
from functools import cache

import numpy as np
from tokenizers import Tokenizer

CACHED_CHUNKS = 300_000
LONG_CHUNK = 60
ID_BYTES = 4
LETTERS = "".join(chr(c) for c in range(0x41, 0x100) if chr(c).isalpha() and chr(c) not in "ªµº")
#: A word whose end the library sees, too: no other letter, accent or apostrophe follows.
WORD = re.compile(rf"[{LETTERS}]++(?=[^'\x80-\U0010FFFF]|\Z)")


@cache
def vocabulary(path: str) -> Tokenizer:
    """A vocabulary file, read once by each process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return tokenizer


class Encoder(dict):
    """Maps a chunk that follows a space to its ids, as little-endian unsigned 32-bit integers.

    Make one for each task: an idle process then keeps the vocabulary, but no chunks.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = vocabulary(path)
        self.model = self.tokenizer.model
        self.ignores_case = self._ids(" Word") == self._ids(" word")
        self.space = self._spelling(" a")[:-1]
        self.letters = str.maketrans({c: self._spelling("a" + c)[1:] for c in LETTERS})
        self.tails: dict[str, bytes] = {}

    def _spelling(self, text: str) -> str:
        """How the library writes a word before it looks for its ids."""
        normalizer = self.tokenizer.normalizer
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)
        return "".join(part for part, _ in parts)

    def _ids(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _word(self, spelling: str) -> bytes:
        ids = [token.id for token in self.model.tokenize(spelling)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _tail(self, text: str) -> bytes:
        """The ids of what follows a word in its chunk."""
        if (found := self.tails.get(text)) is not None:
            return found
        marks, line, word = text.partition("\n")
        if word and (start := WORD.match(word)) and start[0] == word:  # the next line begins with it
            return self._tail(marks + line) + (self[word] if self.ignores_case else self._word(word.translate(self.letters)))
        found = self._ids(text)
        if len(text) < 4:
            self.tails[text] = found
        return found

    def __missing__(self, chunk: str) -> bytes | None:
        """The ids of a new chunk, remembered unless it is long; None if it begins with white space."""
        if word := chunk if chunk.isascii() and chunk.isalpha() else (start := WORD.match(chunk)) and start[0]:
            if len(word) < len(chunk):
                return self[word] + self._tail(chunk[len(word) :])
            if self.ignores_case and (lower := word.lower()) != word:
                return self[lower]
            found = self._word(self.space + (word if word.isascii() else word.translate(self.letters)))
        elif not chunk or chunk[0].isspace():
            return None
        else:
            found = self._ids(" " + chunk)
        if len(self) > CACHED_CHUNKS:
            self.clear()
            self.tails.clear()
        if len(chunk) < LONG_CHUNK:
            self[chunk] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for a null or empty one."""
        if not text:
            return b""
        if self.ignores_case and text.isascii():
            text = text.lower()
        first, *rest = text.split(" ")
        try:
            return self._ids(first) + b"".join(map(self.__getitem__, rest))
        except TypeError:  # a chunk without ids of its own
            return self._ids(text)
