"""Token ids of whole texts by a byte-level BPE vocabulary, with repeated words encoded once.

The vocabulary's pre-tokenizer never joins a space to the character before it, so a text may be
cut before any space that follows another character, and its ids are those of the parts in turn.
Most parts are words that occur again and again; their ids are kept as bytes in a bounded table.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"

END_ID = 2

MAX_WORDS = 600_000

_UNEVEN_SPACE = re.compile(r"\s\s|\A\s")
_UNEVEN_ASCII = ("  ", "\n\n", " \n", "\n ", "\t", "\r", "\v", "\f")
_LETTERS = re.compile(r"[^\W\d_]*")
_LONE_STOP = re.compile(r"[.,](?!\S)(?<![^\W_].)")
_CUT = re.compile(r"(?<=\S)(?= )")

# Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as characters from 256 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _PRINTED)}


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer's definition, read once where the job starts and sent along with its tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


class _Parts(dict):
    """Ids of text parts as little-endian unsigned 32-bit integers, encoded when first asked for.

    A run of letters is a single pre-token, with or without the space before it, so the
    vocabulary's merges apply to it directly. What follows the letters is encoded by itself, and so
    is a line break before them.
    """

    def __init__(self, tokenizer: Tokenizer, before: str):
        super().__init__()
        self.tokenizer, self.model, self.before = tokenizer, tokenizer.model, before
        self.shown_before, self.unspaced = _shown(before), self

    def __missing__(self, part: str) -> bytes:
        letters = _LETTERS.match(part)[0]
        if part.isalpha():
            shown = self.shown_before + (part if part.isascii() else _shown(part))
            ids = array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()
        elif letters.isalpha():
            ids = self[letters] + self.unspaced[part[len(letters):]]
        elif part[:1] == "\n" and part[1:2].isalpha():
            ids = self.unspaced["\n"] + self.unspaced[part[1:]]
        else:
            ids = self._encode(part if part.startswith("\n") else self.before + part)
        if len(self) < MAX_WORDS:
            self[part] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def _shown(text: str) -> str:
    """The text as the vocabulary writes its bytes."""
    return text.encode().decode("latin-1").translate(_BYTE_CHARS)


class TextEncoder:
    """Encodes texts exactly as the vocabulary's tokenizer does; control strings are ordinary text."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.words = _Parts(self.tokenizer, " ")
        self.parts = self.words.unspaced = _Parts(self.tokenizer, "")
        # Stops and commas that follow a word are parts of their own where no other kind occurs.
        self.words.update({stop: self.parts[stop] for stop in ".,"})

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        uneven = any(s in text for s in _UNEVEN_ASCII) if text.isascii() else _UNEVEN_SPACE.search(text)
        if uneven or text[:1].isspace() or _LONE_STOP.search(text):
            return b"".join(map(self.parts.__getitem__, _CUT.split(text)))
        first, *words = text.replace("\n", " \n").replace(". ", " . ").replace(", ", " , ").split(" ")
        return self.parts[first] + b"".join(map(self.words.__getitem__, words)) if first else b""


@lru_cache(maxsize=1)
def encoder(definition: str) -> TextEncoder:
    """This worker's encoder, kept for its next task."""
    return TextEncoder(definition)
