"""Words of whole texts as numpy arrays: spans, hashes and shingles of an Arrow column.

A word is a run of characters other than the ASCII white space ``[\\x20\\x09-\\x0D]``.
Texts are read as UTF-8 bytes straight from the Arrow buffer, so no string object is made
per word. A word's hash is a polynomial of its bytes modulo 2**64, taken from prefix sums
and then mixed; equal words have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

SLICE_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for the next slice unless it is very long."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


@dataclass
class Words:
    """Words of consecutive texts. ``first[i]:first[i + 1]`` are the words of text i."""

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    _sums: np.ndarray | None = None
    _characters: tuple[np.ndarray, np.ndarray] | None = None

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span, equal for equal bytes."""
        n = len(self.data)
        if self._sums is None:
            self._sums = np.zeros(n + 1, np.uint64)
            np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, n), out=self._sums[1:])
        return mix((self._sums[end] - self._sums[start]) * _power(_INVERSE, n + 1)[start])

    def hashes(self) -> np.ndarray:
        return self.span_hashes(self.start, self.end)

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """How many characters begin before each byte, and a hash of each character."""
        if self._characters is None:
            lead = (self.data & 0xC0) != 0x80
            before = np.zeros(len(self.data) + 1, np.int64)
            np.cumsum(lead, out=before[1:])
            start = np.flatnonzero(lead)
            self._characters = before, self.span_hashes(start, np.append(start[1:], len(self.data))[:len(start)])
        return self._characters

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return sums[self.text_start[1:]] - sums[self.text_start[:-1]]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null: empty), one after another, and where each starts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[starts[0]:starts[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, starts - starts[0]


def split_words(texts: pa.Array, lower: bool = False, between: np.ndarray = SPACE) -> Words:
    """Runs of bytes other than those marked in the table ``between``; white space by default."""
    data, text_start = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = ~between[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = text_start[:-1][np.diff(text_start) > 0]
    starts[filled] = inside[filled]
    last = text_start[1:][np.diff(text_start) > 0] - 1
    ends[last] = inside[last]
    start = np.flatnonzero(starts)
    return Words(data, text_start, start, np.flatnonzero(ends) + 1, np.searchsorted(start, text_start))


def value_keys(column: pa.Array) -> np.ndarray:
    """A hash of each whole value of a text column that has few distinct ones; 0 for an empty text."""
    values = column.dictionary_encode()
    whole = split_words(values.dictionary, between=np.zeros(256, bool))
    keys = np.zeros(len(values.dictionary), np.uint64)
    keys[whole.counts > 0] = whole.hashes()
    return keys[values.indices.to_numpy(zero_copy_only=False)]


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words of a text, and where each text's begin.

    A text with fewer words, but at least one, has its whole sequence as its only shingle.
    """
    n = np.diff(first)
    made = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    begins = np.concatenate([[0], np.cumsum(made)])
    at = np.repeat(first[:-1] - begins[:-1], made) + np.arange(begins[-1])
    length = np.repeat(np.minimum(n, width), made)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        out = out * np.uint64(0xD6E8FEB86659FD93) + np.where(length > k, padded[at + k], np.uint64(k + 1))
    return mix(out), begins


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a part take about ``limit`` bytes; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    begin = total = 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > limit:
            yield batch.slice(begin, i - begin)
            begin, total = i, 0
        total += size
    if begin < len(sizes):
        yield batch.slice(begin)
