"""Words of many texts at once: byte spans and 64-bit hashes, found with array operations.

A word is a maximal run of bytes other than space and the controls 9 to 13. In UTF-8 those
bytes never occur inside another character, so spans found in bytes are spans of characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit integers that spreads every input bit (splitmix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@dataclass
class Texts:
    """Consecutive texts of a batch: `first` is the row of the first one, `starts` their byte offsets."""

    first: int
    data: np.ndarray
    starts: np.ndarray

    @property
    def count(self) -> int:
        return len(self.starts) - 1


@dataclass
class Words:
    """`text` is each word's text number, `begin` and `end` its byte span, `code` its hash."""

    text: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    code: np.ndarray


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column in runs of about `limit` bytes; nulls count as empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield Texts(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class SpanHash:
    """Hashes of any byte spans of some data; equal bytes have equal hashes everywhere."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        values = _BYTE_CODES[LOWER[data] if lower else data]
        values *= _powers(_BASE, len(data))
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values, out=self.total[1:])
        self.scale = _powers(_INVERSE, len(data) + 1)

    def __call__(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[begin]) * self.scale[begin])


def find_words(texts: Texts, lower: bool = True, codes: bool = True, breaks: np.ndarray = SPACE) -> Words:
    """All words of the texts in order; `breaks` marks the bytes between words, white space by default."""
    data = texts.data
    solid = ~breaks[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[texts.starts] = True
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = solid[1:] & solid[:-1] & ~edge[1:-1]
    begin = np.flatnonzero(solid & ~joined[:-1])
    end = np.flatnonzero(solid & ~joined[1:]) + 1
    text = np.searchsorted(texts.starts, begin, "right") - 1
    return Words(text, begin, end, SpanHash(data, lower)(begin, end) if codes else np.zeros(0, np.uint64))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `size` words within one text, and the number of its first word."""
    n = len(words.code) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    code = np.zeros(n, np.uint64)
    for k in range(size):
        code = mix(code * np.uint64(3) + words.code[k : k + n])
    at = np.flatnonzero(words.text[:n] == words.text[size - 1 :])
    return code[at], at
