"""Token ids of many texts, encoding each distinct piece of text only once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from martsmith.llm.words import SpanHash, Texts, chunks, find_words

#: Distinct pieces kept before the encoder starts afresh.
MAX_PIECES = 1 << 20
#: Bytes of text encoded at once, unless an encoder asks for less.
TEXT_BYTES = 1 << 21

#: First two bytes of white space beyond ASCII, and of some other characters.
_WIDE_SPACES = [(0xC2, 0x85), (0xC2, 0xA0), (0xE1, 0x9A), (0xE2, 0x80), (0xE2, 0x81), (0xE3, 0x80)]

#: Ids of several pieces, one after another, and how many each piece has.
Ids = tuple[np.ndarray, np.ndarray]


def ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs `values[start : start + length]`, one after another."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


def strings(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> list[str]:
    """The texts of byte spans."""
    lengths = end - begin
    offsets = np.append(0, np.cumsum(lengths))
    return pa.LargeStringArray.from_buffers(len(begin), pa.py_buffer(offsets), pa.py_buffer(ragged(data, begin, lengths))).to_pylist()


class PieceEncoder:
    """Encodes texts piece by piece with a function that gives the pieces' ids.

    A piece is a word, or with `gaps` the white space before a word together with it, and what
    follows the last word. `encode_pieces` must give a text's ids when applied to its pieces. With
    `gaps`, texts that hold white space beyond ASCII may break this, so they are encoded whole.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], Ids], gaps: bool = False, text_bytes: int = TEXT_BYTES):
        self.encode_pieces, self.gaps, self.text_bytes = encode_pieces, gaps, text_bytes
        self._clear()

    def _clear(self) -> None:
        self.codes = np.zeros(0, np.uint64)  # sorted, with the place of each piece's ids
        self.ids, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode_spans(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> Ids:
        """Ids of the pieces at byte spans of `data`."""
        return self.encode_pieces(strings(data, begin, end))

    def _learn(self, codes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        codes, starts, lengths = np.append(self.codes, codes), np.append(self.starts, starts), np.append(self.lengths, lengths)
        order = np.argsort(codes, kind="stable")
        self.codes, self.starts, self.lengths = codes[order], starts[order], lengths[order]
        self.ids = np.append(self.ids, ids.astype(np.int32))

    def _pieces(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = find_words(texts, codes=False)
        begin, end, text = words.begin, words.end, words.text
        if self.gaps:
            first = np.ones(len(text), bool)
            first[1:] = text[1:] != text[:-1]
            begin = np.where(first, texts.starts[text], np.append(0, end)[: len(end)])
            last = texts.starts[:-1].copy()
            np.maximum.at(last, text, end)
            rest = np.flatnonzero(last < texts.starts[1:])
            place = np.searchsorted(text, rest, "right")
            begin, end, text = np.insert(begin, place, last[rest]), np.insert(end, place, texts.starts[rest + 1]), np.insert(text, place, rest)
        return begin, end, text

    def _whole(self, texts: Texts) -> np.ndarray:
        found = [np.flatnonzero((texts.data[:-1] == a) & (texts.data[1:] == b)) for a, b in _WIDE_SPACES if self.gaps]
        return np.unique(np.searchsorted(texts.starts, np.concatenate([np.zeros(0, np.int64), *found]), "right") - 1)

    def __call__(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Runs of texts: the first one's row, the ids of all in order, and where each text's begin."""
        for texts in chunks(column, self.text_bytes):
            if len(self.codes) > MAX_PIECES:
                self._clear()
            begin, end, text = self._pieces(texts)
            code, first, inverse = np.unique(SpanHash(texts.data)(begin, end), return_index=True, return_inverse=True)
            new = ~np.isin(code, self.codes, assume_unique=True)
            if new.any():
                self._learn(code[new], *self.encode_spans(texts.data, begin[first[new]], end[first[new]]))
            at = np.searchsorted(self.codes, code)[inverse]
            lengths = self.lengths[at]
            ids = ragged(self.ids, self.starts[at], lengths)
            starts = np.append(0, np.cumsum(lengths))[np.searchsorted(text, np.arange(texts.count + 1))]
            whole = self._whole(texts)
            if len(whole):
                rows = [ids[a:b] for a, b in zip(starts[:-1], starts[1:])]
                more, counts = self.encode_pieces(strings(texts.data, texts.starts[whole], texts.starts[whole + 1]))
                for row, found in zip(whole.tolist(), np.split(more, np.cumsum(counts)[:-1])):
                    rows[row] = found
                ids, starts = np.concatenate(rows), np.append(0, np.cumsum([len(r) for r in rows]))
            yield texts.first, ids, starts
