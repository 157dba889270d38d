"""Byte-pair encoding of texts with an index of pair occurrences.

All distinct words of a batch are laid out as one array of symbols. An index maps each mergeable
pair to all positions at which it occurs. Pairs are merged in ascending order of their rank, each
at all its positions at once, and every merge enters the new neighbouring pairs in their lists.
That is the order in which each single word would be merged, because its lowest rank comes first
for all words together too.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from martsmith.llm.encoding import Ids, PieceEncoder, ragged
from martsmith.llm.tables import map_batches, read_table, release_memory


#: White space other than the ASCII space.
_OTHER_SPACE = re.compile(r"(?! )\s")


class PairMerger:
    """Merge rules of a vocabulary, applied to many words at once."""

    def __init__(self, vocabulary: dict[str, int], merges: list, suffix: str):
        self.size = max(vocabulary.values()) + 1
        self.inner, self.last = np.full((2, 0x110000), -1, np.int32)  # symbols by character, within a word and at its end
        for token, k in vocabulary.items():
            if len(token) == 1:
                self.inner[ord(token)] = k
            if len(token) == 1 + len(suffix) and token.endswith(suffix):
                self.last[ord(token[0])] = k
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.left = np.array([vocabulary[a] for a, _ in pairs])
        self.right = np.array([vocabulary[b] for _, b in pairs])
        self.merged = np.array([vocabulary[a + b] for a, b in pairs])
        keys = self.left * self.size + self.right
        self.order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[self.order], np.iinfo(np.int64).max)

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, -1 if it has none."""
        key = a * self.size + b
        at = np.searchsorted(self.keys, key)
        known = (self.keys[at] == key) & (a >= 0) & (b >= 0)
        return np.where(known, self.order[np.where(known, at, 0)], -1)

    def encode(self, words: list[str]) -> Ids:
        """The ids of all words and each word's number of ids; characters outside the vocabulary are left out."""
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        # A separator stands before each word and after the last one.
        slot = np.arange(len(letters)) + np.repeat(np.arange(1, len(words) + 1), lengths)
        sym = np.full(len(letters) + len(words) + 1, -1, np.int64)
        sym[slot] = self.inner[letters]
        last = np.cumsum(lengths)[lengths > 0] - 1
        sym[slot[last]] = self.last[letters[last]]
        word = np.repeat(np.arange(len(words) + 1), np.append(lengths, 0) + 1)
        known = np.ones(len(sym), bool)
        known[slot] = sym[slot] >= 0
        sym, word = sym[known], word[known]
        after, before = np.arange(1, len(sym) + 1), np.arange(-1, len(sym) - 1)
        after[-1], before[0] = 0, 0  # both ends are separators
        lists: dict[int, list[np.ndarray]] = {}
        heap: list[int] = []

        def enter(at: np.ndarray) -> None:
            rank = self._ranks(sym[at], sym[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            if not len(at):
                return
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            begins = [0, *cuts.tolist()]
            for r, i, j in zip(rank[begins].tolist(), begins, [*begins[1:], len(at)]):
                if r not in lists:
                    lists[r] = []
                    heapq.heappush(heap, r)
                lists[r].append(at[i:j])

        enter(np.flatnonzero(sym >= 0))
        while heap:
            rank = heapq.heappop(heap)
            found = lists.pop(rank)
            at = found[0] if len(found) == 1 else np.concatenate(found)  # a position may stand twice
            a, b = self.left[rank], self.right[rank]
            at = at[(sym[at] == a) & (sym[after[at]] == b)]
            if a == b and len(at) > 1:  # of overlapping places, every other one from the left
                at = np.unique(at)
                run = np.append(True, at[1:] != after[at[:-1]])
                first = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - first) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            sym[at], sym[gone] = self.merged[rank], -2
            after[at] = after[gone]
            before[after[at]] = at
            enter(np.append(at, before[at]))
        kept = sym >= 0
        return sym[kept], np.bincount(word[kept], minlength=len(words))


class BpeCodec:
    """Encodes and decodes as the tokenizer described by a JSON text does, without special tokens of its own."""

    def __init__(self, description: str):
        parts = json.loads(description)
        model = parts["model"]
        self.tokenizer = Tokenizer.from_str(description)
        self.merger = PairMerger(model["vocab"], model["merges"], model.get("end_of_word_suffix") or "")
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.tokens = [self.tokenizer.id_to_token(k) for k in range(self.tokenizer.get_vocab_size())]
        self.numbers = list(map(str, range(len(self.tokens))))
        ab = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
        #: Whether words of ASCII letters are only put in lower case before they are merged.
        self.letters = self._split([ab])[0] == [ab.lower()]
        self.encode = PieceEncoder(self._encode_words, text_bytes=1 << 20)

    def _split(self, words: list[str]) -> tuple[list[str], np.ndarray]:
        """Normalised pieces of words without spaces, and the word each belongs to."""
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        joined = " ".join(words)
        if len(words) > 1 and _OTHER_SPACE.search(joined):  # a word would fall apart when spaces are normalised
            half = len(words) // 2
            (a, of_a), (b, of_b) = self._split(words[:half]), self._split(words[half:])
            return a + b, np.append(of_a, of_b + half)
        joined = normal.normalize_str(joined) if normal else joined
        found = split.pre_tokenize_str(joined)
        parts = joined.split(" ") if len(words) > 1 else [joined]
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
        return [p for p, _ in found], np.searchsorted(ends, np.fromiter((at[0] for _, at in found), np.int64, len(found)), "right")

    def _encode_words(self, words: list[str]) -> Ids:
        special = [k for k, w in enumerate(words) if "<" in w and self.split and self.split.search(w)]
        plain = words.copy()
        for k in special:
            plain[k] = "-"  # holds the place of what is encoded below
        whole = [k for k, w in enumerate(plain) if self.letters and w.isascii() and w.isalpha()]
        pieces, word = [plain[k].lower() for k in whole], [np.array(whole, np.int64)]
        rest = np.setdiff1d(np.arange(len(plain)), word[0], assume_unique=True)
        for k in range(0, len(rest), 4096):
            more, of = self._split([plain[j] for j in rest[k : k + 4096].tolist()])
            pieces += more
            word.append(rest[k : k + 4096][of])
        ids, counts = self.merger.encode(pieces)
        of = np.concatenate(word)
        order = np.argsort(of, kind="stable")
        ids = ragged(ids, (np.cumsum(counts) - counts)[order], counts[order])
        lengths = np.bincount(of, weights=counts, minlength=len(words)).astype(np.int64)
        if special:
            rows = np.split(ids, np.cumsum(lengths)[:-1])
            for k in special:
                parts = [np.array([self.special[p]]) if j % 2 else self._encode_words([p])[0] for j, p in enumerate(self.split.split(words[k]))]
                rows[k] = np.concatenate(parts)
            ids, lengths = np.concatenate(rows), np.array([len(r) for r in rows])
        return ids, lengths

    def decode(self, ids: list[int]) -> str:
        tokens = list(map(self.tokens.__getitem__, ids))
        return self.tokenizer.decoder.decode(tokens) if self.tokenizer.decoder else " ".join(tokens)


def _rows(description: str, make):
    """Applies `make(codec, ids, starts)`, which gives further columns, to batches `(id, text)`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BpeCodec(description)
        release_memory()  # what reading the description took
        for batch in batches:
            for first, ids, starts in codec.encode(batch.column(1)):
                columns = make(codec, ids, starts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(starts) - 1), *columns.values()], ["id", *columns])

    return run


def _lists(codec: BpeCodec, ids: np.ndarray, starts: np.ndarray) -> dict[str, pa.Array]:
    return {"ids": pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids.astype(np.int32)))}


def _digests(codec: BpeCodec, ids: np.ndarray, starts: np.ndarray) -> dict[str, pa.Array]:
    numbers = codec.numbers
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])]
    return {"n_tokens": pa.array(np.diff(starts)), "ids_sha256": pa.array([sha(" ".join(map(numbers.__getitem__, r))) for r in rows], pa.string()),
            "decoded_sha256": pa.array([sha(codec.decode(r)) for r in rows], pa.string())}


def _apply(docs: DataFrame, tokenizer: str, make, columns: str, id_column: str, text_column: str) -> DataFrame:
    with open(tokenizer, encoding="utf-8") as f:
        description = f.read()
    rows = docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, _rows(description, make), f"id {kind}, {columns}").withColumnRenamed("id", id_column)


def encode_texts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`(id, ids)` for each row of `docs`, with the tokenizer file at the path `tokenizer`.

    Null texts count as empty and have no ids. The text of a special token stands for that token.
    Other columns are ignored, repeated rows are encoded alike, and an empty table gives an empty
    result. The file is read where the job starts and sent to the tasks.
    """
    return _apply(docs, tokenizer, _lists, "ids array<int>", id_column, text_column)


def encoding_digests(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`(id, n_tokens, ids_sha256, decoded_sha256)`: what encoding and decoding each text gives, without moving it.

    The first digest is of the decimal ids joined by spaces, the second of the decoded text.
    """
    return _apply(docs, tokenizer, _digests, "n_tokens long, ids_sha256 string, decoded_sha256 string", id_column, text_column)


def decode_ids(rows: DataFrame, tokenizer: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """`(id, text)` for rows with lists of ids; null and empty lists give an empty text."""
    with open(tokenizer, encoding="utf-8") as f:
        description = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BpeCodec(description)
        for batch in batches:
            texts = [codec.decode(r or []) for r in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    rows = rows.selectExpr(f"`{id_column}` AS id", f"`{ids_column}` AS ids")
    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, run, f"id {kind}, text string").withColumnRenamed("id", id_column)


def word_tokenizer() -> str:
    """Path of the tokenizer with word ends in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of tokens and digests of its ids and decoded text."""
    return encoding_digests(read_table(spark, root, "documents"), word_tokenizer())
