"""Cleaning documents line by line, then judging them by what is left.

Each line with a word has to pass three kinds of rules:

* **punctuation**: it ends like a sentence, and marks such as `#`, `$` or `!` don't outnumber a
  third of its words;
* **navigation**: separators such as `|` are fewer than a quarter of its words;
* **boilerplate**: it doesn't repeat an earlier line of the document, and isn't a short line with a
  typical word of page furniture.

Failing lines are removed. A document that loses too large a share of its word characters is
rejected, as is one that is too short or mostly repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from martsmith.llm.encoding import ragged
from martsmith.llm.tables import read_table
from martsmith.llm.words import SpanHash, Texts, chunks, find_words, windows

#: Documents with fewer words are rejected.
LEAST_WORDS = 50
#: Share of words in repeated three-word sequences beyond which a document is rejected, in percent.
MOST_REPEATED = 50
#: Share of a document's word characters that may be removed, in percent.
MOST_REMOVED = 40
#: Lines of at most this many words are removed if they hold one of the words below.
FURNITURE_LINE = 12
FURNITURE = "cookie cookies javascript login signup subscribe newsletter sitemap copyright".split()

_SYMBOLS, _MARKS, _BARS, _ENDS = np.zeros((4, 256), bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_MARKS[list(b"#*$%&<>!{}=~^")] = True
_BARS[list(b"|>")] = True
_ENDS[list(b".!?:;\"')]*#$%&")] = True
#: Last bytes of sentence ends and closing quotes beyond ASCII.
_WIDE_ENDS = ["。", "！", "？", "…", "”", "’", "»", "।", "؟"]


def _ends_like_sentence(texts: Texts, last: np.ndarray) -> np.ndarray:
    data = texts.data
    ends = _ENDS[data[last]]
    for mark in _WIDE_ENDS:
        raw = mark.encode()
        ends |= np.logical_and.reduce([data[np.maximum(last - k, 0)] == raw[-1 - k] for k in range(len(raw))])
    return ends


def _first_of_equal(text: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Whether no earlier entry of the same text has the same code."""
    order = np.lexsort((code, text))
    new = np.ones(len(order), bool)
    new[1:] = (text[order][1:] != text[order][:-1]) | (code[order][1:] != code[order][:-1])
    out = np.zeros(len(order), bool)
    out[order[new]] = True  # the sort is stable
    return out


def _repeated_words(words, count: int) -> np.ndarray:
    """Words of each text that lie in a three-word sequence found twice or more in it."""
    code, at = windows(words, 3)
    text = words.text[at]
    order = np.lexsort((code, text))
    same = (text[order][1:] == text[order][:-1]) & (code[order][1:] == code[order][:-1])
    twice = np.zeros(len(order), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    held = np.zeros(len(words.text) + 2, bool)
    for k in range(3):
        held[at[twice] + k] = True
    return np.bincount(words.text[held[: len(words.text)]], minlength=count)


def judge(texts: Texts) -> dict[str, np.ndarray | list[str]]:
    """Counts, verdict and cleaned text of each text."""
    data, n = texts.data, texts.count
    words = find_words(texts, lower=False)
    total = lambda values: np.append(0, np.cumsum(values, dtype=np.int64))
    letters = total((data & 0xC0) != 0x80)
    word_letters = letters[words.end] - letters[words.begin]
    per_text = lambda cumulated: cumulated[texts.starts[1:]] - cumulated[texts.starts[:-1]]

    breaks = np.flatnonzero(data == 10)
    begin = np.unique(np.concatenate([texts.starts[:-1][np.diff(texts.starts) > 0], breaks + 1]))
    begin = begin[begin < len(data)]
    end = np.append(begin, len(data))[1:]
    ends_here = data[end - 1] == 10
    text = np.searchsorted(texts.starts, begin, "right") - 1
    first_word, after = np.searchsorted(words.begin, begin), np.searchsorted(words.begin, end)
    n_words = after - first_word
    solid = n_words > 0
    first = np.ones(len(begin), bool)
    first[solid] = _first_of_equal(text[solid], SpanHash(data)(begin[solid], (end - ends_here)[solid]))

    furniture = find_words(next(chunks(pa.array([" ".join(FURNITURE)])))).code
    typical = total(np.isin(SpanHash(data, lower=True)(words.begin, words.end), furniture))
    marks, bars = total(_MARKS[data]), total(_BARS[data])
    last = words.end[np.maximum(after - 1, 0)] - 1 if len(words.end) else np.zeros(len(begin), np.int64)
    fails = ~_ends_like_sentence(texts, last)
    fails |= 3 * (marks[end] - marks[begin]) > n_words
    fails |= 4 * (bars[end] - bars[begin]) >= np.maximum(n_words, 1)
    fails |= (n_words <= FURNITURE_LINE) & (typical[after] > typical[first_word])
    fails |= ~first
    fails &= solid

    chars = np.bincount(words.text, weights=word_letters, minlength=n).astype(np.int64)
    line_chars = total(word_letters)
    removed = np.bincount(text[fails], weights=(line_chars[after] - line_chars[first_word])[fails], minlength=n).astype(np.int64)
    count = np.bincount(words.text, minlength=n)
    repeated = _repeated_words(words, n)
    failed = (count < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * count)
    kept = ~fails
    clean = ragged(data, begin[kept], (end - begin)[kept])
    sizes = np.bincount(text[kept], weights=(end - begin)[kept], minlength=n).astype(np.int64)
    cleaned = pa.LargeStringArray.from_buffers(n, pa.py_buffer(total(sizes)), pa.py_buffer(clean))
    return {"n_words": count, "word_chars": chars, "n_symbols": per_text(total(_SYMBOLS[data])),
            "n_dup_lines": np.bincount(text[solid & ~first], minlength=n), "n_repeat_words": repeated,
            "removed_chars": removed, "base_failed": failed,
            "kept": ~failed & (100 * removed <= MOST_REMOVED * chars), "clean_text": cleaned}


def _judge(with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                found = judge(texts)
                clean = found.pop("clean_text")
                columns = {"id": batch.column(0).slice(texts.first, texts.count)} | {k: pa.array(v) for k, v in found.items()}
                yield pa.RecordBatch.from_pydict(columns | ({"clean_text": clean.cast(pa.string())} if with_text else {}))

    return run


def clean_lines(docs: DataFrame, with_text: bool = True, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts, verdict and, unless left out, the cleaned text of each row of `docs`.

    `word_chars` counts characters in words, `n_symbols` the characters `#*$%&|<>`, `n_dup_lines`
    lines equal to an earlier one, `n_repeat_words` words in repeated three-word sequences, and
    `removed_chars` the word characters of removed lines. `base_failed` marks documents too short
    or too repetitive; `kept` is false for them and for those that lost too much. Null texts count
    as empty and are rejected. Other columns are ignored, repeated rows are judged alike, and an
    empty table gives an empty result.
    """
    rows = docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
    kind = rows.schema["id"].dataType.simpleString()
    columns = (f"id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
               "removed_chars long, base_failed boolean, kept boolean" + (", clean_text string" if with_text else ""))
    return rows.mapInArrow(_judge(with_text), columns).withColumnRenamed("id", id_column)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its counts and verdict."""
    return clean_lines(read_table(spark, root, "documents"), with_text=False)
