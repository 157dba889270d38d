"""Passages found with the positional index against a search word by word."""

from __future__ import annotations

import random
import re

import pytest

from martsmith.llm import passages

ITEMS = "item_id long, text string, n_words string"


def _words(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _tables() -> tuple[list[tuple], list[tuple]]:
    """Made-up texts of few different words, so that windows repeat, with passages planted in some."""
    rnd = random.Random(3)
    text = lambda n: " ".join(rnd.choice(["ab", "Ab!", "x", "é", "日本", "zz9", "the"]) for _ in range(n))
    items = [(k, text(rnd.randint(5, 30))) for k in range(40)] + [(50, "The"), (51, None), (52, " .. "), (53, "only here once"), (None, text(12)), (7, text(11)), (60, text(9000))]
    docs = [(k, text(rnd.randint(0, 40))) for k in range(60)] + [(100, None), (101, ""), (102, "only here"), (103, "once"), (104, "Only-HERE... once")]
    docs += [(200 + k, f"{text(3)} {items[k][1]} {text(4)}") for k in range(0, 40, 3)] + [(300, text(30_000) + " " + items[4][1]), (301, items[-1][1]), (301, items[-1][1])]
    return docs, items


def _expected(docs: list[tuple], items: list[tuple], size: int) -> list[tuple]:
    windows = {}
    for item, text in items:
        words = _words(text)
        for k in range(max(len(words) - size, 0) + 1 if words else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(item)
    lengths, out = {len(w) for w in windows}, []
    for doc, text in docs:
        words, hit, found = _words(text), set(), set()
        for n in lengths:
            for k in range(len(words) - n + 1):
                if (w := tuple(words[k : k + n])) in windows:
                    hit |= {*range(k, k + n)}
                    found |= windows[w]
        out.append((doc, len(words), frozenset(hit), frozenset(str(i) if i is not None else None for i in found)))
    return sorted(out, key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("block", [1 << 19, 2000])
def test_passages_equal_a_search_word_by_word(spark, monkeypatch, block):
    monkeypatch.setattr(passages, "BLOCK_WORDS", block)
    docs, items = _tables()
    found = passages.find_passages(spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, matches string"),
                                   spark.createDataFrame([(*i, "clash") for i in items], ITEMS), 6).collect()
    got = [(r[0], r[1], frozenset(k for m in r[2] for k in range(m["begin"], m["end"])), frozenset(m["item"] for m in r[2])) for r in found]
    assert sorted(got, key=lambda r: (r[0], r[1])) == _expected(docs, items, 6)


def test_slack_finds_changed_passages(spark):
    docs = [(1, "so the quick brown fox really jumps over it"), (2, "quick the fox brown jumps"), (3, "the slow brown fox jumps"), (4, "the quick. Brown fox jumps")]
    search = lambda slack: {r[0] for r in passages.find_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, "the quick brown fox jumps")], "item_id long, text string"), slack=slack).collect() if r["matches"]}
    assert search(0) == {4} and search(1) == {1, 4} and search(2) == {1, 2, 4}


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], s) for s in ("doc_id long, text string", ITEMS))
    assert passages.find_passages(docs, items).isEmpty()
    assert passages.find_passages(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), items).collect() == [(1, 2, [])]


def test_documents_count_the_words_of_all_items_once(spark, sf_mid):
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{sf_mid}/{name}.parquet").select(*(("doc_id", "text") if name == "documents" else ("item_id", "text"))).collect()]
    want = {d: (n, len(hit), len(items), bool(hit)) for d, n, hit, items in _expected(read("documents"), read("benchmark"), 10)}
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) for r in passages.document_contamination(spark, sf_mid).collect()}
    assert got == want and any(v[3] for v in got.values())
