"""Similar and equal texts against brute-force versions."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from martsmith.llm.exact_dedup import DOCUMENT_COPIES_SQL, document_copies, drop_copies, find_copies
from martsmith.llm.ngram_jaccard import COST_ENTRIES, KEY_PARTS, _deal_keys, drop_similar, similar_components
from tests.llm.texts import rows, table
from tests.oracle import assert_matches_sql


def _components(size: int, num: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text, _ in rows():
        w = tuple(re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()))
        sets[i] = {w[k : k + size] for k in range(len(w) - size + 1)} if len(w) >= size else {w} - {()}
    root = {i: i for i in sets}
    for _ in sets:  # spread the smallest id along links until nothing changes
        before = dict(root)
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if before == root:
            break
    return {i: (len(s), root[i]) for i, s in sets.items()}


@pytest.mark.parametrize("size, num", [(3, 90), (5, 80), (1, 70)])
def test_components_equal_comparing_all_pairs(spark, size, num):
    got = {r[0]: (r[1], r[2]) for r in similar_components(table(spark), size, num).collect()}
    assert got == _components(size, num)


def test_near_copies_on_both_sides_of_a_band_meet_from_separate_partitions(spark):
    # 900 and 940 n-grams, each text the longest of its own partition.
    docs = [table(spark, [(i, " ".join(f"w{k}" for k in range(n + 2)), None)]) for i, n in ((1, 900), (2, 940))]
    assert {r[0]: r[2] for r in similar_components(docs[0].union(docs[1]), 3, 90).collect()} == {1: 1, 2: 1}


def test_each_key_is_shuffled_once_in_parts_of_like_size():
    keys = np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 30_000)
    batch = pa.RecordBatch.from_arrays([
        pa.array(np.arange(100)), pa.array([True] * 100), pa.array(np.full(100, 9, np.int32)),
        pa.ListArray.from_arrays(pa.array(np.arange(0, 30_001, 300, dtype=np.int32)), pa.array(keys))], ["code_a", "own", "needed", "keys"])
    parts = [pa.Table.from_batches(_deal_keys(np.ones(COST_ENTRIES, np.int64), k)([batch]))["key"].to_pylist() for k in range(KEY_PARTS)]
    assert sorted(sum(parts, [])) == sorted(keys.tolist())
    assert max(map(len, parts)) < 0.4 * len(keys)


def test_one_of_each_similar_group_stays(spark):
    kept = {r["doc_id"] for r in drop_similar(table(spark)).collect()}
    assert kept == {i for i, (_, c) in _components(5, 80).items() if i == c}


def test_copies_equal_the_sql(spark, duck_mid, sf_mid):
    assert_matches_sql(document_copies(spark, sf_mid), duck_mid, DOCUMENT_COPIES_SQL)


def test_longest_original_stays_and_repeated_rows_leave_one(spark):
    docs = table(spark, [(1, "a b", None), (2, "a  b", None), (3, "ab", None), (4, None, None), (5, " ", None), (7, "q", None), (7, "q", None)])
    found = {(r["doc_id"], r["keep_id"], r["group_size"]) for r in find_copies(docs).collect()}
    assert found == {(1, 2, 3), (2, 2, 3), (3, 2, 3), (4, 5, 2), (5, 5, 2), (7, 7, 2)}
    assert sorted(r["doc_id"] for r in drop_copies(docs).collect()) == [2, 5, 7]


def test_empty_tables(spark):
    assert similar_components(table(spark, [])).isEmpty()
    assert find_copies(table(spark, [])).isEmpty()
