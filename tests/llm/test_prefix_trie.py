"""The trie of conversations against one built in memory."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from martsmith.llm.prefix_trie import build_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _turns() -> tuple[list[tuple], list[int]]:
    """Made-up chats: random ones with common beginnings, copies, a long one, null turns, roles and texts, and repeated rows."""
    rnd = random.Random(5)
    rows = []
    for c in range(60):
        rows += [(c, t, "user" if t % 2 == 0 else "assistant", f"say {'a b'[:rnd.randint(1, 3)]}{rnd.randint(0, 1)}") for t in range(rnd.randint(1, 6))]
    rows += [(c, t, "user", f"long {t}") for c in (70, 71, 72) for t in range(300 if c < 72 else 150)]
    rows += [(80, None, "user", "first"), (80, 5, None, None), (80, 5, None, None), (81, 0, "user", "first"), (None, 0, "user", "lost")]
    return rows, [90, 91, 3]


def _expected(rows: list[tuple], ids: list[int]) -> set[tuple]:
    chats = {c: [] for c in [*ids, *(r[0] for r in rows)] if c is not None}
    for c, t, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        chats[c].append((role or "", text or ""))
    members = {}
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {n: [] for n in members}
    for n in members:
        if n:
            children[n[:-1]].append(n)
    leaves, saved = {}, {}
    for n in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0
        leaves[n] = sum(leaves[k] for k in children[n]) or 1
        saved[n] = (len(members[n]) - 1) * words + sum(saved[k] for k in children[n])
    ends = lambda n: hashlib.sha256(",".join(map(str, sorted(c for c in members[n] if len(chats[c]) == len(n)))).encode()).hexdigest()
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n], ends(n)) for n, m in members.items()}


@pytest.mark.parametrize("light", [50, 100_000])
def test_trie_equals_the_one_in_memory(spark, light):
    rows, ids = _turns()
    turns = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    found = build_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long"), light)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(rows, ids)


def test_no_conversations(spark):
    assert build_trie(spark.createDataFrame([], SCHEMA)).isEmpty()
