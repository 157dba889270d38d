"""Made-up rows for the text operators: nulls, blanks, copies, near copies, a very long text and a clashing column."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, source string, n_shingles string"


def words(n: int, seed: int) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(1, 4))) for _ in range(n)]


def rows() -> list[tuple[int, str | None, str | None]]:
    out = [(1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, "One", "b"), (5, "one", "b"), (6, "x" * 5000 + " y", "b")]
    for k in range(12):
        base = words(20 + 25 * k, k)
        out.append((100 + 10 * k, " ".join(base), "abc"[k % 3]))
        out.append((101 + 10 * k, "  ".join(base), "a"))
        for j in range(2, 7):  # each further one differs in more words
            near = base.copy()
            for i in range(j * (1 + k // 3)):
                near[(i * 37 + j) % len(near)] = f"new{j}"
            out.append((100 + 10 * k + j, " ".join(near), None if j == 5 else "c"))
    out.append((900, " ".join(words(30_000, 99)), "long"))
    return out


def table(spark: SparkSession, chosen: list | None = None) -> DataFrame:
    return spark.createDataFrame([(*r, "clash") for r in (rows() if chosen is None else chosen)], SCHEMA)
