"""Histories found by content and as-of joins against step-by-step loops."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from martsmith.operators.history import as_of_join, content_history, point_in_time_join
from martsmith.plans.product_costs import load_price_history
from martsmith.sources.store import TableStore, new_run_dir


def _loads() -> list[tuple]:
    rnd = random.Random(2)
    rows = [(f"p{k % 7}", rnd.randint(1, 12), rnd.choice([None, "a", "b"]), rnd.choice([None, 1, 2])) for k in range(120)]
    return [*rows, *rows[:20], ("back", 1, "a", 1), ("back", 2, "b", 1), ("back", 3, "a", 1), ("back", 4, "a", 1)]


def _expected(rows: list[tuple]) -> set[tuple]:
    out = []
    for key in {r[0] for r in rows}:
        versions = []
        for load in sorted({r[1] for r in rows if r[0] == key}):
            best = max((r[2:] for r in rows if r[:2] == (key, load)), key=lambda c: (c[0] is not None, c[0] or "", c[1] is not None, c[1] or 0))
            if not versions or versions[-1][0] != best:
                versions.append((best, load))
        ends = [v[1] for v in versions[1:]] + [None]
        out += [(key, *content, start, end) for (content, start), end in zip(versions, ends)]
    return set(out)


def test_versions_open_where_content_changes_and_changes_back(spark):
    rows = spark.createDataFrame(_loads(), "id string, load int, name string, cost int")
    got = [tuple(r) for r in content_history(rows, "id", "load", ["name", "cost"]).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(_loads())
    assert {r[3:] for r in got if r[0] == "back"} == {(1, 2), (2, 3), (3, None)}


def test_as_of_join_equals_the_range_join(spark):
    rows = spark.createDataFrame(_loads(), "id string, load int, name string, cost int")
    history = content_history(rows, "id", "load", ["name", "cost"]).withColumn("valid_to", F.when(F.col("id") == "p1", F.least("valid_to", F.lit(9))).otherwise(F.col("valid_to")))
    rnd = random.Random(4)
    facts = spark.createDataFrame([(k, rnd.choice(["p1", "p2", "back", "new", None]), rnd.choice([None, *range(15)])) for k in range(400)], "fact int, id string, at int")
    want = {tuple(r) for r in point_in_time_join(facts, history, "id", "at", ["cost", "name"]).collect()}
    for hot in (None, {"p1": 3, "back": 2}):
        got = [tuple(r) for r in as_of_join(facts, history, "id", "at", ["cost", "name"], hot).collect()]
        assert len(got) == 400 and set(got) == want


def test_a_repeated_history_run_writes_nothing(spark, sf_small):
    store = TableStore(spark, new_run_dir(spark, "prices"))
    raw = spark.read.parquet(f"{sf_small}/raw_products.parquet")
    load_price_history(store, raw.where("ingest_date < '2024-06-01'"))
    first = load_price_history(store, raw).count()
    assert load_price_history(store, raw).count() == first and store.committed_versions("product_history") == [1, 2]
