"""Breaches of source rules by day and file."""

from __future__ import annotations

from martsmith.operators.checks import AcceptedValues, NotNull, Unique
from martsmith.operators.incremental import reconcile
from martsmith.plans.breaches import HISTORY, record_breaches
from martsmith.sources.store import TableStore, new_run_dir

RULES = {"feed": [NotNull("id"), Unique("id"), AcceptedValues("kind", ("a", "b"))]}
# Made-up loads: a value repeated within a day, again later, repeated NULLs and an unknown kind.
ROWS = [("x", "a", "2024-01-01", "f1"), ("y", "a", "2024-01-01", "f1"), ("y", "A", "2024-01-01", "f2"),
        (None, None, "2024-01-02", "f3"), (None, "b", "2024-01-02", "f3"), ("z", "b", "2024-01-02", "f3"),
        ("x", "a", "2024-01-03", "f5"), ("z", "c", "2024-01-03", "f4"), ("new", "a", "2024-01-03", "f4")]


def _feed(spark, rows):
    return {"feed": spark.createDataFrame(rows, "id string, kind string, ingest_date string, _source_file string")}


def test_each_day_is_checked_against_what_had_landed(spark):
    store = TableStore(spark, new_run_dir(spark, "test_breaches"))
    first = record_breaches(store, _feed(spark, ROWS[:6]), RULES).cache()
    first.count()
    both = record_breaches(store, _feed(spark, ROWS), RULES)
    got = {(r["check_name"], r["ingest_date"][-1]): tuple(r)[4:] for r in both.collect()}
    assert got == {("not_null", "1"): (3, 0, 0, None), ("not_null", "2"): (3, 2, 1, "f3"), ("not_null", "3"): (3, 0, 0, None),
                   ("unique", "1"): (3, 2, 2, "f1"), ("unique", "2"): (3, 0, 0, None), ("unique", "3"): (3, 2, 2, "f4"),
                   ("accepted_values", "1"): (3, 1, 1, "f2"), ("accepted_values", "2"): (3, 0, 0, None),
                   ("accepted_values", "3"): (3, 1, 1, "f4")}
    # Days recorded by the first run are unchanged, and a third run finds nothing new.
    assert reconcile(first, both.where("ingest_date < '2024-01-03'")).count() == 0
    assert record_breaches(store, _feed(spark, ROWS), RULES).count() == 9 == store.read(HISTORY).count()


def test_an_empty_feed_has_no_days(spark):
    store = TableStore(spark, new_run_dir(spark, "test_breaches_empty"))
    assert record_breaches(store, _feed(spark, []), RULES).count() == 0
