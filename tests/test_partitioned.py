"""Merges that rewrite only the partitions they touch, and repairs that write only what differs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martsmith.operators.incremental import MergeKeyError, keyed_changes
from martsmith.plans.order_loads import repair_fact, stored_fact
from martsmith.sources.partitioned import PartitionedTable
from martsmith.sources.store import TableStore, new_run_dir

SCHEMA = "id int, month string, value string"


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def _files(table):
    return set(table.read().inputFiles())


@pytest.fixture
def table(spark):
    out = PartitionedTable(TableStore(spark, new_run_dir(spark, "partitioned")), "facts", F.col("month"))
    out.replace(_rows(spark, (1, "a", "x"), (2, "a", "x"), (3, "b", "x"), (4, "c", "x"), (5, None, "x"), (6, "d", "x")))
    return out


def test_a_merge_rewrites_partitions_that_hold_its_keys_before_or_after(spark, table):
    before = _files(table)
    # 4 moves from c, which is left empty, to b; 7 opens e.
    table.merge(_rows(spark, (4, "b", "new"), (7, "e", "new")), "id")
    assert {tuple(r) for r in table.read().collect()} == {
        (1, "a", "x"), (2, "a", "x"), (3, "b", "x"), (4, "b", "new"), (5, None, "x"), (6, "d", "x"), (7, "e", "new")}
    part = lambda files: {f.split("in_partition=")[1].split("/")[0] for f in files}
    assert part(_files(table) & before) == {"a", "d", "none"}
    assert part(_files(table) - before) == {"b", "e"}


def test_an_empty_or_refused_merge_changes_nothing(spark, table):
    before = _files(table)
    table.merge(_rows(spark, (1, "a", "y")).limit(0), "id")
    with pytest.raises(MergeKeyError):
        table.merge(_rows(spark, (1, "a", "y"), (1, "a", "z")), "id")
    assert _files(table) == before


def test_a_merge_stopped_before_its_end_leaves_the_table_whole(spark, table, monkeypatch):
    before, write = _files(table), TableStore.write
    def stop(self, df, name, **options):
        if name.endswith("_partitions"):
            raise RuntimeError("stopped")
        return write(self, df, name, **options)
    monkeypatch.setattr(TableStore, "write", stop)
    with pytest.raises(RuntimeError):
        table.merge(_rows(spark, (1, "b", "y")), "id")
    assert _files(table) == before


def test_an_emptied_table_keeps_its_columns(spark, table):
    assert table.replace(_rows(spark, (1, "a", "x")).limit(0)).columns == ["id", "month", "value"]
    assert table.merge(_rows(spark, (1, "a", "x")), "id").count() == 1


def test_changes_of_a_keyed_table(spark):
    old = _rows(spark, (1, "a", None), (2, None, "a"), (3, "same", None), (4, "gone", "x"))
    new = _rows(spark, (1, None, "a"), (2, None, ""), (3, "same", None), (5, "b", "x"))
    assert dict(keyed_changes(old, new, "id").collect()) == {1: "replaced", 2: "replaced", 3: "kept", 4: "removed", 5: "added"}


def test_a_second_repair_writes_nothing(spark):
    store = TableStore(spark, new_run_dir(spark, "repair"))
    order = lambda k, day, status: (f"O{k}", day, status)
    make = lambda *rows: spark.createDataFrame(list(rows), "order_id string, order_date string, order_status string").withColumn("order_date", F.to_date("order_date"))
    table = stored_fact(store)
    table.replace(make(order(1, "2024-01-05", "old"), order(2, "2024-02-05", "same")))
    before = _files(table)
    target = make(order(1, "2024-01-05", "new"), order(2, "2024-02-05", "same"), order(3, "2024-03-05", "late"))
    assert {r["order_id"]: r["action"] for r in repair_fact(store, target).collect()} == {"O1": "replaced", "O2": "kept", "O3": "added"}
    after = _files(table)
    assert len(after & before) == 1
    assert {r["action"] for r in repair_fact(store, target).collect()} == {"kept"} and _files(table) == after
