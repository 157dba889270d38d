"""CSV loading by header name, the typed seed and the versioned table store."""

from __future__ import annotations

import decimal
import os
import tempfile

from pyspark.sql import types as T

from martsmith.sources.csv import csv_union_by_name, seed_load
from martsmith.sources.store import TableStore
from martsmith.sources.tables import source_scan

SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("qty", T.IntegerType()),
    T.StructField("price", T.DecimalType(18, 3)),
])


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_columns_are_matched_by_header_not_position(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    # Made-up landed files: reordered, missing and extra columns, repeated lines.
    _write(folder, "a.csv", "id,qty,price\nx1,1,2.500\nx1,1,2.500\n")
    _write(folder, "b.csv", "price,id,qty\n3.000,x2,2\n")
    _write(folder, os.path.join("sub", "c.csv"), "qty,id,extra\n5,x3,zzz\n,x4,\n")
    got = sorted(tuple(r) for r in csv_union_by_name(spark, folder, SCHEMA).collect())
    d = decimal.Decimal
    assert got == [("x1", 1, d("2.500")), ("x1", 1, d("2.500")), ("x2", 2, d("3.000")),
                   ("x3", 5, None), ("x4", None, None)]


def test_seed_keeps_declared_types(spark):
    folder = tempfile.mkdtemp(prefix="seed-test-")
    _write(folder, "codes.csv", "order_status,status_description,is_terminal_state,sort_order\n"
                                "pending,Waiting,false,1\ndelivered,Done,true,4\n")
    df = seed_load(spark, folder, "order_status string, status_description string, "
                                  "is_terminal_state boolean, sort_order int")
    assert sorted(tuple(r) for r in df.collect()) == [("delivered", "Done", True, 4),
                                                      ("pending", "Waiting", False, 1)]


def test_store_reads_newest_committed_version_only(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-test-"))
    assert store.read("t") is None
    store.write(spark.range(3), "t")
    store.write(spark.range(5), "t")
    # A folder without a commit marker, as left by a stopped job, is ignored.
    os.makedirs(os.path.join(store.root, "t", "version-000009-stopped"))
    assert store.read("t").count() == 5
    assert store.committed_versions("t") == [1, 2]


def test_types_are_inferred_when_no_schema_is_given(spark):
    folder = tempfile.mkdtemp(prefix="csv-infer-")
    # Made-up landed files with reordered columns.
    _write(folder, "a.csv", "id,qty,price,day,flag\nx1,1,2.5,2024-01-02,true\n")
    _write(folder, "b.csv", "flag,day,price,qty,id\nfalse,2024-01-03,3,7,x2\n")
    df = csv_union_by_name(spark, folder)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    assert types == {"id": "string", "qty": "int", "price": "double", "day": "date",
                     "flag": "boolean"}
    assert df.count() == 2


def test_ones_are_numbers_and_empty_columns_text(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,flag,none\n1,true,\n1,FALSE,\n")
    types = {f.name: f.dataType.simpleString() for f in csv_union_by_name(spark, str(tmp_path)).schema}
    assert types == {"n": "int", "flag": "boolean", "none": "string"}


def test_a_leftover_view_does_not_change_what_a_folder_holds(spark, sf_small):
    spark.range(3).createOrReplaceTempView("raw_orders")
    try:
        assert source_scan(spark, sf_small, "raw_orders").count() > 3
        assert source_scan(spark, None, "raw_orders").count() == 3
    finally:
        spark.catalog.dropTempView("raw_orders")
