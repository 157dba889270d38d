"""Columns that share values."""

from __future__ import annotations

from martsmith.operators.relationships import shared_values


def test_pairs_count_values_and_rows_exactly(spark):
    orders = spark.createDataFrame([("a", "x", 1), ("b", "x", 2), (None, "y", 3), ("A", None, 4), ("a", "z ", 5)], "id string, ref string, n int")
    lookup = spark.createDataFrame([("x", "f"), ("y", "f"), ("z", "f"), ("y", "a")], "code string, file string")
    got = {(r[0], r[1], r[2], r[3]): tuple(r)[4:] for r in shared_values({"orders": orders, "lookup": lookup}, leave_out=["file"]).collect()}
    # 'z ' differs from 'z', and the integer column takes no part.
    assert got == {("orders", "ref", "lookup", "code"): (3, 2, 1), ("lookup", "code", "orders", "ref"): (3, 2, 1)}


def test_columns_of_one_table_can_refer_to_each_other(spark):
    staff = spark.createDataFrame([("a", None), ("b", "a"), ("c", "a")], "id string, boss string")
    got = {(r["child_column"], r["parent_column"]): (r["found_values"], r["missing_rows"]) for r in shared_values({"staff": staff}).collect()}
    assert got == {("boss", "id"): (1, 0), ("id", "boss"): (1, 2)}


def test_empty_tables_share_nothing(spark):
    assert shared_values({"t": spark.createDataFrame([], "a string, b string")}).isEmpty()
