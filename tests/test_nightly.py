"""The nightly run from landed files, its guards, and what the loaders report about a delivery."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martsmith.datasets.generate import Sizes, generate_sales_tables
from martsmith.operators.checks import ContractFailure
from martsmith.operators.incremental import reconcile
from martsmith.operators.profile import column_audit, type_drift
from martsmith.plans.customer_history import customer_snapshot_with_partial_feed, guarded_snapshot
from martsmith.plans.loads import build_if_complete
from martsmith.plans.nightly import REPORT, RUNS, run_night, tables_in_force
from martsmith.plans.quality import source_report
from martsmith.sources.csv import EXACT_TEXT, csv_union_by_name
from martsmith.sources.store import TableStore, new_run_dir
from martsmith.sources.tables import feed_schema


@pytest.fixture(scope="module")
def tables(spark):
    """Generated feeds, with the status lookup."""
    made = {k: v.cache() for k, v in generate_sales_tables(spark, Sizes()).items()}
    made["order_status_codes"] = spark.createDataFrame(
        [("pending", "Waiting", False, 1), ("delivered", "Done", True, 4)],
        "order_status string, status_description string, is_terminal_state boolean, sort_order int")
    return made


def _land(tables, folder):
    for name, df in tables.items():
        df.write.options(**EXACT_TEXT).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(f"{folder}/{name}")


def test_a_failed_night_leaves_every_table_of_the_last_good_one(spark, tables):
    run = new_run_dir(spark, "test_nightly")
    store = TableStore(spark, f"{run}/mart")
    _land(tables, f"{run}/1")
    _land({**tables, "raw_orders": tables["raw_orders"].withColumn("channel", F.lit("partner"))}, f"{run}/2")
    moved = tables["raw_customers"].withColumn("city", F.lit("Moved")).withColumn("updated_at", F.lit("2026-03-02 12:00:00").cast("timestamp_ntz"))
    _land({**tables, "raw_customers": moved}, f"{run}/3")

    first = run_night(store, f"{run}/1", "2026-03-01 00:00:00")
    assert first.read(REPORT).count() == 80
    assert first.read("order_status_codes").count() == 2
    assert {r["table_name"]: r["row_count"] for r in first.read("raw_load_audit").collect()}["raw_orders"] == 50

    with pytest.raises(ContractFailure):
        run_night(store, f"{run}/2", "2026-03-02 00:00:00")
    assert tables_in_force(store).root == first.root
    stopped = TableStore(spark, store.read(RUNS).where("failed_gate = 'source'").first()["folder"])
    assert stopped.read(REPORT).count() == 23
    assert stopped.read("snap_customers") is None

    # The third night continues the history of the first.
    third = run_night(store, f"{run}/3", "2026-03-03 00:00:00")
    assert tables_in_force(store).root == third.root
    assert third.read("snap_customers").count() == 2 * first.read("snap_customers").count() == 40
    assert third.read("fact_orders").count() == 50


def test_a_cut_short_extract_changes_nothing_and_is_recorded(spark, tables):
    store = TableStore(spark, new_run_dir(spark, "test_guard"))
    customers = tables["raw_customers"]
    history = guarded_snapshot(store, customers, "2026-03-01 00:00:00").cache()
    assert reconcile(history, guarded_snapshot(store, customers.limit(0), "2026-03-02 00:00:00")).count() == 0
    assert guarded_snapshot(store, customers.where("customer_id > 'CUST-00005'"), "2026-03-03 00:00:00").where("valid_to IS NOT NULL").count() == 0
    # Four of twenty are just the share that may be missing.
    closed = guarded_snapshot(store, customers.where("customer_id > 'CUST-00004'"), "2026-03-04 00:00:00").where("valid_to IS NOT NULL")
    assert {r["valid_to"] for r in closed.collect()} == {dt.datetime(2026, 3, 4)} and closed.count() == 4
    runs = store.read("snap_customers_runs").orderBy("run_ts").collect()
    assert [(r["accepted"], r["missing_customers"]) for r in runs] == [(True, 0), (False, 20), (False, 5), (True, 4)]


def test_partial_feed_run_closes_only_customers_of_the_last_run(spark, sf_small):
    history = customer_snapshot_with_partial_feed(spark, sf_small)
    closed_at = {r[0] for r in history.where("customer_id NOT LIKE '%7'").select("valid_to").distinct().collect()}
    assert dt.datetime(2026, 3, 1) not in closed_at and dt.datetime(2026, 3, 2) not in closed_at


def test_text_survives_csv_unchanged(spark):
    folder = new_run_dir(spark, "test_csv")
    # Made-up awkward text: quotes, line breaks, separators, backslashes, outer spaces, empty and NULL.
    rows = [(1, 'say "hi", \\"x\\"'), (2, "two\nlines"), (3, "  spaces "), (4, ""), (5, None), (6, "\\"), (7, "é,ß\t")]
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("t", T.StringType())])
    spark.createDataFrame(rows, schema).write.options(**EXACT_TEXT).csv(folder)
    assert sorted(tuple(r) for r in csv_union_by_name(spark, folder, schema, multi_line=True).collect()) == rows


def test_drift_counts_values_that_the_declared_type_would_lose(spark):
    d = decimal.Decimal
    # Made-up deliveries: fractions, a number too large, text that is no number, NULLs and a repeated row.
    df = spark.createDataFrame(
        [(1.0, d("1.250"), "7", 1), (1.5, d("1.255"), "7.5", 1), (1e12, d("99999999999.000"), "x", 1),
         (float("nan"), None, None, 1), (None, d("0.001"), "", 1), (1.5, d("1.255"), "7.5", 1)],
        "qty double, price decimal(18,3), code string, more int")
    declared = T.StructType.fromDDL("qty int, price decimal(12,2), code int, gone date")
    got = {r["column_name"]: tuple(r)[1:] for r in type_drift(df, declared).collect()}
    assert got == {"qty": ("int", "double", "changed", 4), "price": ("decimal(12,2)", "decimal(18,3)", "changed", 4),
                   "code": ("int", "string", "changed", 4), "gone": ("date", None, "missing", 0), "more": (None, "int", "extra", 0)}
    assert {r["lost_values"] for r in type_drift(df.limit(0), declared).collect()} == {0}


def test_a_missing_column_stops_the_build(spark, tables):
    store = TableStore(spark, new_run_dir(spark, "test_drift"))
    declared = {name: feed_schema(name) for name in ("raw_orders", "raw_customers")}
    with pytest.raises(ContractFailure, match="raw_customers.tier"):
        build_if_complete(store, {**tables, "raw_customers": tables["raw_customers"].drop("tier")}, declared)
    assert store.read("fact_orders") is None
    assert build_if_complete(store, tables, declared).count() == 50


def test_audit_compares_values_in_their_own_type(spark):
    df = spark.createDataFrame([(9, "b", None), (10, "B", None), (None, "", None)], "n int, t string, none date")
    assert sorted(tuple(r) for r in column_audit(df).collect()) == [("n", 3, 2, "9", "10"), ("none", 3, 0, None, None), ("t", 3, 3, "", "b")]
    assert [tuple(r)[1:3] for r in column_audit(df.limit(0)).collect()] == [(0, 0)] * 3


def test_source_rules_read_each_table_once(spark, sf_small):
    plan = source_report(spark, sf_small)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan parquet") == 2
