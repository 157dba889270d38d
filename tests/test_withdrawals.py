"""Withdrawn files leave no trace in the mart, and stored months stay as they were."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martsmith.operators.incremental import reconcile
from martsmith.plans import withdrawals
from martsmith.plans.customer_months import extend_customer_months
from martsmith.plans.nightly import tables_in_force
from martsmith.plans.order_loads import stored_fact
from martsmith.sources.partitioned import PartitionedTable
from martsmith.sources.store import TableStore, new_run_dir
from martsmith.sources.tables import ORDER_STATUS_CODES, RAW_CUSTOMERS, RAW_ORDERS, source_scan


def test_withdrawal_stops_safely_and_happens_once(spark, sf_small, monkeypatch):
    store = TableStore(spark, new_run_dir(spark, "test_withdrawals"))
    feeds = {name: source_scan(spark, sf_small, name) for name in (RAW_ORDERS, RAW_CUSTOMERS)}
    withdrawals.start_mart(store, feeds)
    before = stored_fact(tables_in_force(store)).read()
    faulty = {name: df.where("ingest_date LIKE '2025-06-%'") for name, df in feeds.items()}

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):  # all tables are written, but not put in force
        m.setattr(withdrawals, "finish_night", stop)
        withdrawals.withdraw_files(store, faulty)
    assert reconcile(before, stored_fact(tables_in_force(store)).read()).isEmpty()

    assert withdrawals.withdraw_files(store, faulty).where("action <> 'kept'").count() > 0
    mart = tables_in_force(store)
    batches = faulty[RAW_CUSTOMERS].select("_batch_id").distinct()
    customers = withdrawals.stored_feed(mart, RAW_CUSTOMERS).read()
    assert reconcile(customers, feeds[RAW_CUSTOMERS].join(batches, "_batch_id", "left_anti")).isEmpty()
    assert mart.read("snap_customers").join(customers, "customer_id", "left_anti").isEmpty()
    assert withdrawals.withdraw_files(store, faulty).where("action <> 'kept'").isEmpty()
    assert tables_in_force(store).root == mart.root


def test_deleting_rewrites_only_partitions_with_such_rows(spark):
    table = PartitionedTable(TableStore(spark, new_run_dir(spark, "test_delete")), "t", F.col("part"))
    table.replace(spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 1)], "part string, k int"))
    files = set(table.read().inputFiles())
    left = table.delete(spark.createDataFrame([(1,), (9,)], "k int"), "k")
    assert {tuple(r) for r in left.collect()} == {("a", 2), ("b", 3)}
    assert len(set(left.inputFiles()) & files) == 1
    table.put_partitions(spark.createDataFrame([("b", 4), ("d", 5)], "part string, k int"))
    assert {tuple(r) for r in table.read().collect()} == {("a", 2), ("b", 4), ("d", 5)}


def test_rows_that_land_later_leave_stored_months_as_they_are(spark, sf_small):
    store = TableStore(spark, new_run_dir(spark, "test_months"))
    orders, customers, codes = (source_scan(spark, sf_small, name) for name in (RAW_ORDERS, RAW_CUSTOMERS, ORDER_STATUS_CODES))
    first = extend_customer_months(store, orders, customers, codes, dt.date(2023, 6, 1))
    again = extend_customer_months(store, orders.limit(0), customers.withColumn("tier", F.lit("new")), codes, dt.date(2023, 7, 1))
    assert reconcile(first, again.where("month_start < '2023-07-01'")).isEmpty()
    assert {r[0] for r in again.where("month_start = '2023-07-01'").select("tier").distinct().collect()} == {"new"}
