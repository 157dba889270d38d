"""Multi-run scenarios of the nightly loads on the generated example tables."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from martsmith.datasets.generate import Sizes, generate_sales_tables
from martsmith.operators.incremental import reconcile
from martsmith.plans import sales
from martsmith.plans.order_loads import load_fact
from martsmith.sources.store import TableStore, new_run_dir

RUN1 = "2024-08-01 00:00:00"
RUN2 = "2024-09-01 00:00:00"


@pytest.fixture(scope="module")
def tables(spark):
    return {k: v.cache() for k, v in generate_sales_tables(spark, Sizes()).items()}


def _store(spark, name):
    return TableStore(spark, new_run_dir(spark, name))


def _newest(tables) -> dt.datetime:
    """The greatest update time of the orders, which a first load leaves as watermark."""
    return tables["raw_orders"].agg(F.max("updated_at")).first()[0]


def _extra_orders(tables, rows):
    """Order rows copied from order 2 with new ids, statuses and update times."""
    base = tables["raw_orders"].where("order_id = 'ORD-000002'")
    out = None
    for order_id, status, updated in rows:
        r = base.withColumn("order_id", F.lit(order_id)).withColumn(
            "order_status", F.lit(status)).withColumn(
            "updated_at", F.lit(updated).cast("timestamp_ntz")).withColumn(
            "_ingest_timestamp", F.lit("2024-03-02 02:00:00").cast("timestamp_ntz")).withColumn(
            "ingest_date", F.lit("2024-03-02"))
        out = r if out is None else out.unionByName(r)
    return out


def test_rerun_with_no_change_changes_nothing(spark, tables):
    store = _store(spark, "pipeline_rerun")
    first = load_fact(store, tables["raw_orders"], tables["raw_customers"], RUN1).cache()
    history = store.read("snap_customers").cache()
    again = load_fact(store, tables["raw_orders"], tables["raw_customers"], RUN2)
    assert reconcile(first, again).count() == 0
    assert reconcile(history, store.read("snap_customers")).count() == 0


def test_late_tied_and_null_updates_wait_for_a_full_refresh(spark, tables):
    store = _store(spark, "pipeline_late")
    load_fact(store, tables["raw_orders"], tables["raw_customers"], RUN1)
    # Made-up late orders: one tied with the watermark, one older, one without a time.
    late = _extra_orders(tables, [("ORD-900001", "pending", str(_newest(tables))),
                                  ("ORD-900002", "pending", "2024-02-01 00:00:00"),
                                  ("ORD-900003", "pending", None)])
    orders = tables["raw_orders"].unionByName(late)
    fact = load_fact(store, orders, tables["raw_customers"], RUN2)
    assert fact.count() == 50
    refreshed = load_fact(store, orders, tables["raw_customers"], RUN2, full_refresh=True)
    assert refreshed.count() == 53


def test_changed_and_new_orders_are_merged(spark, tables):
    store = _store(spark, "pipeline_merge")
    load_fact(store, tables["raw_orders"], tables["raw_customers"], RUN1)
    later = str(_newest(tables) + dt.timedelta(days=1))
    changes = _extra_orders(tables, [("ORD-000001", "cancelled", later), ("ORD-000051", "pending", later)])
    fact = load_fact(store, tables["raw_orders"].unionByName(changes),
                     tables["raw_customers"], RUN2)
    assert fact.count() == 51
    assert fact.where("order_id = 'ORD-000001'").first()["order_status"] == "cancelled"


def test_customer_change_opens_a_version_but_keeps_the_key_and_old_fact_values(spark, tables):
    store = _store(spark, "pipeline_scd")
    load_fact(store, tables["raw_orders"], tables["raw_customers"], RUN1)
    c2 = (tables["raw_customers"].where("customer_id = 'CUST-00002'")
          .withColumn("tier", F.lit("Diamond"))
          .withColumn("updated_at", F.lit("2024-07-01 00:00:00").cast("timestamp_ntz")))
    customers = tables["raw_customers"].unionByName(c2)
    fact = load_fact(store, tables["raw_orders"], customers, RUN2)
    history = store.read("snap_customers")
    assert history.count() == 21
    split = history.where("customer_id = 'CUST-00002'").orderBy("valid_from").collect()
    assert split[0]["valid_to"] == dt.datetime(2024, 7, 1) == split[1]["valid_from"]
    dim = store.read("dim_customers")
    assert dim.count() == 20
    orders_of_c2 = fact.where("customer_id = 'CUST-00002'").collect()
    placed = tables["raw_orders"].where("customer_id = 'CUST-00002'").select("order_id").distinct().collect()
    assert {r["order_id"] for r in orders_of_c2} == {r["order_id"] for r in placed} != set()
    # Their update times did not move, so they keep the tier they were loaded with.
    assert all(r["customer_tier"] != "Diamond" for r in orders_of_c2)


def test_customer_not_yet_snapshotted_gives_null_key_but_segment(spark, tables):
    customers = tables["raw_customers"]
    dim = sales.dim_customers(sales.customer_history_first_run(
        sales.current_customers(customers.where("customer_id <> 'CUST-00005'"))))
    fact = sales.build_fact(sales.current_orders(tables["raw_orders"]),
                            sales.current_customers(customers), dim)
    rows = fact.where("customer_id = 'CUST-00005'").collect()
    assert rows and all(r["customer_key"] is None and r["customer_segment"] for r in rows)


def test_duplicated_customer_multiplies_orders(spark, tables):
    orders = tables["raw_orders"].groupBy("customer_id").count().orderBy(F.desc("count")).first()
    customers = tables["raw_customers"].unionByName(
        tables["raw_customers"].where(F.col("customer_id") == orders["customer_id"]))
    joined = sales.orders_with_customers(sales.stage_orders(tables["raw_orders"]),
                                         sales.stage_customers(customers))
    assert joined.count() == 50 + orders["count"]


def test_staging_rejects_malformed_dates_and_oversized_amounts(spark, tables):
    bad_date = tables["raw_orders"].limit(1).withColumn("order_date", F.lit("2024-13-45"))
    with pytest.raises(Exception):
        sales.stage_orders(bad_date).collect()
    big = tables["raw_orders"].limit(1).withColumn(
        "total_amount", F.lit(decimal.Decimal("10000000000")).cast("decimal(18,3)"))
    with pytest.raises(Exception):
        sales.stage_orders(big).collect()


def test_restart_after_history_write_leaves_one_clean_run(spark, tables):
    from martsmith.plans.build import run_build
    clean_store = _store(spark, "pipeline_clean")
    clean = run_build(clean_store, tables["raw_orders"], tables["raw_customers"]).cache()
    store = _store(spark, "pipeline_restart")
    run_build(store, tables["raw_orders"], tables["raw_customers"], steps=("stage", "snapshot"))
    assert store.read("fact_orders") is None
    fact = run_build(store, tables["raw_orders"], tables["raw_customers"])
    history = store.read("snap_customers")
    assert history.count() == history.select("customer_id").distinct().count() == 20
    assert reconcile(clean, fact).count() == 0
    assert reconcile(clean_store.read("snap_customers"), history).count() == 0
