"""The nightly build of the sales mart and the jobs that run parts of it.

Order of a build: stage the feeds as views, snapshot customer history, write
the customer dimension from the open versions, then write the order fact.
Every written table goes through a :class:`TableStore`, so a stopped build
leaves the previous committed versions in force, and a restart simply runs
the steps again: the snapshot of an unchanged source changes nothing and the
dimension and fact are rebuilt from it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.operators.joins import hot_keys
from martsmith.sources.store import TableStore, materialize_view, new_run_dir, record_row_counts
from martsmith.sources.tables import RAW_CUSTOMERS, RAW_ORDERS, latest_sql, source_scan
from martsmith.plans import sales
from martsmith.plans.customer_history import guarded_snapshot

# The build's snapshot time in the examples: after every row of the feeds.
BUILD_RUN_TS = "2026-03-01 00:00:00"

# Tables a build writes, in order.
BUILD_TABLES = ("snap_customers", "dim_customers", "fact_orders")
BUILD_STEPS = ("stage", "snapshot", "dimension", "fact", "audit")


def run_build(store: TableStore, raw_orders: DataFrame, raw_customers: DataFrame,
              run_ts: str = BUILD_RUN_TS, steps=BUILD_STEPS) -> DataFrame | None:
    """Run the given build steps in order and return the stored fact (if built).

    Each step reads the committed output of the one before, so any prefix of
    the steps followed by a full run leaves the same stored tables as one
    clean run.
    """
    if "stage" in steps:
        materialize_view(sales.stage_orders(raw_orders), "stg_orders")
        materialize_view(sales.stage_customers(raw_customers), "stg_customers")
    # The current customers feed both the snapshot and the fact: keep them
    # (spilling to disk as needed) for the length of the run.
    cur_customers = sales.current_customers(raw_customers).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _run_steps(store, raw_orders, cur_customers, run_ts, steps)
    finally:
        cur_customers.unpersist()


def _run_steps(store: TableStore, raw_orders: DataFrame, cur_customers: DataFrame,
               run_ts: str, steps) -> DataFrame | None:
    if "snapshot" in steps:
        guarded_snapshot(store, cur_customers, run_ts)
    if "dimension" in steps:
        store.write(sales.dim_customers(store.read("snap_customers")), "dim_customers")
    fact = None
    if "fact" in steps:
        fact = store.write(
            sales.build_fact(sales.current_orders(raw_orders), cur_customers,
                             store.read("dim_customers"),
                             hot=hot_keys(raw_orders, "customer_id")),
            "fact_orders")
    if "audit" in steps:
        record_row_counts(store, list(BUILD_TABLES), "build_row_counts")
    return fact if fact is not None else store.read("fact_orders")


def _raw(spark: SparkSession, root: str):
    return source_scan(spark, root, RAW_ORDERS), source_scan(spark, root, RAW_CUSTOMERS)


# ---------------------------------------------------------------- jobs


def staged_orders(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders, published as the view ``stg_orders``: one row per raw row."""
    raw = source_scan(spark, root, RAW_ORDERS)
    materialize_view(sales.stage_orders(raw), "stg_orders")
    return spark.table("stg_orders")


def staged_customers(spark: SparkSession, root: str) -> DataFrame:
    """Staged customers, published as the view ``stg_customers``: one row per raw row."""
    raw = source_scan(spark, root, RAW_CUSTOMERS)
    materialize_view(sales.stage_customers(raw), "stg_customers")
    return spark.table("stg_customers")


def latest_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every order: its latest version in the order feed."""
    return sales.current_orders(source_scan(spark, root, RAW_ORDERS))


def latest_customers(spark: SparkSession, root: str) -> DataFrame:
    """Current profile of every customer: its latest version in the customer feed."""
    return sales.current_customers(source_scan(spark, root, RAW_CUSTOMERS))


def orders_enriched_with_customers(spark: SparkSession, root: str) -> DataFrame:
    """Each current order with the attributes of its current customer."""
    orders, customers = _raw(spark, root)
    return sales.orders_with_customers(
        sales.stage_orders(sales.current_orders(orders)),
        sales.stage_customers(sales.current_customers(customers)),
        hot=hot_keys(orders, "customer_id"))


def customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension after a first snapshot, written as a table."""
    _, customers = _raw(spark, root)
    store = TableStore(spark, new_run_dir(spark, "dim_customers"))
    history = store.write(sales.customer_history_first_run(sales.current_customers(customers)),
                          "snap_customers")
    return store.write(sales.dim_customers(history), "dim_customers")


def nightly_build(spark: SparkSession, root: str) -> DataFrame:
    """Whole first build: staged views, history, dimension, fact and row counts."""
    orders, customers = _raw(spark, root)
    store = TableStore(spark, new_run_dir(spark, "sales_mart_build"))
    return run_build(store, orders, customers)


def full_refresh_fact(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the fact from all raw rows and replace a stored (stale) one.

    The stored fact here is an earlier build over the loads before July 2025;
    the refresh ignores it, writes a new version only once complete, and
    records the new watermark (its greatest ``updated_at``).
    """
    orders, customers = _raw(spark, root)
    store = TableStore(spark, new_run_dir(spark, "fact_full_refresh"))
    early = F.col("ingest_date") < "2025-07-01"
    hot = hot_keys(orders, "customer_id")
    write_rebuilt_fact(store, orders.where(early), customers.where(early), hot)
    fact = write_rebuilt_fact(store, orders, customers, hot)
    store.write(fact.agg(F.max("updated_at").alias("watermark")), "fact_orders_watermark")
    return fact


def write_rebuilt_fact(store: TableStore, raw_orders: DataFrame, raw_customers: DataFrame,
                       hot: dict | None = None) -> DataFrame:
    """Rebuild the fact from all raw rows, ignoring any stored state, and store it.

    The dimension keys are those a first snapshot of the same customers
    would give; the current customers are computed once for both uses. The
    new version replaces the stored fact only once it is complete.
    """
    customers = sales.current_customers(raw_customers).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dim = sales.dim_customers(sales.customer_history_first_run(customers))
        fact = sales.build_fact(sales.current_orders(raw_orders), customers, dim, hot=hot)
        return store.write(fact, "fact_orders")
    finally:
        customers.unpersist()


def rerun_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """A first build stopped after the history write, then started again in full."""
    orders, customers = _raw(spark, root)
    store = TableStore(spark, new_run_dir(spark, "mart_rerun"))
    run_build(store, orders, customers, steps=("stage", "snapshot"))
    return run_build(store, orders, customers)


# ---------------------------------------------------------------- the same results in SQL
# Each statement runs over the raw tables registered as views under their own
# names and states what the job above returns.

CURRENT_ORDERS_SQL = latest_sql(RAW_ORDERS, "order_id", ("updated_at", "_ingest_timestamp"))

CURRENT_CUSTOMERS_SQL = latest_sql(RAW_CUSTOMERS, "customer_id", ("updated_at", "_ingest_timestamp"))

STAGED_ORDERS_SQL = """
SELECT order_id, customer_id, order_date, order_status, channel AS order_channel,
       shipping_city, shipping_state, shipping_country,
       CAST(round(total_amount, 2) AS DECIMAL(12,2)) AS order_amount, created_at, updated_at
FROM raw_orders
"""

STAGED_CUSTOMERS_SQL = """
SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
       lower(email) AS email, phone, segment AS customer_segment, tier AS customer_tier,
       city, state, country, created_at, updated_at
FROM raw_customers
"""

ORDERS_WITH_CUSTOMERS_SQL = f"""
WITH o AS ({CURRENT_ORDERS_SQL}), c AS ({CURRENT_CUSTOMERS_SQL})
SELECT o.order_id, o.customer_id, o.order_date, o.order_status, o.channel AS order_channel,
       o.shipping_city, o.shipping_state, o.shipping_country,
       CAST(round(o.total_amount, 2) AS DECIMAL(12,2)) AS order_amount,
       o.created_at AS order_created_at, o.updated_at AS order_updated_at,
       c.first_name || ' ' || c.last_name AS customer_name, c.segment AS customer_segment,
       c.tier AS customer_tier, lower(c.email) AS customer_email, c.city AS customer_city,
       c.state AS customer_state, c.country AS customer_country
FROM o LEFT JOIN c ON o.customer_id = c.customer_id
"""

CUSTOMER_DIMENSION_SQL = f"""
WITH c AS ({CURRENT_CUSTOMERS_SQL})
SELECT md5(customer_id) AS customer_key, customer_id, first_name, last_name,
       lower(email) AS email, phone, segment AS customer_segment, tier AS customer_tier,
       city, state, country, created_at, updated_at, updated_at AS scd_valid_from,
       md5(customer_id || '|' || CAST(updated_at AS VARCHAR)) AS scd_id
FROM c WHERE updated_at IS NOT NULL
"""

FACT_ORDERS_SQL = f"""
WITH o AS ({CURRENT_ORDERS_SQL}), c AS ({CURRENT_CUSTOMERS_SQL})
SELECT md5(o.order_id) AS order_key, o.order_id, o.customer_id,
       CASE WHEN c.updated_at IS NOT NULL THEN md5(c.customer_id) END AS customer_key,
       o.order_date, o.order_status, o.channel AS order_channel,
       o.shipping_city, o.shipping_state, o.shipping_country,
       c.segment AS customer_segment, c.tier AS customer_tier,
       CAST(round(o.total_amount, 2) AS DECIMAL(12,2)) AS order_amount,
       o.created_at, o.updated_at
FROM o LEFT JOIN c ON o.customer_id = c.customer_id
"""
