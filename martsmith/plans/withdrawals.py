"""Withdraw landed files found faulty from the whole mart, as if they had never arrived.

The raw feeds, customer history, dimension and order fact of a withdrawal are put in force together
by the record of runs, written last. A withdrawal that stops half-way changes nothing that readers see.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.operators.incremental import keyed_changes
from martsmith.operators.joins import lookup_join
from martsmith.plans import sales
from martsmith.plans.build import BUILD_RUN_TS
from martsmith.plans.customer_history import HISTORY_COLUMNS
from martsmith.plans.nightly import NightTables, finish_night, tables_in_force
from martsmith.plans.order_loads import fact_sql, load_fact, stored_fact
from martsmith.sources.partitioned import PartitionedTable
from martsmith.sources.store import TableStore, new_run_dir
from martsmith.sources.tables import RAW_CUSTOMERS, RAW_ORDERS, latest_sql, source_scan

FILE = "_batch_id"


def stored_feed(store: TableStore, name: str) -> PartitionedTable:
    """A raw feed of the mart, in partitions by the month in which its rows were loaded."""
    return PartitionedTable(store, name, F.substring("ingest_date", 1, 7))


def start_mart(store: TableStore, feeds: Mapping[str, DataFrame], run_ts: str = BUILD_RUN_TS) -> None:
    """Store the order and customer feeds, build the mart from them and put all of it in force."""
    night = NightTables(store, None)
    orders, customers = (stored_feed(night, name).replace(feeds[name]) for name in (RAW_ORDERS, RAW_CUSTOMERS))
    load_fact(night, orders, customers, run_ts)
    finish_night(store, night, run_ts, None)


def withdraw_files(store: TableStore, faulty: Mapping[str, DataFrame], run_ts: str = BUILD_RUN_TS) -> DataFrame:
    """Take all rows of the ``faulty`` files (``_batch_id`` by feed) out of the mart in force.

    Returns one row per order that the fact had, with its values now and the ``action`` taken: ``removed`` (all
    values are NULL), ``replaced`` or ``kept``. Only partitions with withdrawn rows are rewritten in the raw feeds,
    and only those with removed or replaced orders in the fact. Customers in a faulty file get the history that a
    first snapshot of their remaining rows gives; the others keep theirs. Orders are rebuilt if a
    faulty file held one of their rows or their customer. Withdrawing the same files again changes nothing.
    """
    night = NightTables(store, tables_in_force(store))
    feeds = {name: stored_feed(night, name) for name in (RAW_ORDERS, RAW_CUSTOMERS)}
    files = {name: night.write(faulty[name].select(FILE).distinct(), f"{name}_faulty") for name in feeds}
    orders_hit, customers_hit = (
        night.write(feeds[name].read().join(files[name], FILE, "left_semi").select(key).distinct(), f"{name}_hit")
        for name, key in ((RAW_ORDERS, "order_id"), (RAW_CUSTOMERS, "customer_id")))
    table = stored_fact(night)
    before = table.read()
    columns = ["order_id", *[c for c in sales.FACT_COLUMNS if c != "order_id"]]
    if orders_hit.isEmpty() and customers_hit.isEmpty():
        return before.select(*columns, F.lit("kept").alias("action"))

    orders, customers = (feeds[name].delete(files[name], FILE) for name in (RAW_ORDERS, RAW_CUSTOMERS))
    current = sales.current_customers(customers).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        again = sales.customer_history_first_run(current.join(customers_hit, "customer_id", "left_semi"))
        others = night.read("snap_customers").join(customers_hit, "customer_id", "left_anti")
        history = night.write(others.select(*HISTORY_COLUMNS).unionByName(again.select(*HISTORY_COLUMNS)), "snap_customers")
        dim = night.write(sales.dim_customers(history), "dim_customers")

        theirs = lookup_join(before.select("order_id", "customer_id"), customers_hit, "customer_id", "left_semi")
        reached = night.write(theirs.select("order_id").unionByName(orders_hit).distinct(), "orders_reached")
        rebuilt = night.write(sales.build_fact(sales.current_orders(orders.join(reached, "order_id", "left_semi")), current, dim), "orders_rebuilt")
    finally:
        current.unpersist()
    changes = keyed_changes(before.join(reached, "order_id", "left_semi"), rebuilt, "order_id").where("action <> 'kept'")
    changes = night.write(changes, "fact_orders_changes")
    after = table.merge(rebuilt.join(changes, "order_id", "left_semi"), "order_id", gone=changes.where("action = 'removed'"))
    finish_night(store, night, run_ts, None)
    return (before.select("order_id").join(after, "order_id", "left").join(changes, "order_id", "left")
            .select(*columns, F.coalesce("action", F.lit("kept")).alias("action")))


def june_files_withdrawn(spark: SparkSession, root: str) -> DataFrame:
    """The mart's orders after all files with rows loaded in June 2025 are withdrawn."""
    store = TableStore(spark, new_run_dir(spark, "withdrawals"))
    feeds = {name: source_scan(spark, root, name) for name in (RAW_ORDERS, RAW_CUSTOMERS)}
    start_mart(store, feeds)
    return withdraw_files(store, {name: df.where(F.col("ingest_date").between("2025-06-01", "2025-06-30")) for name, df in feeds.items()})


def _fact_of(where: str) -> str:
    orders, customers = (latest_sql(t, k, ("updated_at", "_ingest_timestamp"), where.format(t))
                         for t, k in ((RAW_ORDERS, "order_id"), (RAW_CUSTOMERS, "customer_id")))
    return fact_sql(f"({orders})", f"({customers})")


JUNE_FILES_WITHDRAWN_SQL = f"""
WITH b AS ({_fact_of("TRUE")}),
     a AS ({_fact_of("_batch_id NOT IN (SELECT _batch_id FROM {} WHERE ingest_date BETWEEN '2025-06-01' AND '2025-06-30')")}),
     same AS (SELECT * FROM a INTERSECT SELECT * FROM b)
SELECT b.order_id, a.* EXCLUDE (order_id),
       CASE WHEN a.order_id IS NULL THEN 'removed' WHEN b.order_id IN (SELECT order_id FROM same) THEN 'kept' ELSE 'replaced' END AS action
FROM b LEFT JOIN a ON a.order_id = b.order_id
"""
