"""Loading landed files into raw tables, and generating example tables.

The loaders take the folder of landed files as an argument, write the loaded
table through a :class:`TableStore` and record its row count, so the load is
audited and a failed load leaves the previous table in force.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martsmith.datasets.generate import Sizes, generate_sales_tables
from martsmith.operators.checks import ContractFailure
from martsmith.operators.profile import column_audit, type_drift
from martsmith.plans.build import run_build
from martsmith.sources.csv import csv_union_by_name, seed_load
from martsmith.sources.store import TableStore, new_run_dir, record_row_counts
from martsmith.sources.tables import (RAW_CUSTOMERS, RAW_ORDER_ITEMS, RAW_ORDERS, RAW_PRODUCTS, RAW_TABLES, feed_schema,
                                      source_scan)

STATUS_SEED_SCHEMA = T.StructType([
    T.StructField("order_status", T.StringType()),
    T.StructField("status_description", T.StringType()),
    T.StructField("is_terminal_state", T.BooleanType()),
    T.StructField("sort_order", T.IntegerType()),
])


def load_feed(store: TableStore, landing: str, table: str) -> DataFrame:
    """Load every landed CSV file under ``landing`` as one raw feed, matching columns by header name."""
    return store.write(csv_union_by_name(store.spark, landing, feed_schema(table), multi_line=True), table)


def load_order_item_files(store: TableStore, landing: str) -> DataFrame:
    """Load every landed order-line CSV under ``landing`` by header name; audit the row count."""
    out = load_feed(store, landing, RAW_ORDER_ITEMS)
    record_row_counts(store, [RAW_ORDER_ITEMS], "raw_load_audit")
    return out


def load_feeds(store: TableStore, landing: str) -> dict[str, DataFrame]:
    """Load all four raw feeds, each from its own folder under ``landing``, and record their row counts."""
    tables = {name: load_feed(store, f"{landing}/{name}", name) for name in RAW_TABLES}
    record_row_counts(store, list(tables), "raw_load_audit")
    return tables


def audit_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """How far each column of the tables is filled, and its lowest and highest value."""
    return reduce(DataFrame.unionByName, [column_audit(df).select(F.lit(name).alias("table_name"), "*")
                                          for name, df in tables.items()])


def compare_feed_types(store: TableStore, delivered: dict[str, DataFrame], declared: dict[str, T.StructType]) -> DataFrame:
    """Write and return a report of the feeds' names and types against the declared ones."""
    return store.write(reduce(DataFrame.unionByName, [
        type_drift(delivered[name], schema).select(F.lit(name).alias("table_name"), "*")
        for name, schema in declared.items()]), "type_drift_report")


def build_if_complete(store: TableStore, delivered: dict[str, DataFrame], declared: dict[str, T.StructType]) -> DataFrame:
    """Compare the feeds with their declared types, then build the marts, unless a declared column is missing.

    Raises ContractFailure in that case, with the missing columns; the report stays in the store.
    """
    report = compare_feed_types(store, delivered, declared)
    missing = report.where("status = 'missing'").collect()
    if missing:
        raise ContractFailure("missing columns: " + ", ".join(f"{r['table_name']}.{r['column_name']}" for r in missing))
    return run_build(store, delivered[RAW_ORDERS], delivered[RAW_CUSTOMERS])


def load_status_seed(store: TableStore, path: str) -> DataFrame:
    """Load the order status lookup from its CSV with declared types and store it."""
    return store.write(seed_load(store.spark, path, STATUS_SEED_SCHEMA), "order_status_codes")


def sizes_of(spark: SparkSession, root: str) -> Sizes:
    """Table sizes matching the given feeds: distinct keys of each raw table."""
    def n(name: str, key: str) -> int:
        return source_scan(spark, root, name).agg(F.count_distinct(key)).first()[0] or 1
    return Sizes(customers=n(RAW_CUSTOMERS, "customer_id"), orders=n(RAW_ORDERS, "order_id"),
                 order_items=n(RAW_ORDER_ITEMS, "order_item_id"),
                 products=n(RAW_PRODUCTS, "product_id"))


def generated_tables(spark: SparkSession, root: str) -> DataFrame:
    """Generate clean tables as large as the given feeds; store them and return the orders."""
    store = TableStore(spark, new_run_dir(spark, "fixture_generation"))
    tables = generate_sales_tables(spark, sizes_of(spark, root))
    written = {name: store.write(df, name) for name, df in tables.items()}
    record_row_counts(store, list(tables), "generated_row_counts")
    return written[RAW_ORDERS]
