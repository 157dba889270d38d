"""Reading the landed raw tables.

Every raw table is one Parquet data set under a root folder. Reads are lazy
and typed, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_ORDERS = "raw_orders"
RAW_CUSTOMERS = "raw_customers"
RAW_ORDER_ITEMS = "raw_order_items"
RAW_PRODUCTS = "raw_products"
ORDER_STATUS_CODES = "order_status_codes"

RAW_TABLES = (RAW_ORDERS, RAW_CUSTOMERS, RAW_ORDER_ITEMS, RAW_PRODUCTS)

# Natural key of each raw feed.
RAW_KEYS = {
    RAW_ORDERS: "order_id",
    RAW_CUSTOMERS: "customer_id",
    RAW_ORDER_ITEMS: "order_item_id",
    RAW_PRODUCTS: "product_id",
}

# Column order of each raw feed as landed.
RAW_COLUMNS = {
    RAW_ORDERS: ("order_id", "customer_id", "order_date", "order_status", "channel",
                 "shipping_city", "shipping_state", "shipping_country", "created_at",
                 "updated_at", "total_amount", "_ingest_timestamp", "_source_file",
                 "_batch_id", "ingest_date"),
    RAW_CUSTOMERS: ("customer_id", "first_name", "last_name", "email", "phone", "segment",
                    "tier", "city", "state", "country", "created_at", "updated_at",
                    "_ingest_timestamp", "_source_file", "_batch_id", "ingest_date"),
    RAW_ORDER_ITEMS: ("order_item_id", "order_id", "product_id", "quantity", "unit_price",
                      "discount_pct", "line_total", "_ingest_timestamp", "_source_file",
                      "_batch_id", "ingest_date"),
    RAW_PRODUCTS: ("product_id", "product_name", "category", "subcategory", "brand",
                   "unit_price", "cost_price", "weight_kg", "is_active", "created_at",
                   "_ingest_timestamp", "_source_file", "_batch_id", "ingest_date"),
}

# Types of the raw columns that aren't text; a name has the same type in every feed.
COLUMN_TYPES = {
    "order_date": T.DateType(), "quantity": T.IntegerType(),
    **dict.fromkeys(("created_at", "updated_at", "_ingest_timestamp"), T.TimestampNTZType()),
    **dict.fromkeys(("total_amount", "unit_price", "discount_pct", "line_total", "cost_price", "weight_kg"),
                    T.DecimalType(18, 3)),
}


def feed_schema(table: str) -> T.StructType:
    """Columns and types of a raw feed."""
    return T.StructType([T.StructField(c, COLUMN_TYPES.get(c, T.StringType())) for c in RAW_COLUMNS[table]])


def latest_sql(table: str, keys: str, order: tuple[str, ...], where: str = "TRUE",
               columns: tuple[str, ...] | None = None) -> str:
    """SQL for the latest row per key, with the same deterministic tie-break as the jobs.

    ``order`` lists the columns that decide, each greatest first with NULL
    lowest; every other column of the table then breaks remaining ties the
    same way. ``columns`` narrows the table first, as a job's projection does.
    """
    cols = columns or RAW_COLUMNS[table]
    key_set = {k.strip() for k in keys.split(",")}
    rest = [c for c in cols if c not in key_set and c not in order]
    ordering = ", ".join(f"{c} DESC NULLS LAST" for c in (*order, *rest))
    select = ", ".join(cols)
    return (f"SELECT {select} FROM {table} WHERE {where} "
            f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {ordering}) = 1")


# Columns added by ingestion to every raw table.
INGEST_COLUMNS = ("_ingest_timestamp", "_source_file", "_batch_id", "ingest_date")


def table_path(root: str, name: str) -> str:
    root = root.rstrip("/")
    return f"{root}/{name}.parquet"


def source_scan(spark: SparkSession, root: str | None, name: str) -> DataFrame:
    """Read a declared raw table from the folder ``root``, or from the catalog if ``root`` is None."""
    if root is None:
        return spark.table(name)
    return spark.read.parquet(table_path(root, name))


def read_raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All raw feeds plus the status lookup, keyed by table name."""
    names = RAW_TABLES + (ORDER_STATUS_CODES,)
    return {n: source_scan(spark, root, n) for n in names}
