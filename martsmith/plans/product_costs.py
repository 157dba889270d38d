"""What products cost over time, and the margin of each order line at the cost of its day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.operators.history import as_of_join, content_history
from martsmith.operators.incremental import reconcile
from martsmith.operators.joins import hot_keys, lookup_join
from martsmith.plans import sales
from martsmith.sources.store import TableStore, new_run_dir
from martsmith.sources.tables import RAW_ORDER_ITEMS, RAW_ORDERS, RAW_PRODUCTS, latest_sql, source_scan

#: Columns whose change opens a version of a product.
TRACKED = ("product_name", "category", "subcategory", "brand", "unit_price", "cost_price", "weight_kg", "is_active", "created_at")


def load_price_history(store: TableStore, raw_products: DataFrame) -> DataFrame:
    """Store the catalog's history; a run that finds the stored one unchanged writes nothing."""
    history = content_history(raw_products, "product_id", "_ingest_timestamp", TRACKED)
    stored = store.read("product_history")
    if stored is not None and reconcile(stored, history).isEmpty():
        return stored
    return store.write(history, "product_history")


def line_margins(raw_order_items: DataFrame, raw_orders: DataFrame, history: DataFrame) -> DataFrame:
    """Cost and margin of each current order line, at the product's cost when its order was placed.

    Cost, and with it the margin, is NULL for an unknown order or product and for orders placed
    before the product's first version.
    """
    lines = sales.current_lines(raw_order_items, "order_id", "product_id", "quantity", "line_total")
    placed = sales.current_orders(raw_orders, "created_at").select("order_id", F.col("created_at").alias("placed_at"))
    lines = lookup_join(lines, placed, "order_id", hot={})
    costed = as_of_join(lines, history.select("product_id", "cost_price", "valid_from", "valid_to"), "product_id", "placed_at", ["cost_price"],
                        hot_keys(raw_order_items, "product_id"))
    cost = F.col("quantity") * F.col("cost_price")
    return costed.select("order_item_id", "order_id", "product_id", "quantity", "line_total", "placed_at", "cost_price",
                         cost.alias("line_cost"), (F.col("line_total") - cost).alias("margin"))


def product_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions of the product catalog by load time."""
    return load_price_history(TableStore(spark, new_run_dir(spark, "product_history")), source_scan(spark, root, RAW_PRODUCTS))


def margins_by_line(spark: SparkSession, root: str) -> DataFrame:
    """Every order line with its cost and margin."""
    return line_margins(source_scan(spark, root, RAW_ORDER_ITEMS), source_scan(spark, root, RAW_ORDERS), product_history(spark, root))


# ---------------------------------------------------------------- the same results in SQL

_COLUMNS = ", ".join(TRACKED)
_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER loads" for c in TRACKED)

PRODUCT_HISTORY_SQL = f"""
WITH l AS (SELECT product_id, {_COLUMNS}, _ingest_timestamp AS valid_from FROM raw_products
           QUALIFY row_number() OVER (PARTITION BY product_id, _ingest_timestamp
                                      ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in TRACKED)}) = 1),
     v AS (SELECT *, row_number() OVER loads = 1 OR {_CHANGED} AS opens
           FROM l WINDOW loads AS (PARTITION BY product_id ORDER BY valid_from))
SELECT product_id, {_COLUMNS}, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to
FROM v WHERE opens
"""

_LINES = latest_sql("raw_order_items", "order_item_id", ("_ingest_timestamp",), "TRUE", ("order_item_id", "order_id", "product_id", "quantity", "line_total", "_ingest_timestamp"))
_PLACED = latest_sql("raw_orders", "order_id", ("updated_at", "_ingest_timestamp"), "TRUE", ("order_id", "created_at", "updated_at", "_ingest_timestamp"))

LINE_MARGINS_SQL = f"""
WITH h AS ({PRODUCT_HISTORY_SQL})
SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.line_total, o.created_at AS placed_at, h.cost_price,
       i.quantity * h.cost_price AS line_cost, i.line_total - i.quantity * h.cost_price AS margin
FROM ({_LINES}) i LEFT JOIN ({_PLACED}) o ON i.order_id = o.order_id
LEFT JOIN h ON i.product_id = h.product_id AND h.valid_from <= o.created_at AND (h.valid_to IS NULL OR o.created_at < h.valid_to)
"""
