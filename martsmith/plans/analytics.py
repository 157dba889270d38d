"""Reports over the mart and the current state of the feeds.

Every aggregate is a grouped aggregate with map-side partial aggregation,
so the hot customer (about a tenth of the orders) and the hot product
(about a tenth of the lines) reach the shuffle as one partial row per task.
Where a report joins lines or orders to a dimension-like table, the many
side is aggregated first and the join runs on the aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martsmith.functions.columns import hours_between, md5_key, month_start, surrogate_key, to_cents
from martsmith.operators.joins import hot_keys, lookup_join
from martsmith.plans import sales
from martsmith.plans.build import run_build
from martsmith.sources.store import TableStore, new_run_dir
from martsmith.sources.tables import (
    ORDER_STATUS_CODES,
    RAW_CUSTOMERS,
    RAW_ORDER_ITEMS,
    RAW_ORDERS,
    RAW_PRODUCTS,
    latest_sql,
    source_scan,
)


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return source_scan(spark, root, name)


def _built_fact(spark: SparkSession, root: str, job: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, job))
    return run_build(store, _raw(spark, root, RAW_ORDERS), _raw(spark, root, RAW_CUSTOMERS))


# ---------------------------------------------------------------- current state


def current_products(spark: SparkSession, root: str) -> DataFrame:
    """The most recently loaded catalog entry of every product, all columns."""
    return sales.current_products(_raw(spark, root, RAW_PRODUCTS))


def staged_products(spark: SparkSession, root: str) -> DataFrame:
    """Current catalog with prices in cents and a boolean active flag."""
    return sales.stage_products(sales.current_products(_raw(spark, root, RAW_PRODUCTS)))


def staged_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order lines from their latest load with amounts in cents."""
    return sales.stage_order_items(sales.current_lines(_raw(spark, root, RAW_ORDER_ITEMS)))


def enriched_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each current line with its current order's and product's attributes."""
    lines = sales.current_lines(_raw(spark, root, RAW_ORDER_ITEMS)).select(
        "order_item_id", "order_id", "product_id", "quantity", "line_total")
    orders = sales.current_orders(_raw(spark, root, RAW_ORDERS)).select(
        "order_id", "order_date", "customer_id", "order_status", "channel")
    products = sales.current_products(_raw(spark, root, RAW_PRODUCTS)).select(
        "product_id", "category", "brand")
    hot = hot_keys(_raw(spark, root, RAW_ORDER_ITEMS), "product_id")
    with_orders = lines.join(orders, "order_id", "left")
    return (lookup_join(with_orders, products, "product_id", "left", hot=hot)
            .select("order_item_id", "order_id", "product_id", "quantity", "line_total",
                    "order_date", "customer_id", "order_status", "channel", "category", "brand"))


def product_keys_for_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each raw order line with the product key, NULL when the product is unknown.

    The catalog is reduced to its distinct product ids before the lookup, so
    a product listed several times still matches once.
    """
    lines = _raw(spark, root, RAW_ORDER_ITEMS).select("order_item_id", "order_id", "product_id")
    known = (_raw(spark, root, RAW_PRODUCTS).select("product_id").distinct()
             .withColumn("product_key", md5_key("product_id")))
    return sales.dimension_key_lookup(lines, known, "product_id", "product_key").select(
        "order_item_id", "order_id", "product_id", "product_key")


def order_lines_fact(spark: SparkSession, root: str) -> DataFrame:
    """Line-grain fact: each current order line with its order and product keys.

    One row per order_item_id (its most recently loaded row). ``order_key``
    is the MD5 of order_id when the order exists in the order feed, and
    ``product_key`` the MD5 of product_id when the product exists in the
    catalog; otherwise NULL, with no unknown member. The order date comes from
    the current order; amounts are in cents. Hot products are salted.
    """
    raw_lines = _raw(spark, root, RAW_ORDER_ITEMS)
    lines = sales.stage_order_items(sales.current_lines(raw_lines))
    orders = sales.current_orders(_raw(spark, root, RAW_ORDERS)).select(
        "order_id", md5_key("order_id").alias("order_key"), "order_date")
    products = (_raw(spark, root, RAW_PRODUCTS).select("product_id").distinct()
                .withColumn("product_key", md5_key("product_id")))
    with_orders = lines.join(orders, "order_id", "left")
    j = lookup_join(with_orders, products, "product_id", "left",
                    hot=hot_keys(raw_lines, "product_id"))
    return j.select(md5_key("order_item_id").alias("order_item_key"), "order_key",
                    "product_key", "order_item_id", "order_id", "product_id", "order_date",
                    "quantity", "unit_price", "discount_pct", "line_total")


def order_line_keys(spark: SparkSession, root: str) -> DataFrame:
    """A collision-free surrogate key per distinct (order_id, product_id) pair."""
    pairs = _raw(spark, root, RAW_ORDER_ITEMS).select("order_id", "product_id").distinct()
    return pairs.withColumn("line_key", surrogate_key("order_id", "product_id"))


# ---------------------------------------------------------------- revenue


def revenue_by_day_and_channel(spark: SparkSession, root: str) -> DataFrame:
    """Daily orders and revenue per channel from the built order fact."""
    fact = _built_fact(spark, root, "revenue_day_channel")
    return fact.groupBy("order_date", "order_channel").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_amount").alias("revenue"))


def revenue_by_segment_and_tier(spark: SparkSession, root: str) -> DataFrame:
    """Orders, buying customers and revenue per segment and tier recorded in the fact."""
    fact = _built_fact(spark, root, "revenue_segment_tier")
    return fact.groupBy("customer_segment", "customer_tier").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("order_amount").alias("revenue"))


def revenue_by_category_and_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly lines, units and line revenue per product category."""
    lines = sales.current_lines(
        _raw(spark, root, RAW_ORDER_ITEMS), "order_id", "product_id", "quantity", "line_total")
    orders = sales.current_orders(_raw(spark, root, RAW_ORDERS), "order_date").select(
        "order_id", month_start("order_date").alias("order_month"))
    products = sales.current_products(_raw(spark, root, RAW_PRODUCTS), "category").select(
        "product_id", "category")
    per_product = (lines.join(orders, "order_id", "inner")
                   .groupBy("order_month", "product_id").agg(
                       F.count(F.lit(1)).alias("lines"),
                       F.sum("quantity").alias("units"),
                       F.sum("line_total").alias("revenue")))
    return (per_product.join(products, "product_id", "left")
            .groupBy("order_month", "category").agg(
                F.sum("lines").alias("lines"),
                F.sum("units").cast("bigint").alias("units"),
                F.sum("revenue").cast("decimal(28,3)").alias("revenue")))


def margin_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue, cost and margin per catalog product over all current lines.

    Lines are summed per product before the join, and cost is the product's
    cost price times its units, which equals the sum of per-line costs.
    """
    lines = sales.current_lines(_raw(spark, root, RAW_ORDER_ITEMS), "product_id", "quantity", "line_total")
    per_product = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("__units"), F.sum("line_total").alias("__revenue"))
    products = sales.current_products(_raw(spark, root, RAW_PRODUCTS), "cost_price").select(
        "product_id", "cost_price")
    j = products.join(per_product, "product_id", "left")
    units = F.coalesce(F.col("__units"), F.lit(0)).cast("bigint")
    revenue = F.coalesce(F.col("__revenue"), F.lit(0)).cast("decimal(28,3)")
    cost = F.when(F.col("cost_price").isNull(), F.lit(None)).otherwise(
        units.cast("decimal(20,0)") * F.col("cost_price")).cast("decimal(38,3)")
    return j.select("product_id", units.alias("units"), revenue.alias("revenue"),
                    cost.alias("cost"), (revenue - cost).cast("decimal(38,3)").alias("margin"))


def lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per current customer: orders, spend and first and last order dates."""
    customers = _raw(spark, root, RAW_CUSTOMERS).select("customer_id").distinct()
    orders = sales.current_orders(_raw(spark, root, RAW_ORDERS), "customer_id", "total_amount", "order_date")
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("__orders"),
        F.sum(to_cents("total_amount")).alias("__spend"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    j = customers.join(per_customer, "customer_id", "left")
    return j.select(
        "customer_id",
        F.coalesce("__orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("__spend", F.lit(0)).cast("decimal(22,2)").alias("spend"),
        "first_order_date", "last_order_date")


def top_customers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the greatest spend over current orders.

    ``orderBy(...).limit(k)`` keeps a top-``k`` per task and merges them, so
    only ``k`` rows per task leave the aggregation.
    """
    orders = sales.current_orders(_raw(spark, root, RAW_ORDERS), "customer_id", "total_amount").where(
        F.col("customer_id").isNotNull())
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(to_cents("total_amount")).alias("spend"))
    order = [F.col("spend").desc_nulls_last(), F.col("customer_id").asc()]
    top = per_customer.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
                      "customer_id", "orders", "spend")


# ---------------------------------------------------------------- order flow


def status_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Current orders per status with the lookup's sort order and terminal flag."""
    counts = sales.current_orders(_raw(spark, root, RAW_ORDERS), "order_status").groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"))
    codes = _raw(spark, root, ORDER_STATUS_CODES).select(
        "order_status", "sort_order", "is_terminal_state")
    return counts.join(codes, "order_status", "left").select(
        "order_status", "sort_order", "is_terminal_state", "orders")


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Moves between consecutive recorded statuses of each order, counted."""
    events = (_raw(spark, root, RAW_ORDERS).where(F.col("updated_at").isNotNull())
              .select("order_id", "updated_at", "order_status").distinct())
    w = Window.partitionBy("order_id").orderBy(F.col("updated_at"),
                                                F.col("order_status").asc_nulls_first())
    moves = events.select("order_id", F.col("order_status").alias("from_status"),
                          F.lead("order_status").over(w).alias("to_status"),
                          F.lead("updated_at").over(w).alias("__next"))
    moves = moves.where(F.col("__next").isNotNull())
    return moves.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("order_id").alias("orders"))


def delivery_cycle_times(spark: SparkSession, root: str) -> DataFrame:
    """Average and longest hours from placement to first delivery, per order month."""
    raw = _raw(spark, root, RAW_ORDERS)
    delivered = (F.col("order_status") == "delivered") & F.col("updated_at").isNotNull()
    per_order = raw.groupBy("order_id").agg(
        F.min("created_at").alias("placed"),
        F.min(F.when(delivered, F.col("updated_at"))).alias("delivered"),
        F.min("order_date").alias("first_date"))
    done = per_order.where(F.col("delivered").isNotNull() & F.col("placed").isNotNull())
    hours = hours_between("placed", "delivered")
    return done.groupBy(month_start("first_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg(hours).alias("avg_hours"), F.max(hours).alias("max_hours"))


def order_line_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each current order's total against the sum of its current lines."""
    orders = sales.current_orders(_raw(spark, root, RAW_ORDERS)).select("order_id", "total_amount")
    lines = sales.current_lines(_raw(spark, root, RAW_ORDER_ITEMS)).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("__lines"), F.sum("line_total").alias("lines_total"))
    j = orders.join(lines, "order_id", "left")
    return j.select(
        "order_id", "total_amount",
        F.coalesce("__lines", F.lit(0)).cast("bigint").alias("line_count"),
        F.col("lines_total").cast("decimal(28,3)").alias("lines_total"),
        (F.col("total_amount") - F.col("lines_total")).cast("decimal(29,3)").alias("difference"))


def audit_sample(spark: SparkSession, root: str) -> DataFrame:
    """Current orders whose MD5 of order_id starts with '0': a stable 1-in-16 sample.

    The predicate depends only on the key, so Catalyst pushes it below the
    latest-version window and the sample is drawn before the shuffle.
    """
    raw = _raw(spark, root, RAW_ORDERS).where(md5_key("order_id").startswith("0"))
    return sales.current_orders(raw).select("order_id", "customer_id", "order_status",
                                            "total_amount")


# ---------------------------------------------------------------- approximate


def distinct_buyers_per_day(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct ordering customers per order day.

    The DataSketches HLL sketch is merged map-side, so the shuffle carries one
    small sketch per day per task however many orders a day holds. Small sets
    are kept as exact coupon lists, and with ``lg_k = 14`` the relative
    standard error of large ones is about 0.8%, far inside a 5% bound.
    """
    sketch = F.hll_sketch_agg("customer_id", lg_k)
    return _raw(spark, root, RAW_ORDERS).groupBy("order_date").agg(
        F.round(F.hll_sketch_estimate(sketch)).cast("bigint").alias("buyers"))


def amount_quantiles_by_channel(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current order amounts per channel.

    ``percentile_approx`` keeps a mergeable quantile summary per task; its rank
    error is at most ``n / accuracy`` and every result is a value of the group.
    """
    cur = sales.current_orders(_raw(spark, root, RAW_ORDERS)).select(
        "channel", to_cents("total_amount").alias("order_amount"))
    q = F.percentile_approx("order_amount", [0.5, 0.9, 0.99], accuracy)
    out = cur.groupBy("channel").agg(F.count("order_amount").alias("n"), q.alias("__q"))
    return out.select("channel", "n",
                      F.col("__q")[0].cast("decimal(12,2)").alias("p50"),
                      F.col("__q")[1].cast("decimal(12,2)").alias("p90"),
                      F.col("__q")[2].cast("decimal(12,2)").alias("p99"))


def frequent_products(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    """Products on at least ``support`` of all order lines, with their line counts.

    The catalog, not the order volume, bounds the number of products, so the
    counts come from a grouped count with map-side combine: one partial row
    per product per task, exact rather than sketched.
    """
    lines = _raw(spark, root, RAW_ORDER_ITEMS)
    n = lines.select(F.count(F.lit(1))).scalar()
    counts = lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("est_lines"))
    return counts.where(F.col("est_lines") >= F.lit(support) * n)


# ---------------------------------------------------------------- the same results in SQL

_BY_UPDATE = ("updated_at", "_ingest_timestamp")


def _narrow_sql(table: str, key: str, order: tuple[str, ...], *columns: str) -> str:
    """Current versions judged by the given columns alone, as in jobs that read no others."""
    return f"({latest_sql(table, key, order, columns=tuple(dict.fromkeys((key, *order, *columns))))})"


_CUR_ORDERS = f"({latest_sql(RAW_ORDERS, 'order_id', _BY_UPDATE)})"
_CUR_CUSTOMERS = f"({latest_sql(RAW_CUSTOMERS, 'customer_id', _BY_UPDATE)})"
_CUR_LINES = f"({latest_sql(RAW_ORDER_ITEMS, 'order_item_id', ('_ingest_timestamp',))})"
_CUR_PRODUCTS = f"({latest_sql(RAW_PRODUCTS, 'product_id', ('_ingest_timestamp',))})"
_FACT = f"""(SELECT o.order_id, o.customer_id, o.order_date, o.channel AS order_channel,
    c.segment AS customer_segment, c.tier AS customer_tier,
    CAST(round(o.total_amount, 2) AS DECIMAL(12,2)) AS order_amount
    FROM {_CUR_ORDERS} o LEFT JOIN {_CUR_CUSTOMERS} c ON o.customer_id = c.customer_id)"""

CURRENT_PRODUCTS_SQL = f"SELECT * FROM {_CUR_PRODUCTS}"

STAGED_PRODUCTS_SQL = f"""
SELECT product_id, product_name, category, subcategory, brand,
       CAST(round(unit_price, 2) AS DECIMAL(12,2)) AS unit_price,
       CAST(round(cost_price, 2) AS DECIMAL(12,2)) AS cost_price,
       CAST(round(weight_kg, 2) AS DECIMAL(12,2)) AS weight_kg,
       CASE lower(trim(is_active)) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active,
       created_at
FROM {_CUR_PRODUCTS}
"""

STAGED_ORDER_ITEMS_SQL = f"""
SELECT order_item_id, order_id, product_id, quantity,
       CAST(round(unit_price, 2) AS DECIMAL(12,2)) AS unit_price,
       CAST(round(discount_pct, 2) AS DECIMAL(12,2)) AS discount_pct,
       CAST(round(line_total, 2) AS DECIMAL(12,2)) AS line_total
FROM {_CUR_LINES}
"""

ENRICHED_LINES_SQL = f"""
SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, l.line_total,
       o.order_date, o.customer_id, o.order_status, o.channel, p.category, p.brand
FROM {_CUR_LINES} l LEFT JOIN {_CUR_ORDERS} o ON l.order_id = o.order_id
LEFT JOIN {_CUR_PRODUCTS} p ON l.product_id = p.product_id
"""

PRODUCT_KEYS_SQL = """
SELECT i.order_item_id, i.order_id, i.product_id,
       CASE WHEN i.product_id IN (SELECT product_id FROM raw_products) THEN md5(i.product_id) END
           AS product_key
FROM raw_order_items i
"""

ORDER_LINES_FACT_SQL = f"""
SELECT md5(l.order_item_id) AS order_item_key, o.order_key,
       CASE WHEN l.product_id IN (SELECT product_id FROM raw_products) THEN md5(l.product_id) END
           AS product_key,
       l.order_item_id, l.order_id, l.product_id, o.order_date, l.quantity,
       CAST(round(l.unit_price, 2) AS DECIMAL(12,2)) AS unit_price,
       CAST(round(l.discount_pct, 2) AS DECIMAL(12,2)) AS discount_pct,
       CAST(round(l.line_total, 2) AS DECIMAL(12,2)) AS line_total
FROM {_CUR_LINES} l
LEFT JOIN (SELECT order_id, md5(order_id) AS order_key, order_date FROM {_CUR_ORDERS}) o
       ON l.order_id = o.order_id
"""

ORDER_LINE_KEYS_SQL = """
SELECT order_id, product_id,
       md5(coalesce(replace(replace(order_id, '\\', '\\\\'), '|', '\\|'), '\\N') || '|' ||
           coalesce(replace(replace(product_id, '\\', '\\\\'), '|', '\\|'), '\\N')) AS line_key
FROM (SELECT DISTINCT order_id, product_id FROM raw_order_items)
"""

REVENUE_DAY_CHANNEL_SQL = f"""
SELECT order_date, order_channel, count(*) AS orders, sum(order_amount) AS revenue
FROM {_FACT} GROUP BY ALL
"""

REVENUE_SEGMENT_TIER_SQL = f"""
SELECT customer_segment, customer_tier, count(*) AS orders,
       count(DISTINCT customer_id) AS customers, sum(order_amount) AS revenue
FROM {_FACT} GROUP BY ALL
"""

REVENUE_CATEGORY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS order_month, p.category, count(*) AS lines,
       sum(l.quantity) AS units, sum(l.line_total) AS revenue
FROM {_narrow_sql(RAW_ORDER_ITEMS, 'order_item_id', _BY_UPDATE[1:], 'order_id', 'product_id', 'quantity', 'line_total')} l JOIN {_narrow_sql(RAW_ORDERS, 'order_id', _BY_UPDATE, 'order_date')} o ON l.order_id = o.order_id
LEFT JOIN {_narrow_sql(RAW_PRODUCTS, 'product_id', _BY_UPDATE[1:], 'category')} p ON l.product_id = p.product_id
GROUP BY ALL
"""

MARGIN_SQL = f"""
WITH l AS (SELECT product_id, sum(quantity) AS units, sum(line_total) AS revenue
           FROM {_narrow_sql(RAW_ORDER_ITEMS, 'order_item_id', _BY_UPDATE[1:], 'product_id', 'quantity', 'line_total')} GROUP BY product_id)
SELECT p.product_id, coalesce(l.units, 0) AS units, coalesce(l.revenue, 0) AS revenue,
       CASE WHEN p.cost_price IS NOT NULL THEN coalesce(l.units, 0) * p.cost_price END AS cost,
       coalesce(l.revenue, 0)
         - CASE WHEN p.cost_price IS NOT NULL THEN coalesce(l.units, 0) * p.cost_price END AS margin
FROM {_narrow_sql(RAW_PRODUCTS, 'product_id', _BY_UPDATE[1:], 'cost_price')} p LEFT JOIN l ON p.product_id = l.product_id
"""

LIFETIME_VALUE_SQL = f"""
WITH o AS (SELECT customer_id, count(*) AS orders,
                  sum(CAST(round(total_amount, 2) AS DECIMAL(12,2))) AS spend,
                  min(order_date) AS first_order_date, max(order_date) AS last_order_date
           FROM {_narrow_sql(RAW_ORDERS, 'order_id', _BY_UPDATE, 'customer_id', 'total_amount', 'order_date')} GROUP BY customer_id)
SELECT c.customer_id, coalesce(o.orders, 0) AS orders, coalesce(o.spend, 0) AS spend,
       o.first_order_date, o.last_order_date
FROM {_CUR_CUSTOMERS} c LEFT JOIN o ON c.customer_id = o.customer_id
"""

TOP_CUSTOMERS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY spend DESC NULLS LAST, customer_id) AS INTEGER) AS rank_no,
         customer_id, orders, spend
  FROM (SELECT customer_id, count(*) AS orders,
               sum(CAST(round(total_amount, 2) AS DECIMAL(12,2))) AS spend
        FROM {_narrow_sql(RAW_ORDERS, 'order_id', _BY_UPDATE, 'customer_id', 'total_amount')} WHERE customer_id IS NOT NULL GROUP BY customer_id))
WHERE rank_no <= 10
"""

STATUS_FUNNEL_SQL = f"""
SELECT o.order_status, s.sort_order, s.is_terminal_state, count(*) AS orders
FROM {_narrow_sql(RAW_ORDERS, 'order_id', _BY_UPDATE, 'order_status')} o LEFT JOIN order_status_codes s ON o.order_status = s.order_status
GROUP BY ALL
"""

STATUS_TRANSITIONS_SQL = """
WITH e AS (SELECT DISTINCT order_id, updated_at, order_status FROM raw_orders
           WHERE updated_at IS NOT NULL),
m AS (SELECT order_id, order_status AS from_status,
             lead(order_status) OVER w AS to_status, lead(updated_at) OVER w AS nxt
      FROM e WINDOW w AS (PARTITION BY order_id ORDER BY updated_at, order_status NULLS FIRST))
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT order_id) AS orders
FROM m WHERE nxt IS NOT NULL GROUP BY ALL
"""

CYCLE_TIMES_SQL = """
WITH p AS (SELECT order_id, min(created_at) AS placed,
                  min(CASE WHEN order_status = 'delivered' THEN updated_at END) AS delivered,
                  min(order_date) AS first_date
           FROM raw_orders GROUP BY order_id)
SELECT CAST(date_trunc('month', first_date) AS DATE) AS order_month, count(*) AS delivered_orders,
       avg((epoch_us(delivered) - epoch_us(placed)) / 3600000000.0) AS avg_hours,
       max((epoch_us(delivered) - epoch_us(placed)) / 3600000000.0) AS max_hours
FROM p WHERE delivered IS NOT NULL AND placed IS NOT NULL GROUP BY ALL
"""

RECONCILIATION_SQL = f"""
WITH l AS (SELECT order_id, count(*) AS line_count, sum(line_total) AS lines_total
           FROM {_CUR_LINES} GROUP BY order_id)
SELECT o.order_id, o.total_amount, coalesce(l.line_count, 0) AS line_count, l.lines_total,
       o.total_amount - l.lines_total AS difference
FROM {_CUR_ORDERS} o LEFT JOIN l ON o.order_id = l.order_id
"""

AUDIT_SAMPLE_SQL = f"""
SELECT order_id, customer_id, order_status, total_amount FROM {_CUR_ORDERS}
WHERE starts_with(md5(order_id), '0')
"""

FREQUENT_PRODUCTS_SQL = """
SELECT product_id, count(*) AS est_lines FROM raw_order_items
WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM raw_order_items)
"""
