"""Monthly snapshots of each customer: profile, order history and main channel as known at the time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martsmith.operators.latest import latest_per_key
from martsmith.sources.partitioned import PartitionedTable
from martsmith.sources.store import TableStore, new_run_dir
from martsmith.sources.tables import ORDER_STATUS_CODES, RAW_CUSTOMERS, RAW_ORDERS, latest_sql, source_scan

FIRST_MONTH, LAST_MONTH = dt.date(2023, 2, 1), dt.date(2026, 2, 1)


def known_months(feed: DataFrame, key: str, first: dt.date, last: dt.date) -> DataFrame:
    """The versions of each key that were current at the start of a month, with the months they were so.

    ``from_month`` and ``to_month`` lie between ``first`` and ``last``. A month sees the rows loaded before it
    starts; of these the greatest ``updated_at`` is current, then the latest load. Each key's rows are cut to
    one per month of loading before they are compared over time.
    """
    seen = F.greatest(F.add_months(F.trunc(F.col("_ingest_timestamp").cast("date"), "month"), 1), F.lit(first))
    loads = latest_per_key(feed.withColumn("from_month", seen).where(F.col("from_month") <= F.lit(last)),
                           [key, "from_month"], ["updated_at", "_ingest_timestamp"])
    in_order = Window.partitionBy(key).orderBy("from_month")
    newest = F.max("updated_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    current = loads.withColumn("newest", newest).where("newest IS NULL OR updated_at >= newest").drop("newest")
    until = F.coalesce(F.add_months(F.lead("from_month").over(in_order), -1), F.lit(last))
    return current.withColumn("to_month", until)


def _each_month(rows: DataFrame) -> DataFrame:
    months = F.sequence("from_month", "to_month", F.expr("INTERVAL 1 MONTH"))
    return rows.withColumn("month_start", F.explode(months)).drop("from_month", "to_month")


def customer_months(orders: DataFrame, customers: DataFrame, status_codes: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per month and customer known by then, for the months from ``first`` to ``last``.

    All months are computed in one pass. Orders are summed per customer, channel and span of months
    before the spans are unfolded, so a customer with very many orders takes no more rows than others.
    """
    terminal = status_codes.where("is_terminal_state").select("order_status", F.lit(0).alias("is_open"))
    spans = known_months(orders.select("order_id", "updated_at", "_ingest_timestamp", "customer_id", "order_status", "channel", "created_at",
                                       "total_amount"), "order_id", first, last)
    spans = spans.where("customer_id IS NOT NULL").join(terminal, "order_status", "left").groupBy("customer_id", "channel", "from_month", "to_month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.coalesce("is_open", F.lit(1))).alias("open_orders"),
        F.sum("total_amount").alias("spend"), F.max("created_at").alias("last_order_at"))
    channels = _each_month(spans).groupBy("month_start", "customer_id", "channel").agg(
        *[F.sum(c).alias(c) for c in ("orders", "open_orders", "spend")], F.max("last_order_at").alias("last_order_at"))
    most = F.when(F.col("channel").isNotNull(), F.struct(-F.col("orders"), F.col("channel")))
    history = channels.groupBy("month_start", "customer_id").agg(
        *[F.sum(c).alias(c) for c in ("orders", "open_orders", "spend")], F.max("last_order_at").alias("last_order_at"),
        F.min(most)["channel"].alias("top_channel"))
    profiles = _each_month(known_months(customers.select("customer_id", "updated_at", "_ingest_timestamp", "segment", "tier"), "customer_id", first, last))
    return profiles.join(history, ["month_start", "customer_id"], "left").select(
        "month_start", "customer_id", "segment", "tier", F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("open_orders", F.lit(0)).alias("open_orders"), F.coalesce("spend", F.lit(0)).cast("decimal(28,3)").alias("spend"),
        "last_order_at", "top_channel")


def extend_customer_months(store: TableStore, orders: DataFrame, customers: DataFrame, status_codes: DataFrame,
                           last: dt.date, first: dt.date = FIRST_MONTH) -> DataFrame:
    """Add all months up to ``last`` that the stored snapshots lack, and return all of them.

    Stored months are never written again, so rows that land later leave them as they are.
    """
    table = PartitionedTable(store, "customer_months", F.date_format("month_start", "yyyy-MM"))
    stored = table.read()
    newest = None if stored is None else stored.agg(F.max("month_start")).first()[0]
    if newest is not None:
        first = (newest.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    if first > last:
        return stored
    return table.put_partitions(customer_months(orders, customers, status_codes, first, last))


def monthly_customers(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots of all months, written in two runs."""
    store = TableStore(spark, new_run_dir(spark, "customer_months"))
    tables = [source_scan(spark, root, name) for name in (RAW_ORDERS, RAW_CUSTOMERS, ORDER_STATUS_CODES)]
    extend_customer_months(store, *tables, dt.date(2025, 7, 1))
    return extend_customer_months(store, *tables, LAST_MONTH)


def _current_by_month(table: str, key: str, columns: tuple[str, ...]) -> str:
    return latest_sql(f"{table} JOIN months ON _ingest_timestamp < month_start", f"month_start, {key}", ("updated_at", "_ingest_timestamp"),
                      columns=("month_start", key, "updated_at", "_ingest_timestamp", *columns))


MONTHLY_CUSTOMERS_SQL = f"""
WITH months AS (SELECT unnest(generate_series(DATE '{FIRST_MONTH}', DATE '{LAST_MONTH}', INTERVAL 1 MONTH))::DATE AS month_start),
o AS ({_current_by_month(RAW_ORDERS, "order_id", ("customer_id", "order_status", "channel", "created_at", "total_amount"))}),
c AS ({_current_by_month(RAW_CUSTOMERS, "customer_id", ("segment", "tier"))}),
h AS (SELECT month_start, customer_id, count(*) AS orders,
             count(*) FILTER (WHERE coalesce(order_status NOT IN (SELECT order_status FROM order_status_codes WHERE is_terminal_state), true)) AS open_orders,
             sum(total_amount) AS spend, max(created_at) AS last_order_at
      FROM o GROUP BY ALL),
t AS (SELECT month_start, customer_id, channel FROM o WHERE channel IS NOT NULL GROUP BY month_start, customer_id, channel
      QUALIFY row_number() OVER (PARTITION BY month_start, customer_id ORDER BY count(*) DESC, channel) = 1)
SELECT c.month_start, c.customer_id, segment, tier, coalesce(orders, 0) AS orders, coalesce(open_orders, 0) AS open_orders,
       coalesce(spend, 0) AS spend, last_order_at, channel AS top_channel
FROM c LEFT JOIN h USING (month_start, customer_id) LEFT JOIN t USING (month_start, customer_id)
"""
