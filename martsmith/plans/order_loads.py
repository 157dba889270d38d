"""Incremental loads of orders: watermark batches, merges and the order fact.

A load run takes ``W``, the greatest ``updated_at`` in the stored target,
keeps the current orders strictly newer than ``W`` and merges them by
``order_id``: a loaded order replaces its stored row whole, a new one is
added, nothing is deleted. Late rows (``updated_at <= W``) stay unloaded
until a full refresh.

Because the greatest ``updated_at`` of a key is above ``W`` exactly when one
of its rows is, ``current(rows).where(updated_at > W)`` equals
``current(rows.where(updated_at > W))``. The loader uses the second form with
``W`` as a literal, so the filter reaches the Parquet scan and skips row
groups by their statistics before anything is shuffled.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martsmith.functions.columns import md5_key, to_cents, ts_literal
from martsmith.operators.incremental import keyed_changes, merge_upsert, reconcile, watermark_filter
from martsmith.operators.joins import hot_keys
from martsmith.operators.latest import latest_per_key
from martsmith.plans import sales
from martsmith.plans.build import full_refresh_fact
from martsmith.plans.customer_history import RUN1_TS, RUN2_TS, SPLIT_DAY, guarded_snapshot
from martsmith.sources.partitioned import PartitionedTable
from martsmith.sources.store import TableStore, new_run_dir
from martsmith.sources.tables import RAW_CUSTOMERS, RAW_ORDERS, latest_sql, source_scan


def watermark_value(target: DataFrame, column: str = "updated_at"):
    """The target's greatest ``column``: one scalar returned to the driver."""
    return target.agg(F.max(column)).first()[0]


def newer_current_orders(raw_orders: DataFrame, high) -> DataFrame:
    """Current orders strictly newer than ``high``; nothing when ``high`` is NULL."""
    if high is None:
        return sales.current_orders(raw_orders.limit(0))
    high_lit = ts_literal(high, raw_orders.schema["updated_at"].dataType)
    return sales.current_orders(raw_orders.where(F.col("updated_at") > high_lit))


def load_fact(store: TableStore, raw_orders: DataFrame, raw_customers: DataFrame,
              run_ts: str, full_refresh: bool = False) -> DataFrame:
    """One nightly run: snapshot customers, rebuild the dimension, load the fact.

    The fact is loaded in full when absent or when a full refresh is asked
    for; otherwise by watermark and merge. Each table is written as a new
    version only once complete, so a stopped run resumes by running again.
    """
    customers = sales.current_customers(raw_customers).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _load_fact(store, raw_orders, customers, run_ts, full_refresh)
    finally:
        customers.unpersist()


def _load_fact(store: TableStore, raw_orders: DataFrame, customers: DataFrame, run_ts: str,
               full_refresh: bool) -> DataFrame:
    history = guarded_snapshot(store, customers, run_ts)
    dim = store.write(sales.dim_customers(history), "dim_customers")
    table = stored_fact(store)
    target = table.read()
    if target is None or full_refresh:
        hot = hot_keys(raw_orders, "customer_id")
        return table.replace(sales.build_fact(sales.current_orders(raw_orders), customers, dim, hot=hot))
    # The batch is stored once: its hot customers are counted and its facts built from there.
    newer = store.write(newer_current_orders(raw_orders, watermark_value(target)), "newer_orders")
    return table.merge(sales.build_fact(newer, customers, dim, hot=hot_keys(newer, "customer_id")), "order_id")


def stored_fact(store: TableStore) -> PartitionedTable:
    """The stored order fact, in partitions by the month of the order."""
    return PartitionedTable(store, "fact_orders", F.date_format("order_date", "yyyy-MM"))


def repair_fact(store: TableStore, target: DataFrame) -> DataFrame:
    """Bring the stored fact in line with a full rebuild and say what was done with each order.

    Only orders that the stored fact lacks, or has with other values, are written, and only into
    their partitions; none is deleted. ``action`` is ``added``, ``replaced`` or ``kept``. A second repair
    finds nothing to write, and a stopped one leaves the stored fact as it was.
    """
    table = stored_fact(store)
    changes = store.write(keyed_changes(table.read(), target, "order_id").where("action in ('added', 'replaced')"), "fact_orders_changes")
    repaired = table.merge(target.join(changes.select("order_id"), "order_id", "left_semi"), "order_id")
    return repaired.join(changes, "order_id", "left").select(*target.columns, F.coalesce("action", F.lit("kept")).alias("action"))


# ---------------------------------------------------------------- replay


REPLAY_COLUMNS = ("order_key", "order_id", "customer_id", "order_date", "order_status",
                  "order_channel", "order_amount", "created_at", "updated_at", "loaded_on")


def replay_daily_loads(fact: DataFrame | None, high, raw_orders: DataFrame,
                       day: str = "ingest_date") -> DataFrame:
    """Fact rows written by one incremental run per distinct ``day``, ascending.

    Run ``k`` loads an order when a row of that day has ``updated_at`` above
    ``M``, the greatest ``updated_at`` of all earlier days (the first run
    of an empty state loads everything). That makes ``W`` of run ``k`` the
    running maximum of the daily maxima, computed on a table of one row per
    day. A loaded order takes its best row of that day; the last day that
    loads an order decides its final row. So the whole replay is one
    pre-aggregate per day, one join to it and one latest-per-key pass,
    instead of one job per day. ``fact`` and ``high`` carry an earlier state.
    """
    # One row per day: the running maximum is a window over the day table,
    # whose size is bounded by the calendar, not by the data.
    daily = raw_orders.groupBy(day).agg(F.max("updated_at").alias("__day_max"))
    by_day = Window.orderBy(day)
    w = F.max("__day_max").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    first_day = F.row_number().over(by_day) == 1
    # A first load without any update time leaves no watermark, so nothing loads after it.
    started = F.first("__day_max").over(by_day).isNotNull()
    ts_type = raw_orders.schema["updated_at"].dataType
    seed = ts_literal(high, ts_type)
    days = daily.select(
        day,
        F.when(F.lit(fact is not None) | started, F.greatest(w, seed)).alias("__prev_max"),
        (first_day & F.lit(fact is None)).alias("__full"),
    )
    if fact is not None and high is None:
        # An existing fact without a watermark loads nothing, ever.
        return fact
    rows = raw_orders.join(days, day, "inner").where(
        F.col("__full") | (F.col("updated_at") > F.col("__prev_max")))
    loaded = latest_per_key(rows, "order_id", [day, "updated_at", "_ingest_timestamp"])
    out = loaded.select(
        md5_key("order_id").alias("order_key"),
        "order_id", "customer_id", "order_date", "order_status",
        F.col("channel").alias("order_channel"),
        to_cents("total_amount").alias("order_amount"),
        "created_at", "updated_at",
        F.col(day).alias("loaded_on"),
    )
    if fact is None:
        return out
    return merge_upsert(fact, out, "order_id", validate=False)


# ---------------------------------------------------------------- jobs


def orders_after_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Current orders an incremental run would load against the pre-July-2025 target."""
    raw = source_scan(spark, root, RAW_ORDERS)
    target = sales.current_orders(raw.where(F.col("ingest_date") < SPLIT_DAY))
    batch = watermark_filter(sales.current_orders(raw), target, "updated_at")
    return batch.select(*sales.ORDER_COLUMNS)


def orders_merged(spark: SparkSession, root: str) -> DataFrame:
    """Merge the post-July-2025 current orders into the earlier ones by order_id."""
    raw = source_scan(spark, root, RAW_ORDERS).select(
        *sales.ORDER_COLUMNS, "_ingest_timestamp", "ingest_date")
    store = TableStore(spark, new_run_dir(spark, "orders_merge"))
    early = F.col("ingest_date") < SPLIT_DAY
    cols = list(sales.ORDER_COLUMNS)
    target = store.write(sales.current_orders(raw.where(early)).select(*cols), "orders")
    batch = sales.current_orders(raw.where(~early)).select(*cols)
    return store.write(merge_upsert(target, batch, "order_id"), "orders")


def fact_two_loads(spark: SparkSession, root: str, job: str = "fact_incremental") -> DataFrame:
    """The fact after a first full load and one incremental load."""
    return _load_twice(spark, root, TableStore(spark, new_run_dir(spark, job)))


def _load_twice(spark: SparkSession, root: str, store: TableStore) -> DataFrame:
    orders = source_scan(spark, root, RAW_ORDERS)
    customers = source_scan(spark, root, RAW_CUSTOMERS)
    early = F.col("ingest_date") < SPLIT_DAY
    load_fact(store, orders.where(early), customers.where(early), RUN1_TS)
    return load_fact(store, orders, customers, RUN2_TS)


def fact_repaired(spark: SparkSession, root: str) -> DataFrame:
    """The incrementally loaded fact, repaired to equal a full rebuild, with what was done with each order."""
    store = TableStore(spark, new_run_dir(spark, "fact_repair"))
    _load_twice(spark, root, store)
    return repair_fact(store, full_refresh_fact(spark, root))


def fact_daily_replay(spark: SparkSession, root: str) -> DataFrame:
    """The fact after one incremental load per ingest day, stored in two batches of days."""
    raw = source_scan(spark, root, RAW_ORDERS)
    store = TableStore(spark, new_run_dir(spark, "fact_replay"))
    early = F.col("ingest_date") < SPLIT_DAY
    first = store.write(replay_daily_loads(None, None, raw.where(early)), "fact_orders")
    high = watermark_value(first)
    return store.write(replay_daily_loads(first, high, raw.where(~early)), "fact_orders")


def fact_incremental_differences(spark: SparkSession, root: str) -> DataFrame:
    """Rows on which the incrementally loaded fact differs from a full rebuild."""
    inc = fact_two_loads(spark, root, "fact_reconcile")
    full = full_refresh_fact(spark, root)
    return reconcile(inc, full, "incremental_only", "full_only")


# ---------------------------------------------------------------- the same results in SQL


def _current(table: str, key: str, where: str = "TRUE", columns=None) -> str:
    return latest_sql(table, key, ("updated_at", "_ingest_timestamp"), where, columns)


_ORDER_COLS = ("order_id, customer_id, order_date, order_status, channel, shipping_city, "
               "shipping_state, shipping_country, created_at, updated_at, total_amount")
_EARLY = f"ingest_date < '{SPLIT_DAY}'"
_LATE = f"ingest_date >= '{SPLIT_DAY}'"

WATERMARK_BATCH_SQL = f"""
WITH t AS ({_current('raw_orders', 'order_id', _EARLY)}),
     a AS ({_current('raw_orders', 'order_id')})
SELECT {_ORDER_COLS} FROM a WHERE updated_at > (SELECT max(updated_at) FROM t)
"""

_MERGE_COLS = sales.ORDER_COLUMNS + ("_ingest_timestamp", "ingest_date")
MERGE_UPSERT_SQL = f"""
WITH t AS ({_current('raw_orders', 'order_id', _EARLY, _MERGE_COLS)}),
     b AS ({_current('raw_orders', 'order_id', _LATE, _MERGE_COLS)})
SELECT {_ORDER_COLS} FROM b
UNION ALL
SELECT {_ORDER_COLS} FROM t WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.order_id = t.order_id)
"""


def fact_sql(orders: str, customers: str) -> str:
    return f"""
SELECT md5(o.order_id) AS order_key, o.order_id, o.customer_id,
       CASE WHEN c.updated_at IS NOT NULL THEN md5(c.customer_id) END AS customer_key,
       o.order_date, o.order_status, o.channel AS order_channel,
       o.shipping_city, o.shipping_state, o.shipping_country,
       c.segment AS customer_segment, c.tier AS customer_tier,
       CAST(round(o.total_amount, 2) AS DECIMAL(12,2)) AS order_amount,
       o.created_at, o.updated_at
FROM {orders} o LEFT JOIN {customers} c ON o.customer_id = c.customer_id
"""


FACT_TWO_LOADS_SQL = f"""
WITH o1 AS ({_current('raw_orders', 'order_id', _EARLY)}),
     c1 AS ({_current('raw_customers', 'customer_id', _EARLY)}),
     o2 AS ({_current('raw_orders', 'order_id')}),
     c2 AS ({_current('raw_customers', 'customer_id')}),
     f1 AS ({fact_sql('o1', 'c1')}),
     o2n AS (SELECT * FROM o2 WHERE updated_at > (SELECT max(updated_at) FROM f1)),
     b AS ({fact_sql('o2n', 'c2')})
SELECT * FROM b
UNION ALL
SELECT * FROM f1 WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.order_id = f1.order_id)
"""

FACT_DIFFERENCES_SQL = f"""
WITH inc AS ({FACT_TWO_LOADS_SQL}),
     full_ AS ({fact_sql('(' + _current('raw_orders', 'order_id') + ')',
                      '(' + _current('raw_customers', 'customer_id') + ')')})
(SELECT *, 'incremental_only' AS side FROM (SELECT * FROM inc EXCEPT ALL SELECT * FROM full_))
UNION ALL
(SELECT *, 'full_only' AS side FROM (SELECT * FROM full_ EXCEPT ALL SELECT * FROM inc))
"""

FACT_REPAIRED_SQL = f"""
WITH inc AS ({FACT_TWO_LOADS_SQL}),
     full_ AS ({fact_sql('(' + _current('raw_orders', 'order_id') + ')',
                      '(' + _current('raw_customers', 'customer_id') + ')')}),
     same AS (SELECT * FROM full_ INTERSECT SELECT * FROM inc)
SELECT f.*, CASE WHEN f.order_id IN (SELECT order_id FROM same) THEN 'kept'
                 WHEN f.order_id IN (SELECT order_id FROM inc) THEN 'replaced' ELSE 'added' END AS action
FROM full_ f
"""

FACT_REPLAY_SQL = """
WITH d AS (SELECT ingest_date, max(updated_at) AS m FROM raw_orders GROUP BY ingest_date),
p AS (SELECT ingest_date,
             max(m) OVER (ORDER BY ingest_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
             row_number() OVER (ORDER BY ingest_date) = 1 AS first_day
      FROM d),
r AS (SELECT o.* FROM raw_orders o JOIN p USING (ingest_date)
      WHERE p.first_day OR o.updated_at > p.prev_max),
l AS (SELECT * FROM r
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_date DESC,
          updated_at DESC NULLS LAST, _ingest_timestamp DESC, customer_id DESC NULLS LAST,
          order_date DESC NULLS LAST, order_status DESC NULLS LAST, channel DESC NULLS LAST,
          shipping_city DESC NULLS LAST, shipping_state DESC NULLS LAST,
          shipping_country DESC NULLS LAST, created_at DESC NULLS LAST,
          total_amount DESC NULLS LAST, _source_file DESC NULLS LAST,
          _batch_id DESC NULLS LAST) = 1)
SELECT md5(order_id) AS order_key, order_id, customer_id, order_date, order_status,
       channel AS order_channel, CAST(round(total_amount, 2) AS DECIMAL(12,2)) AS order_amount,
       created_at, updated_at, ingest_date AS loaded_on
FROM l
"""
