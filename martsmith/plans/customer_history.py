"""Customer history jobs: snapshot runs, replays and reads of the history.

All jobs store history through a :class:`TableStore`; every run reads the
committed history of the run before it, so a rerun with the same input
changes nothing and a stopped run leaves the previous history in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.operators.history import (
    SCD_COLUMNS,
    change_log,
    history_as_of,
    open_and_missing,
    point_in_time_join,
    scd2_replay,
    scd2_snapshot,
)
from martsmith.operators.joins import hot_keys
from martsmith.plans import sales
from martsmith.sources.store import TableStore, new_run_dir
from martsmith.sources.tables import RAW_CUSTOMERS, RAW_ORDERS, latest_sql, source_scan

HISTORY_COLUMNS = sales.CUSTOMER_COLUMNS + SCD_COLUMNS

# Cut-over between the two example runs: loads before it form run 1.
SPLIT_DAY = "2025-07-01"
RUN1_TS = "2025-07-01 00:00:00"
RUN2_TS = "2026-03-01 00:00:00"

TRACKED_COLUMNS = ("email", "phone", "segment", "tier", "city", "state", "country")


def snapshot_source(raw_customers: DataFrame) -> DataFrame:
    """A run's source: current customer per id over the rows it sees, with an update time."""
    cur = sales.current_customers(raw_customers)
    return cur.where(F.col("updated_at").isNotNull()).select(*sales.CUSTOMER_COLUMNS)


def snapshot_run(store: TableStore, raw_customers: DataFrame, run_ts: str,
                 hard_deletes: bool = True, name: str = "snap_customers") -> DataFrame:
    """One snapshot run against the stored history; writes and returns the new history."""
    history = scd2_snapshot(store.read(name), snapshot_source(raw_customers), "customer_id",
                            run_ts=run_ts, invalidate_hard_deletes=hard_deletes)
    return store.write(history.select(*HISTORY_COLUMNS), name)


def guarded_snapshot(store: TableStore, source: DataFrame, run_ts: str, max_missing_percent: int = 20,
                     name: str = "snap_customers") -> DataFrame:
    """One snapshot run that refuses a cut-short extract; returns the history then in force.

    ``source`` has one row per customer. Missing customers are closed, but if more than
    ``max_missing_percent`` of the customers with an open version are missing, the history stays as it
    is. Each run is recorded in the table ``<name>_runs`` before the history changes.
    """
    history = store.read(name)
    source = source.where(F.col("updated_at").isNotNull()).select(*sales.CUSTOMER_COLUMNS)
    known, missing = (0, 0) if history is None else open_and_missing(history, source, "customer_id")
    accepted = missing * 100 <= max_missing_percent * known
    run = store.spark.createDataFrame([(str(run_ts), accepted, known, missing)],
                                      "run_ts string, accepted boolean, open_customers bigint, missing_customers bigint")
    runs = store.read(f"{name}_runs")
    store.write((run if runs is None else runs.unionByName(run)).coalesce(1), f"{name}_runs")
    if not accepted:
        return history
    return store.write(scd2_snapshot(history, source, "customer_id", run_ts=run_ts, invalidate_hard_deletes=True)
                       .select(*HISTORY_COLUMNS), name)


def two_run_history(spark: SparkSession, root: str, job: str) -> DataFrame:
    raw = source_scan(spark, root, RAW_CUSTOMERS)
    store = TableStore(spark, new_run_dir(spark, job))
    snapshot_run(store, raw.where(F.col("ingest_date") < SPLIT_DAY), RUN1_TS)
    return snapshot_run(store, raw, RUN2_TS)


def replay_history(history: DataFrame | None, raw_customers: DataFrame,
                   step: str = "ingest_date") -> DataFrame:
    """History after one snapshot per distinct ``step`` value of the rows, ascending."""
    rows = raw_customers.select(*sales.CUSTOMER_COLUMNS, "_ingest_timestamp", step)
    out = scd2_replay(history, rows, "customer_id", step=step)
    return out.select(*HISTORY_COLUMNS)


def daily_replay(spark: SparkSession, root: str, job: str = "customer_replay") -> DataFrame:
    """Replay one snapshot per ingest day, in two stored batches of days."""
    raw = source_scan(spark, root, RAW_CUSTOMERS)
    store = TableStore(spark, new_run_dir(spark, job))
    early = F.col("ingest_date") < SPLIT_DAY
    first = store.write(replay_history(None, raw.where(early)), "snap_customers")
    return store.write(replay_history(first, raw.where(~early)), "snap_customers")


# ---------------------------------------------------------------- jobs


def customer_snapshot_two_runs(spark: SparkSession, root: str) -> DataFrame:
    """History after two runs: loads before July 2025, then all loads."""
    return two_run_history(spark, root, "customer_snapshot_run")


def customer_dimension_second_run(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension from the open versions after the two snapshot runs."""
    return sales.dim_customers(two_run_history(spark, root, "dim_second_run"))


def customer_snapshot_with_returns(spark: SparkSession, root: str) -> DataFrame:
    """Three runs in which customers whose id ends in 7 leave for one run and return."""
    raw = source_scan(spark, root, RAW_CUSTOMERS)
    store = TableStore(spark, new_run_dir(spark, "customer_hard_deletes"))
    snapshot_run(store, raw, "2026-03-01 00:00:00")
    snapshot_run(store, raw.where(~F.col("customer_id").endswith("7")), "2026-03-15 00:00:00")
    return snapshot_run(store, raw, "2026-04-01 00:00:00")


def customer_snapshot_with_partial_feed(spark: SparkSession, root: str) -> DataFrame:
    """Three guarded runs, of which the second gets only half of the customers and has to be refused."""
    raw = source_scan(spark, root, RAW_CUSTOMERS)
    store = TableStore(spark, new_run_dir(spark, "customer_partial_feed"))
    current = sales.current_customers(raw)
    guarded_snapshot(store, sales.current_customers(raw.where(F.col("ingest_date") < SPLIT_DAY)), RUN1_TS)
    guarded_snapshot(store, current.where(F.substring("customer_id", -1, 1).between("0", "4")), RUN2_TS)
    return guarded_snapshot(store, current.where(~F.col("customer_id").endswith("7")), "2026-03-02 00:00:00")


def customer_state_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Customers as they stood at 2025-03-01, read from the two-run history."""
    history = two_run_history(spark, root, "customer_as_of")
    return history_as_of(history, "2025-03-01 00:00:00").select(
        "customer_id", "segment", "tier", "email", "valid_from", "valid_to", "is_current")


def customer_daily_replay(spark: SparkSession, root: str) -> DataFrame:
    """Full customer history rebuilt by one snapshot per ingest day."""
    return daily_replay(spark, root)


def customer_changes(spark: SparkSession, root: str) -> DataFrame:
    """Tracked attribute changes between consecutive versions of each customer."""
    history = daily_replay(spark, root, "customer_change_log")
    return change_log(history, "customer_id", TRACKED_COLUMNS)


def orders_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    """Each current order with the segment and tier in force when it was placed."""
    history = daily_replay(spark, root, "orders_point_in_time")
    orders = sales.current_orders(source_scan(spark, root, RAW_ORDERS)).select(
        "order_id", "customer_id", "created_at")
    hot = hot_keys(source_scan(spark, root, RAW_ORDERS), "customer_id")
    out = point_in_time_join(orders, history, "customer_id", "created_at", ["segment", "tier"],
                             hot=hot)
    return out.select("order_id", "customer_id", "created_at",
                      F.col("segment").alias("customer_segment"),
                      F.col("tier").alias("customer_tier"))


# ---------------------------------------------------------------- the same results in SQL

_BY_UPDATE = ("updated_at", "_ingest_timestamp")
_CURRENT_BEFORE_SPLIT = latest_sql(RAW_CUSTOMERS, "customer_id", _BY_UPDATE,
                                   where=f"ingest_date < '{SPLIT_DAY}'")
_CURRENT_ALL = latest_sql(RAW_CUSTOMERS, "customer_id", _BY_UPDATE)
_DAY_BEST = latest_sql(RAW_CUSTOMERS, "customer_id, ingest_date", _BY_UPDATE,
                       where="updated_at IS NOT NULL",
                       columns=sales.CUSTOMER_COLUMNS + ("_ingest_timestamp", "ingest_date"))


def _scd_id(valid_from: str) -> str:
    """Version id: MD5 of the escaped key, '|' and the start of validity."""
    return ("md5(replace(replace(customer_id, '\\', '\\\\'), '|', '\\|') || '|' || "
            f"CAST({valid_from} AS VARCHAR))")


_COLS = ("customer_id, first_name, last_name, email, phone, segment, tier, city, state, "
         "country, created_at, updated_at")

# Two runs without deletions between them: run 2 sees every row run 1 saw, so
# its source only moves forward and a second version opens where it rose.
TWO_RUN_HISTORY_SQL = f"""
WITH s1 AS (SELECT * FROM ({_CURRENT_BEFORE_SPLIT}) WHERE updated_at IS NOT NULL),
     s2 AS (SELECT * FROM ({_CURRENT_ALL}) WHERE updated_at IS NOT NULL),
     v AS (
        SELECT s1.*, CASE WHEN s2.updated_at > s1.updated_at THEN s2.updated_at END AS valid_to
        FROM s1 JOIN s2 USING (customer_id)
        UNION ALL
        SELECT s2.*, NULL FROM s2 LEFT JOIN s1 USING (customer_id)
        WHERE s1.customer_id IS NULL OR s2.updated_at > s1.updated_at)
SELECT {_COLS}, {_scd_id('updated_at')} AS scd_id,
       updated_at AS scd_updated_at, updated_at AS valid_from, valid_to FROM v
"""

STATE_AS_OF_SQL = f"""
SELECT customer_id, segment, tier, email, valid_from, valid_to, valid_to IS NULL AS is_current
FROM ({TWO_RUN_HISTORY_SQL})
WHERE valid_from <= TIMESTAMP '2025-03-01 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2025-03-01 00:00:00' < valid_to)
"""

DIMENSION_SECOND_RUN_SQL = f"""
SELECT md5(customer_id) AS customer_key, customer_id, first_name, last_name,
       lower(email) AS email, phone, segment AS customer_segment, tier AS customer_tier,
       city, state, country, created_at, updated_at, valid_from AS scd_valid_from, scd_id
FROM ({TWO_RUN_HISTORY_SQL}) WHERE valid_to IS NULL
"""

# One snapshot per ingest day: a version opens on each day a customer's
# greatest update time rises above every earlier day's.
DAILY_REPLAY_SQL = f"""
WITH best AS ({_DAY_BEST}),
opens AS (
    SELECT * FROM best
    QUALIFY updated_at > coalesce(max(updated_at) OVER (
        PARTITION BY customer_id ORDER BY ingest_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TIMESTAMP '0001-01-01'))
SELECT {_COLS}, {_scd_id('updated_at')} AS scd_id,
       updated_at AS scd_updated_at, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to
FROM opens
"""

CHANGE_LOG_SQL = f"""
WITH h AS ({DAILY_REPLAY_SQL}),
p AS (
    SELECT customer_id, valid_from, lag(valid_to) OVER w AS prev_to,
           email, phone, segment, tier, city, state, country,
           lag(email) OVER w AS o_email, lag(phone) OVER w AS o_phone,
           lag(segment) OVER w AS o_segment, lag(tier) OVER w AS o_tier,
           lag(city) OVER w AS o_city, lag(state) OVER w AS o_state,
           lag(country) OVER w AS o_country
    FROM h WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)),
u AS (
    SELECT customer_id, valid_from AS changed_at, 'email' AS column_name, o_email AS old_value, email AS new_value FROM p WHERE prev_to = valid_from
    UNION ALL SELECT customer_id, valid_from, 'phone', o_phone, phone FROM p WHERE prev_to = valid_from
    UNION ALL SELECT customer_id, valid_from, 'segment', o_segment, segment FROM p WHERE prev_to = valid_from
    UNION ALL SELECT customer_id, valid_from, 'tier', o_tier, tier FROM p WHERE prev_to = valid_from
    UNION ALL SELECT customer_id, valid_from, 'city', o_city, city FROM p WHERE prev_to = valid_from
    UNION ALL SELECT customer_id, valid_from, 'state', o_state, state FROM p WHERE prev_to = valid_from
    UNION ALL SELECT customer_id, valid_from, 'country', o_country, country FROM p WHERE prev_to = valid_from)
SELECT * FROM u WHERE old_value IS DISTINCT FROM new_value
"""

POINT_IN_TIME_SQL = f"""
WITH o AS ({latest_sql(RAW_ORDERS, "order_id", _BY_UPDATE)}),
h AS ({DAILY_REPLAY_SQL})
SELECT o.order_id, o.customer_id, o.created_at,
       h.segment AS customer_segment, h.tier AS customer_tier
FROM o LEFT JOIN h ON o.customer_id = h.customer_id AND h.valid_from <= o.created_at
                  AND (h.valid_to IS NULL OR o.created_at < h.valid_to)
"""

# Three runs over the same source; customers whose id ends in 7 are absent
# from the second, so they close at its run time and reopen at the third.
RETURNS_HISTORY_SQL = f"""
WITH s AS (SELECT * FROM ({_CURRENT_ALL}) WHERE updated_at IS NOT NULL)
SELECT {_COLS}, {_scd_id('updated_at')} AS scd_id,
       updated_at AS scd_updated_at, updated_at AS valid_from,
       CASE WHEN customer_id LIKE '%7' THEN TIMESTAMP '2026-03-15 00:00:00' END AS valid_to
FROM s
UNION ALL
SELECT {_COLS}, {_scd_id('vf')}, updated_at, vf, NULL
FROM (SELECT *, CASE WHEN updated_at > TIMESTAMP '2026-03-15 00:00:00' THEN updated_at
                     ELSE TIMESTAMP '2026-04-01 00:00:00' END AS vf
      FROM s WHERE customer_id LIKE '%7')
"""

# The second run is refused, so the third meets the history of the first. It closes customers whose id ends in 7.
PARTIAL_FEED_HISTORY_SQL = f"""
WITH s1 AS (SELECT * FROM ({_CURRENT_BEFORE_SPLIT}) WHERE updated_at IS NOT NULL),
     s3 AS (SELECT * FROM ({_CURRENT_ALL}) WHERE updated_at IS NOT NULL AND customer_id NOT LIKE '%7'),
     v AS (
        SELECT s1.*, CASE WHEN s3.customer_id IS NULL THEN TIMESTAMP '2026-03-02 00:00:00'
                          WHEN s3.updated_at > s1.updated_at THEN s3.updated_at END AS valid_to
        FROM s1 LEFT JOIN s3 USING (customer_id)
        UNION ALL
        SELECT s3.*, NULL FROM s3 LEFT JOIN s1 USING (customer_id)
        WHERE s1.customer_id IS NULL OR s3.updated_at > s1.updated_at)
SELECT {_COLS}, {_scd_id('updated_at')} AS scd_id,
       updated_at AS scd_updated_at, updated_at AS valid_from, valid_to FROM v
"""
