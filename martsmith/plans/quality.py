"""Data-quality jobs: rule checks, contract reports, quarantines and feed profiles.

The sources are checked as landed (no deduplication); the staged models,
the dimension and the fact are checked as the nightly build produces them.
A failing source gate stops the build before any model is written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions.columns import hours_between, to_cents
from martsmith.operators import checks
from martsmith.operators.checks import (
    AcceptedValues,
    NotNull,
    Positive,
    Relationship,
    Unique,
    contract_report,
    gate_passes,
)
from martsmith.operators.joins import hot_key_salts, lookup_join
from martsmith.operators.profile import (
    daily_load_audit,
    freshness,
    prior_running_max,
    repeated_loads,
    schema_report,
    top_values,
)
from martsmith.plans import sales
from martsmith.plans.build import customer_dimension, run_build
from martsmith.sources.store import TableStore, load_row_counts, new_run_dir
from martsmith.sources.tables import (
    ORDER_STATUS_CODES,
    RAW_CUSTOMERS,
    RAW_KEYS,
    RAW_ORDER_ITEMS,
    RAW_ORDERS,
    RAW_TABLES,
    latest_sql,
    source_scan,
)

# The time at which freshness is graded in the examples.
FRESHNESS_NOW = "2026-03-25 00:00:00"


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return source_scan(spark, root, name)


# ---------------------------------------------------------------- single checks


def orders_missing_customer(spark: SparkSession, root: str) -> DataFrame:
    """Raw order rows whose customer_id is NULL, repeats kept."""
    return checks.check_not_null(_raw(spark, root, RAW_ORDERS), "customer_id")


def repeated_order_ids(spark: SparkSession, root: str) -> DataFrame:
    """order_id values found in more than one raw order row, with their row counts."""
    return checks.check_unique(_raw(spark, root, RAW_ORDERS), "order_id")


def shared_customer_emails(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased emails held by several current customers, with their raw spellings."""
    cur = sales.current_customers(_raw(spark, root, RAW_CUSTOMERS)).where(
        F.col("email").isNotNull())
    return (cur.groupBy(F.lower("email").alias("email")).agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.count_distinct("email").alias("spellings"))
        .where(F.col("customer_count") > 1))


def rejected_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw values outside the accepted lists of status, channel, segment and tier."""
    orders = _raw(spark, root, RAW_ORDERS)
    customers = _raw(spark, root, RAW_CUSTOMERS)
    parts = [
        (RAW_ORDERS, orders, "order_status", sales.ORDER_STATUSES),
        (RAW_ORDERS, orders, "channel", sales.ORDER_CHANNELS),
        (RAW_CUSTOMERS, customers, "segment", sales.CUSTOMER_SEGMENTS),
        (RAW_CUSTOMERS, customers, "tier", sales.CUSTOMER_TIERS),
    ]
    dfs = [checks.check_accepted_values(df, col, vals).select(
        F.lit(t).alias("table_name"), F.lit(col).alias("column_name"), "rejected_value",
        "row_count") for t, df, col, vals in parts]
    return reduce(lambda a, b: a.unionByName(b), dfs)


def orders_with_unknown_customer(spark: SparkSession, root: str) -> DataFrame:
    """Current orders whose customer_id appears in no version of the customer feed."""
    cur = sales.current_orders(_raw(spark, root, RAW_ORDERS))
    bad = checks.check_relationships(cur, "customer_id", _raw(spark, root, RAW_CUSTOMERS),
                                     "customer_id")
    return bad.select("order_id", "customer_id", "order_date")


def lines_with_unknown_order(spark: SparkSession, root: str) -> DataFrame:
    """Order lines pointing at an order_id never seen in the order feed."""
    bad = checks.check_relationships(_raw(spark, root, RAW_ORDER_ITEMS), "order_id",
                                     _raw(spark, root, RAW_ORDERS), "order_id")
    return bad.groupBy("order_item_id").agg(F.min("order_id").alias("order_id"))


def non_positive_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current orders whose amount in cents is zero or negative."""
    cur = sales.current_orders(_raw(spark, root, RAW_ORDERS)).select(
        "order_id", "total_amount", to_cents("total_amount").alias("order_amount"))
    return checks.check_positive(cur, "order_amount")


def line_total_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order lines whose line total differs from quantity x price x (1 - discount).

    The expected total is rounded in exact decimal arithmetic:
    ``round(q * p * (100 - d), 0) / 100`` equals ``round(q * p * (1 - d/100), 2)``
    without an intermediate division that could round twice.
    """
    cols = ["order_item_id", "quantity", "unit_price", "discount_pct", "line_total"]
    items = _raw(spark, root, RAW_ORDER_ITEMS).select(*cols)
    items = items.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    gross = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price") * (
        F.lit(100).cast("decimal(3,0)") - F.col("discount_pct"))
    expected = (F.round(gross, 0) / F.lit(100)).cast("decimal(18,2)")
    out = items.distinct().withColumn("expected_total", expected)
    out = out.where(F.col("line_total") != F.col("expected_total"))
    return out.withColumn("difference",
                          (F.col("line_total") - F.col("expected_total")).cast("decimal(19,3)"))


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every raw table and the status lookup, repeats included."""
    names = RAW_TABLES + (ORDER_STATUS_CODES,)
    return load_row_counts({n: _raw(spark, root, n) for n in names})


def files_loaded_twice(spark: SparkSession, root: str) -> DataFrame:
    """Landed files (batches) loaded more than once, per raw table."""
    dfs = [repeated_loads(_raw(spark, root, n), n) for n in RAW_TABLES]
    return reduce(lambda a, b: a.unionByName(b), dfs)


def daily_batch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table and load day: rows, files, distinct and NULL keys, exact repeats."""
    dfs = [daily_load_audit(_raw(spark, root, n), n, RAW_KEYS[n]) for n in RAW_TABLES]
    return reduce(lambda a, b: a.unionByName(b), dfs)


def late_rows_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Per load day, the order rows a strict updated_at watermark would skip as late.

    A row is late when an earlier load already held an ``updated_at`` at least
    as great; the running maximum over loads comes from
    :func:`prior_running_max`, joined back by load.
    """
    raw = _raw(spark, root, RAW_ORDERS).select("ingest_date", "_ingest_timestamp", "updated_at")
    prior = prior_running_max(raw, "_ingest_timestamp", "updated_at", "ingest_date")
    j = raw.join(prior, ["ingest_date", "_ingest_timestamp"], "left")
    late = F.col("updated_at").isNotNull() & (F.col("updated_at") <= F.col("prior_max"))
    return j.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("day_rows"),
        F.count_if(late).alias("late_rows"),
        F.count_if(F.col("updated_at").isNull()).alias("null_rows"),
        F.max(F.when(late, hours_between("updated_at", "prior_max"))).alias("max_lateness_hours"),
    )


def hot_keys(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent customers in orders and products in order lines."""
    return top_values(_raw(spark, root, RAW_ORDERS), RAW_ORDERS, "customer_id").unionByName(
        top_values(_raw(spark, root, RAW_ORDER_ITEMS), RAW_ORDER_ITEMS, "product_id"))


def source_freshness(spark: SparkSession, root: str, now: str = FRESHNESS_NOW) -> DataFrame:
    """Staleness of each declared source from its newest load time."""
    return freshness(_raw(spark, root, RAW_ORDERS), RAW_ORDERS, "_ingest_timestamp", now).unionByName(
        freshness(_raw(spark, root, RAW_CUSTOMERS), RAW_CUSTOMERS, "_ingest_timestamp", now))


# Expected types of a landed order feed, and how the report names them.
ORDER_FEED_TYPES = {
    "order_id": "string", "customer_id": "string", "order_date": "date",
    "order_status": "string", "channel": "string", "shipping_city": "string",
    "shipping_state": "string", "shipping_country": "string", "created_at": "timestamp",
    "updated_at": "timestamp", "total_amount": "decimal(18,3)",
}
TYPE_LABELS = {"string": "text", "date": "date", "timestamp": "timestamp",
               "decimal(18,3)": "decimal(18,3)"}


def order_feed_schema_report(text_feed: DataFrame) -> DataFrame:
    """Missing and extra columns and unparseable values of a text-only order feed."""
    return schema_report(text_feed, ORDER_FEED_TYPES, TYPE_LABELS)


# ---------------------------------------------------------------- quarantine


def order_quarantine(store: TableStore, raw_orders: DataFrame) -> DataFrame:
    """Split current orders into staged rows and quarantined rows with every broken rule.

    The current orders are first stored whole with their reasons, as ``orders_checked``: both
    parts come from there, so the feed is shuffled only once.
    """
    reasons = checks.rule_reasons(
        sales.ORDER_ROW_RULES,
        {"positive:total_amount": to_cents("total_amount") <= 0})
    checked = store.write(sales.current_orders(raw_orders).withColumn("reasons", reasons), "orders_checked")
    good, bad = checks.split_quarantine(checked, F.col("reasons"))
    store.write(sales.stage_orders(good), "stg_orders")
    return store.write(bad.select("order_id", "reasons"), "orders_quarantine")


def customer_quarantine(store: TableStore, raw_customers: DataFrame) -> DataFrame:
    """Split current customers into loadable and quarantined rows (with reasons), both from one stored table."""
    cur = sales.current_customers(raw_customers).withColumn("__email", F.lower("email"))
    shared = (cur.where(F.col("__email").isNotNull()).groupBy("__email")
              .agg(F.count(F.lit(1)).alias("__holders"))
              .where(F.col("__holders") > 1))
    # An address shared by a large share of the customers is salted.
    hot = hot_key_salts(raw_customers.select(F.lower("email").alias("__email")), "__email")
    tagged = lookup_join(cur, shared, "__email", "left", hot=hot)
    reasons = checks.rule_reasons(sales.CUSTOMER_ROW_RULES,
                                  {"unique:email": F.col("__holders").isNotNull()})
    checked = store.write(tagged.withColumn("reasons", reasons).drop("__email", "__holders"), "customers_checked")
    good, bad = checks.split_quarantine(checked, F.col("reasons"))
    store.write(good, "customers_loadable")
    return store.write(bad.select("customer_id", "reasons"), "customers_quarantine")


def quarantined_orders(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "order_quarantine"))
    return order_quarantine(store, _raw(spark, root, RAW_ORDERS))


def quarantined_customers(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "customer_quarantine"))
    return customer_quarantine(store, _raw(spark, root, RAW_CUSTOMERS))


# ---------------------------------------------------------------- contract reports


def source_report(spark: SparkSession, root: str) -> DataFrame:
    return contract_report({RAW_ORDERS: _raw(spark, root, RAW_ORDERS),
                            RAW_CUSTOMERS: _raw(spark, root, RAW_CUSTOMERS)},
                           sales.SOURCE_CONTRACTS)


def gated_build(store: TableStore, raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Write the source rule report; build the marts only when every rule passes."""
    report = store.write(contract_report({RAW_ORDERS: raw_orders, RAW_CUSTOMERS: raw_customers},
                                         sales.SOURCE_CONTRACTS), "source_contract_report")
    if gate_passes(report):
        run_build(store, raw_orders, raw_customers)
    return report


def source_gate(spark: SparkSession, root: str) -> DataFrame:
    """The 23 source rules; the build runs only when all of them pass."""
    store = TableStore(spark, new_run_dir(spark, "source_gate"))
    return gated_build(store, _raw(spark, root, RAW_ORDERS), _raw(spark, root, RAW_CUSTOMERS))


def staging_report(spark: SparkSession, root: str) -> DataFrame:
    """The 24 staging rules over the staged views (one row per raw row)."""
    return contract_report(
        {"stg_orders": sales.stage_orders(_raw(spark, root, RAW_ORDERS)),
         "stg_customers": sales.stage_customers(_raw(spark, root, RAW_CUSTOMERS))},
        sales.STAGING_CONTRACTS)


def _built_marts(spark: SparkSession, root: str, job: str) -> dict[str, DataFrame]:
    store = TableStore(spark, new_run_dir(spark, job))
    fact = run_build(store, _raw(spark, root, RAW_ORDERS), _raw(spark, root, RAW_CUSTOMERS))
    return {"fact_orders": fact, "dim_customers": store.read("dim_customers")}


def fact_report(spark: SparkSession, root: str) -> DataFrame:
    """The 16 fact rules, including the key relationship and positive amounts."""
    return contract_report(_built_marts(spark, root, "fact_report"), sales.FACT_CONTRACTS)


def dim_report(spark: SparkSession, root: str) -> DataFrame:
    """The 17 customer dimension rules; the order fact isn't built for them."""
    return contract_report({"dim_customers": customer_dimension(spark, root)}, sales.DIM_CONTRACTS)


def mart_report(spark: SparkSession, root: str) -> DataFrame:
    """All 80 rules over raw, staged and mart tables; any failure fails the gate."""
    orders = _raw(spark, root, RAW_ORDERS)
    customers = _raw(spark, root, RAW_CUSTOMERS)
    tables = {RAW_ORDERS: orders, RAW_CUSTOMERS: customers,
              "stg_orders": sales.stage_orders(orders),
              "stg_customers": sales.stage_customers(customers)}
    tables.update(_built_marts(spark, root, "mart_report"))
    contracts = {**sales.SOURCE_CONTRACTS, **sales.STAGING_CONTRACTS,
                 **sales.DIM_CONTRACTS, **sales.FACT_CONTRACTS}
    return contract_report(tables, contracts)


# ---------------------------------------------------------------- the same results in SQL


def _rule_sql(table: str, rel: str, rule) -> str:
    head = f"SELECT '{table}' AS table_name, '{rule.column if not isinstance(rule, Unique) else rule.column_name}' AS column_name, '{rule.name}' AS check_name"
    c = getattr(rule, "column", None)
    if isinstance(rule, NotNull):
        return (f"{head}, count(*) FILTER (WHERE {c} IS NULL) AS failing_rows, "
                f"CASE WHEN count(*) FILTER (WHERE {c} IS NULL) > 0 THEN 1 ELSE 0 END AS failing_groups "
                f"FROM {rel}")
    if isinstance(rule, Unique):
        return (f"{head}, coalesce(sum(n), 0) AS failing_rows, count(*) AS failing_groups FROM "
                f"(SELECT {c} AS v, count(*) AS n FROM {rel} WHERE {c} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)")
    if isinstance(rule, AcceptedValues):
        vals = ", ".join(f"'{v}'" for v in rule.values)
        return (f"{head}, count(*) AS failing_rows, count(DISTINCT {c}) AS failing_groups "
                f"FROM {rel} WHERE {c} IS NOT NULL AND {c} NOT IN ({vals})")
    if isinstance(rule, Positive):
        return (f"{head}, count(*) AS failing_rows, count(DISTINCT {c}) AS failing_groups "
                f"FROM {rel} WHERE {c} <= 0")
    if isinstance(rule, Relationship):
        return (f"{head}, count(*) AS failing_rows, count(DISTINCT {c}) AS failing_groups "
                f"FROM {rel} WHERE {c} IS NOT NULL AND {c} NOT IN "
                f"(SELECT {rule.parent_column} FROM {rule.parent} WHERE {rule.parent_column} IS NOT NULL)")
    raise TypeError(rule)


def _report_sql(ctes: dict[str, str], contracts) -> str:
    with_ = ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    parts = [_rule_sql(t, t, r) for t, rules in contracts.items() for r in rules]
    body = "\nUNION ALL\n".join(f"({p})" for p in parts)
    prefix = f"WITH {with_}\n" if ctes else ""
    return (f"{prefix}SELECT *, CASE WHEN failing_rows = 0 THEN 'pass' ELSE 'fail' END AS status "
            f"FROM (\n{body}\n)")


_CUR_ORDERS = latest_sql(RAW_ORDERS, "order_id", ("updated_at", "_ingest_timestamp"))
_CUR_CUSTOMERS = latest_sql(RAW_CUSTOMERS, "customer_id", ("updated_at", "_ingest_timestamp"))
_STG_ORDERS = """SELECT order_id, customer_id, order_date, order_status, channel AS order_channel,
    shipping_city, shipping_state, shipping_country,
    CAST(round(total_amount, 2) AS DECIMAL(12,2)) AS order_amount, created_at, updated_at FROM raw_orders"""
_STG_CUSTOMERS = """SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
    lower(email) AS email, phone, segment AS customer_segment, tier AS customer_tier,
    city, state, country, created_at, updated_at FROM raw_customers"""
_DIM = f"""SELECT md5(customer_id) AS customer_key, customer_id, first_name, last_name,
    lower(email) AS email, phone, segment AS customer_segment, tier AS customer_tier,
    city, state, country, created_at, updated_at, updated_at AS scd_valid_from,
    md5(customer_id || '|' || CAST(updated_at AS VARCHAR)) AS scd_id
    FROM ({_CUR_CUSTOMERS}) WHERE updated_at IS NOT NULL"""
_FACT = f"""SELECT md5(o.order_id) AS order_key, o.order_id, o.customer_id,
    CASE WHEN c.updated_at IS NOT NULL THEN md5(c.customer_id) END AS customer_key,
    o.order_date, o.order_status, o.channel AS order_channel,
    o.shipping_city, o.shipping_state, o.shipping_country,
    c.segment AS customer_segment, c.tier AS customer_tier,
    CAST(round(o.total_amount, 2) AS DECIMAL(12,2)) AS order_amount, o.created_at, o.updated_at
    FROM ({_CUR_ORDERS}) o LEFT JOIN ({_CUR_CUSTOMERS}) c ON o.customer_id = c.customer_id"""

SOURCE_REPORT_SQL = _report_sql({}, sales.SOURCE_CONTRACTS)
STAGING_REPORT_SQL = _report_sql({"stg_orders": _STG_ORDERS, "stg_customers": _STG_CUSTOMERS},
                                 sales.STAGING_CONTRACTS)
DIM_REPORT_SQL = _report_sql({"dim_customers": _DIM}, sales.DIM_CONTRACTS)
FACT_REPORT_SQL = _report_sql({"dim_customers": _DIM, "fact_orders": _FACT}, sales.FACT_CONTRACTS)
MART_REPORT_SQL = _report_sql(
    {"stg_orders": _STG_ORDERS, "stg_customers": _STG_CUSTOMERS, "dim_customers": _DIM,
     "fact_orders": _FACT},
    {**sales.SOURCE_CONTRACTS, **sales.STAGING_CONTRACTS, **sales.DIM_CONTRACTS,
     **sales.FACT_CONTRACTS})

MISSING_CUSTOMER_SQL = "SELECT * FROM raw_orders WHERE customer_id IS NULL"

REPEATED_ORDER_IDS_SQL = """
SELECT order_id, count(*) AS row_count FROM raw_orders
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""

SHARED_EMAILS_SQL = f"""
SELECT lower(email) AS email, count(*) AS customer_count, count(DISTINCT email) AS spellings
FROM ({_CUR_CUSTOMERS}) WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

REJECTED_VALUES_SQL = """
SELECT 'raw_orders' AS table_name, 'order_status' AS column_name, order_status AS rejected_value, count(*) AS row_count
FROM raw_orders WHERE order_status NOT IN ('pending','confirmed','shipped','delivered','cancelled') GROUP BY 3
UNION ALL
SELECT 'raw_orders', 'channel', channel, count(*) FROM raw_orders
WHERE channel NOT IN ('web','mobile','store','api') GROUP BY 3
UNION ALL
SELECT 'raw_customers', 'segment', segment, count(*) FROM raw_customers
WHERE segment NOT IN ('B2B','B2C') GROUP BY 3
UNION ALL
SELECT 'raw_customers', 'tier', tier, count(*) FROM raw_customers
WHERE tier NOT IN ('Bronze','Silver','Gold','Platinum') GROUP BY 3
"""

UNKNOWN_CUSTOMER_SQL = f"""
SELECT order_id, customer_id, order_date FROM ({_CUR_ORDERS}) o
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)
"""

UNKNOWN_ORDER_SQL = """
SELECT order_item_id, min(order_id) AS order_id FROM raw_order_items i
WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = i.order_id)
GROUP BY order_item_id
"""

NON_POSITIVE_SQL = f"""
SELECT order_id, total_amount, CAST(round(total_amount, 2) AS DECIMAL(12,2)) AS order_amount
FROM ({_CUR_ORDERS}) WHERE round(total_amount, 2) <= 0
"""

LINE_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT order_item_id, quantity, unit_price, discount_pct, line_total
           FROM raw_order_items
           WHERE order_item_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
             AND discount_pct IS NOT NULL AND line_total IS NOT NULL),
e AS (SELECT *, CAST(round(quantity * unit_price * (100 - discount_pct), 0) / 100 AS DECIMAL(18,2))
                AS expected_total FROM d)
SELECT *, line_total - expected_total AS difference FROM e WHERE line_total <> expected_total
"""

ROW_COUNTS_SQL = """
SELECT 'raw_orders' AS table_name, count(*) AS row_count FROM raw_orders
UNION ALL SELECT 'raw_customers', count(*) FROM raw_customers
UNION ALL SELECT 'raw_order_items', count(*) FROM raw_order_items
UNION ALL SELECT 'raw_products', count(*) FROM raw_products
UNION ALL SELECT 'order_status_codes', count(*) FROM order_status_codes
"""

FILES_LOADED_TWICE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, _batch_id, count(DISTINCT _ingest_timestamp) AS load_count,
       min(_ingest_timestamp) AS first_loaded_at, max(_ingest_timestamp) AS last_loaded_at,
       count(*) AS loaded_rows
FROM {t} GROUP BY _batch_id HAVING count(DISTINCT _ingest_timestamp) > 1""" for t in RAW_TABLES)

DAILY_BATCH_AUDIT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, a.ingest_date, row_count, files, distinct_keys, null_keys,
       row_count - distinct_rows AS repeated_rows
FROM (SELECT ingest_date, count(*) AS row_count, count(DISTINCT _source_file) AS files,
             count(DISTINCT {k}) AS distinct_keys, count(*) FILTER (WHERE {k} IS NULL) AS null_keys
      FROM {t} GROUP BY ingest_date) a
JOIN (SELECT ingest_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {t}) GROUP BY ingest_date) b
  ON a.ingest_date = b.ingest_date""" for t, k in RAW_KEYS.items())

LATE_ROWS_SQL = """
WITH loads AS (SELECT _ingest_timestamp, max(updated_at) AS m FROM raw_orders GROUP BY 1),
p AS (SELECT _ingest_timestamp, max(m) OVER (ORDER BY _ingest_timestamp
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM loads),
r AS (SELECT o.ingest_date, o.updated_at, p.prior_max,
             o.updated_at IS NOT NULL AND o.updated_at <= p.prior_max AS late
      FROM raw_orders o JOIN p USING (_ingest_timestamp))
SELECT ingest_date, count(*) AS day_rows, count(*) FILTER (WHERE late) AS late_rows,
       count(*) FILTER (WHERE updated_at IS NULL) AS null_rows,
       max(CASE WHEN late THEN epoch_us(prior_max) - epoch_us(updated_at) END) / 3600000000.0
           AS max_lateness_hours
FROM r GROUP BY ingest_date
"""

HOT_KEYS_SQL = """
WITH o AS (SELECT customer_id AS v, count(*) AS n FROM raw_orders WHERE customer_id IS NOT NULL GROUP BY 1),
i AS (SELECT product_id AS v, count(*) AS n FROM raw_order_items WHERE product_id IS NOT NULL GROUP BY 1)
SELECT * FROM (
  SELECT 'raw_orders' AS table_name, 'customer_id' AS column_name, v AS key_value, n AS row_count,
         n / (SELECT count(*) FROM raw_orders) AS share,
         CAST(row_number() OVER (ORDER BY n DESC, v) AS INTEGER) AS rank_no FROM o)
WHERE rank_no <= 5
UNION ALL
SELECT * FROM (
  SELECT 'raw_order_items', 'product_id', v, n, n / (SELECT count(*) FROM raw_order_items),
         CAST(row_number() OVER (ORDER BY n DESC, v) AS INTEGER) AS rank_no FROM i)
WHERE rank_no <= 5
"""

FRESHNESS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, max(_ingest_timestamp) AS max_loaded_at,
       (epoch_us(TIMESTAMP '{FRESHNESS_NOW}') - epoch_us(max(_ingest_timestamp))) / 3600000000.0 AS age_hours,
       CASE WHEN max(_ingest_timestamp) IS NULL THEN 'error'
            WHEN (epoch_us(TIMESTAMP '{FRESHNESS_NOW}') - epoch_us(max(_ingest_timestamp))) / 3600000000.0 > 49 THEN 'error'
            WHEN (epoch_us(TIMESTAMP '{FRESHNESS_NOW}') - epoch_us(max(_ingest_timestamp))) / 3600000000.0 > 25 THEN 'warn'
            ELSE 'pass' END AS status
FROM {t}""" for t in (RAW_ORDERS, RAW_CUSTOMERS))

_ORDER_REASONS = """list_sort(list_filter([
    CASE WHEN order_id IS NULL THEN 'not_null:order_id' END,
    CASE WHEN customer_id IS NULL THEN 'not_null:customer_id' END,
    CASE WHEN order_date IS NULL THEN 'not_null:order_date' END,
    CASE WHEN order_status IS NULL THEN 'not_null:order_status' END,
    CASE WHEN channel IS NULL THEN 'not_null:channel' END,
    CASE WHEN total_amount IS NULL THEN 'not_null:total_amount' END,
    CASE WHEN created_at IS NULL THEN 'not_null:created_at' END,
    CASE WHEN updated_at IS NULL THEN 'not_null:updated_at' END,
    CASE WHEN order_status NOT IN ('pending','confirmed','shipped','delivered','cancelled') THEN 'accepted_values:order_status' END,
    CASE WHEN channel NOT IN ('web','mobile','store','api') THEN 'accepted_values:channel' END,
    CASE WHEN round(total_amount, 2) <= 0 THEN 'positive:total_amount' END], lambda x: x IS NOT NULL))"""

ORDER_QUARANTINE_SQL = f"""
SELECT order_id, reasons FROM (SELECT order_id, {_ORDER_REASONS} AS reasons FROM ({_CUR_ORDERS}))
WHERE len(reasons) > 0
"""

CUSTOMER_QUARANTINE_SQL = f"""
WITH c AS ({_CUR_CUSTOMERS}),
s AS (SELECT lower(email) AS e FROM c WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
r AS (SELECT customer_id, list_sort(list_filter([
    CASE WHEN customer_id IS NULL THEN 'not_null:customer_id' END,
    CASE WHEN first_name IS NULL THEN 'not_null:first_name' END,
    CASE WHEN last_name IS NULL THEN 'not_null:last_name' END,
    CASE WHEN email IS NULL THEN 'not_null:email' END,
    CASE WHEN segment IS NULL THEN 'not_null:segment' END,
    CASE WHEN tier IS NULL THEN 'not_null:tier' END,
    CASE WHEN created_at IS NULL THEN 'not_null:created_at' END,
    CASE WHEN updated_at IS NULL THEN 'not_null:updated_at' END,
    CASE WHEN segment NOT IN ('B2B','B2C') THEN 'accepted_values:segment' END,
    CASE WHEN tier NOT IN ('Bronze','Silver','Gold','Platinum') THEN 'accepted_values:tier' END,
    CASE WHEN s.e IS NOT NULL THEN 'unique:email' END], lambda x: x IS NOT NULL)) AS reasons
    FROM c LEFT JOIN s ON lower(c.email) = s.e)
SELECT customer_id, reasons FROM r WHERE len(reasons) > 0
"""
