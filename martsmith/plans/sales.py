"""The sales mart: staging models, customer history, dimension and order fact.

Bronze feeds append one row per change (and per repeated line or file), so
every model that needs "the order" or "the customer" starts from the
current version per key: greatest ``updated_at`` (NULL lowest), then the
latest load. Products and order lines have no update time; their current
version is the most recently loaded row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.columns import full_name, md5_key, to_cents
from martsmith.operators.checks import AcceptedValues, NotNull, Positive, Relationship, Unique
from martsmith.operators.history import current_versions, first_snapshot
from martsmith.operators.joins import hot_keys, lookup_join
from martsmith.operators.latest import latest_by_load, latest_by_update

# Accepted values of the enumerated columns.
ORDER_STATUSES = ("pending", "confirmed", "shipped", "delivered", "cancelled")
ORDER_CHANNELS = ("web", "mobile", "store", "api")
CUSTOMER_SEGMENTS = ("B2B", "B2C")
CUSTOMER_TIERS = ("Bronze", "Silver", "Gold", "Platinum")

ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "order_status", "channel",
                 "shipping_city", "shipping_state", "shipping_country", "created_at",
                 "updated_at", "total_amount")
CUSTOMER_COLUMNS = ("customer_id", "first_name", "last_name", "email", "phone", "segment",
                    "tier", "city", "state", "country", "created_at", "updated_at")


# ---------------------------------------------------------------- current versions


def _narrow(feed: DataFrame, columns: tuple[str, ...], *needed: str) -> DataFrame:
    """The feed with the given columns and those that decide which version is current, or whole if none are given."""
    return feed.select(*dict.fromkeys((*needed, *columns))) if columns else feed


def current_orders(raw_orders: DataFrame, *columns: str) -> DataFrame:
    """One row per order_id: its latest version, all columns unchanged."""
    return latest_by_update(_narrow(raw_orders, columns, "order_id", "updated_at", "_ingest_timestamp"), "order_id")


def current_customers(raw_customers: DataFrame, *columns: str) -> DataFrame:
    """One row per customer_id: its latest profile version, all columns unchanged."""
    return latest_by_update(_narrow(raw_customers, columns, "customer_id", "updated_at", "_ingest_timestamp"), "customer_id")


def current_products(raw_products: DataFrame, *columns: str) -> DataFrame:
    """One row per product_id: the most recently loaded catalog entry."""
    return latest_by_load(_narrow(raw_products, columns, "product_id", "_ingest_timestamp"), "product_id")


def current_lines(raw_order_items: DataFrame, *columns: str) -> DataFrame:
    """One row per order_item_id: the most recently loaded line."""
    return latest_by_load(_narrow(raw_order_items, columns, "order_item_id", "_ingest_timestamp"), "order_item_id")


# ---------------------------------------------------------------- staging


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """Rename and cast the order columns; one row per input row, no filter.

    ``order_amount`` is the total rounded half away from zero to cents; a
    total that does not fit ``decimal(12,2)`` raises under ANSI mode.
    """
    return raw_orders.select(
        "order_id", "customer_id",
        F.col("order_date").cast("date").alias("order_date"),
        "order_status",
        F.col("channel").alias("order_channel"),
        "shipping_city", "shipping_state", "shipping_country",
        to_cents("total_amount").alias("order_amount"),
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        F.col("updated_at").cast("timestamp_ntz").alias("updated_at"),
    )


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    """Full name, lower-case email and prefixed segment and tier; one row per input row."""
    return raw_customers.select(
        "customer_id", "first_name", "last_name",
        full_name("first_name", "last_name").alias("full_name"),
        F.lower("email").alias("email"),
        "phone",
        F.col("segment").alias("customer_segment"),
        F.col("tier").alias("customer_tier"),
        "city", "state", "country",
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        F.col("updated_at").cast("timestamp_ntz").alias("updated_at"),
    )


def stage_order_items(lines: DataFrame) -> DataFrame:
    """Order lines with prices and totals rounded to cents."""
    return lines.select(
        "order_item_id", "order_id", "product_id", "quantity",
        to_cents("unit_price").alias("unit_price"),
        to_cents("discount_pct").alias("discount_pct"),
        to_cents("line_total").alias("line_total"),
    )


def stage_products(products: DataFrame) -> DataFrame:
    """Catalog entries with prices in cents and a boolean active flag.

    ``is_active`` is true for 'True' and false for 'False', ignoring case and
    surrounding spaces; anything else is NULL.
    """
    flag = F.lower(F.trim(F.col("is_active")))
    return products.select(
        "product_id", "product_name", "category", "subcategory", "brand",
        to_cents("unit_price").alias("unit_price"),
        to_cents("cost_price").alias("cost_price"),
        to_cents("weight_kg").alias("weight_kg"),
        F.when(flag == "true", True).when(flag == "false", False).alias("is_active"),
        "created_at",
    )


# ---------------------------------------------------------------- intermediate


def orders_with_customers(stg_orders: DataFrame, stg_customers: DataFrame,
                          hot: list | None = None) -> DataFrame:
    """Each order with its customer's attributes; orders without a customer keep NULLs.

    Left equi-join on the exact ``customer_id``. With one row per customer on
    the right, the order count is preserved. Customers holding a large share
    of the orders (``hot``, found when not given) are salted (:func:`lookup_join`).
    """
    c = stg_customers.select(
        "customer_id",
        F.col("full_name").alias("customer_name"),
        "customer_segment", "customer_tier",
        F.col("email").alias("customer_email"),
        F.col("city").alias("customer_city"),
        F.col("state").alias("customer_state"),
        F.col("country").alias("customer_country"),
    )
    o = stg_orders.select(
        "order_id", "customer_id", "order_date", "order_status", "order_channel",
        "shipping_city", "shipping_state", "shipping_country", "order_amount",
        F.col("created_at").alias("order_created_at"),
        F.col("updated_at").alias("order_updated_at"),
    )
    return lookup_join(o, c, "customer_id", "left", hot=hot).select(*o.columns, *c.columns[1:])


def _customer_attributes(stg_customers: DataFrame) -> DataFrame:
    return stg_customers.select("customer_id", "customer_segment", "customer_tier")


# ---------------------------------------------------------------- marts


def customer_history_first_run(current: DataFrame) -> DataFrame:
    """History after a first snapshot: one open version per customer with an update time."""
    return first_snapshot(current.select(*CUSTOMER_COLUMNS), "customer_id")


def dim_customers(history: DataFrame) -> DataFrame:
    """The customer dimension: one row per open history version.

    ``customer_key`` names the customer (MD5 of ``customer_id``), not the
    version; ``scd_id`` names the version.
    """
    return current_versions(history).select(
        md5_key("customer_id").alias("customer_key"),
        "customer_id", "first_name", "last_name",
        F.lower("email").alias("email"),
        "phone",
        F.col("segment").alias("customer_segment"),
        F.col("tier").alias("customer_tier"),
        "city", "state", "country", "created_at", "updated_at",
        F.col("valid_from").alias("scd_valid_from"),
        "scd_id",
    )


FACT_COLUMNS = ("order_key", "order_id", "customer_id", "customer_key", "order_date",
                "order_status", "order_channel", "shipping_city", "shipping_state",
                "shipping_country", "customer_segment", "customer_tier", "order_amount",
                "created_at", "updated_at")


def dimension_key_lookup(df: DataFrame, dim: DataFrame, on: str, key: str,
                         hot: list | None = None) -> DataFrame:
    """Attach ``key`` from a dimension by a left equi-join on ``on``.

    A miss gives a NULL key; no "unknown" member is substituted. The
    dimension is cut to its two columns before the join, and hot values of
    ``on`` are salted (:func:`lookup_join`).
    """
    return lookup_join(df, dim.select(on, key), on, "left", hot=hot)


def fact_orders(enriched: DataFrame, dim: DataFrame, hot: list | None = None) -> DataFrame:
    """The order fact: one row per order with its customer key, segment and tier.

    ``enriched`` is :func:`orders_with_customers` output. The key comes from the
    dimension (so a customer not yet snapshotted gives a NULL key), while
    segment and tier come from the live staged customer.
    """
    j = dimension_key_lookup(enriched, dim, "customer_id", "customer_key", hot=hot)
    return j.select(
        md5_key("order_id").alias("order_key"),
        "order_id", "customer_id", "customer_key", "order_date", "order_status",
        "order_channel", "shipping_city", "shipping_state", "shipping_country",
        "customer_segment", "customer_tier", "order_amount",
        F.col("order_created_at").alias("created_at"),
        F.col("order_updated_at").alias("updated_at"),
    )


def build_fact(current_order_rows: DataFrame, current_customer_rows: DataFrame,
               dim: DataFrame, hot: list | None = None) -> DataFrame:
    """Fact from current orders and customers and a stored dimension.

    ``hot`` lists customers with a large share of the orders; when not given
    it is counted on the orders passed in.
    """
    if hot is None:
        hot = hot_keys(current_order_rows, "customer_id")
    orders = stage_orders(current_order_rows)
    attributes = _customer_attributes(stage_customers(current_customer_rows))
    keys = dim.select("customer_id", "customer_key")
    j = lookup_join(orders, [attributes, keys], "customer_id", "left", hot=hot)
    return j.select(
        md5_key("order_id").alias("order_key"),
        "order_id", "customer_id", "customer_key", "order_date", "order_status",
        "order_channel", "shipping_city", "shipping_state", "shipping_country",
        "customer_segment", "customer_tier", "order_amount", "created_at", "updated_at",
    )


# ---------------------------------------------------------------- contracts

SOURCE_CONTRACTS = {
    "raw_orders": [
        NotNull("order_id"), NotNull("customer_id"), NotNull("order_date"),
        NotNull("order_status"), NotNull("channel"), NotNull("total_amount"),
        NotNull("created_at"), NotNull("updated_at"),
        Unique("order_id"),
        AcceptedValues("order_status", ORDER_STATUSES),
        AcceptedValues("channel", ORDER_CHANNELS),
    ],
    "raw_customers": [
        NotNull("customer_id"), NotNull("first_name"), NotNull("last_name"),
        NotNull("email"), NotNull("segment"), NotNull("tier"),
        NotNull("created_at"), NotNull("updated_at"),
        Unique("customer_id"), Unique("email"),
        AcceptedValues("segment", CUSTOMER_SEGMENTS),
        AcceptedValues("tier", CUSTOMER_TIERS),
    ],
}

STAGING_CONTRACTS = {
    "stg_orders": [
        NotNull("order_id"), NotNull("customer_id"), NotNull("order_date"),
        NotNull("order_status"), NotNull("order_channel"), NotNull("order_amount"),
        NotNull("created_at"), NotNull("updated_at"),
        Unique("order_id"),
        AcceptedValues("order_status", ORDER_STATUSES),
        AcceptedValues("order_channel", ORDER_CHANNELS),
    ],
    "stg_customers": [
        NotNull("customer_id"), NotNull("first_name"), NotNull("last_name"),
        NotNull("full_name"), NotNull("email"), NotNull("customer_segment"),
        NotNull("customer_tier"), NotNull("created_at"), NotNull("updated_at"),
        Unique("customer_id"), Unique("email"),
        AcceptedValues("customer_segment", CUSTOMER_SEGMENTS),
        AcceptedValues("customer_tier", CUSTOMER_TIERS),
    ],
}

DIM_CONTRACTS = {
    "dim_customers": [
        NotNull("customer_key"), NotNull("customer_id"), NotNull("first_name"),
        NotNull("last_name"), NotNull("email"), NotNull("customer_segment"),
        NotNull("customer_tier"), NotNull("created_at"), NotNull("updated_at"),
        NotNull("scd_valid_from"), NotNull("scd_id"),
        Unique("customer_key"), Unique("customer_id"), Unique("email"), Unique("scd_id"),
        AcceptedValues("customer_segment", CUSTOMER_SEGMENTS),
        AcceptedValues("customer_tier", CUSTOMER_TIERS),
    ],
}

FACT_CONTRACTS = {
    "fact_orders": [
        NotNull("order_key"), NotNull("order_id"), NotNull("customer_id"),
        NotNull("customer_key"), NotNull("order_date"), NotNull("order_status"),
        NotNull("order_channel"), NotNull("order_amount"), NotNull("created_at"),
        NotNull("updated_at"),
        Unique("order_key"), Unique("order_id"),
        AcceptedValues("order_status", ORDER_STATUSES),
        AcceptedValues("order_channel", ORDER_CHANNELS),
        Relationship("customer_key", "dim_customers", "customer_key"),
        Positive("order_amount"),
    ],
}

# Row-level rules of the current orders and customers, used for quarantine.
ORDER_ROW_RULES = [
    NotNull("order_id"), NotNull("customer_id"), NotNull("order_date"),
    NotNull("order_status"), NotNull("channel"), NotNull("total_amount"),
    NotNull("created_at"), NotNull("updated_at"),
    AcceptedValues("order_status", ORDER_STATUSES),
    AcceptedValues("channel", ORDER_CHANNELS),
]
CUSTOMER_ROW_RULES = [
    NotNull("customer_id"), NotNull("first_name"), NotNull("last_name"),
    NotNull("email"), NotNull("segment"), NotNull("tier"),
    NotNull("created_at"), NotNull("updated_at"),
    AcceptedValues("segment", CUSTOMER_SEGMENTS),
    AcceptedValues("tier", CUSTOMER_TIERS),
]
