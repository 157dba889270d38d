"""Deterministic sales tables of any size, built from row numbers.

Every table is ``spark.range(1, n + 1)`` with column expressions, so it is
generated in parallel with no driver-side rows, and the same size always
gives the same rows. Values are drawn by a hash of the row number and stay in
the same range at any size; identifier widths grow so ids never collide.
Every declared rule passes on these tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.plans import sales


@dataclass(frozen=True)
class Sizes:
    customers: int = 20
    orders: int = 50
    order_items: int = 50
    products: int = 10


def _pad(c: Column, width: int) -> Column:
    return F.lpad(c.cast("string"), width, "0")


def _width(n: int, minimum: int) -> int:
    return max(minimum, len(str(n)))


def _pick(i: Column, values: tuple[str, ...]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (i % len(values) + 1).cast("int"))


def _ingest(ts: Column, table: str) -> list[Column]:
    """Ingest columns: loaded one day after the row's time, one file per load day."""
    loaded = (ts.cast("date") + F.expr("INTERVAL 1 DAY")).cast("timestamp_ntz") + F.expr(
        "INTERVAL 2 HOURS")
    day = F.date_format(loaded, "yyyyMMdd")
    file_ = F.concat(F.lit(f"{table}/{table}_"), day, F.lit("_000.csv"))
    return [loaded.alias("_ingest_timestamp"), file_.alias("_source_file"),
            F.md5(file_).alias("_batch_id"), F.date_format(loaded, "yyyy-MM-dd").alias("ingest_date")]


def _draw(i: Column, purpose: str, n: int) -> Column:
    """A number from 0 to n - 1 that only depends on the row and the purpose."""
    return F.pmod(F.xxhash64(i, F.lit(purpose)), F.lit(n))


def _moment(i: Column, purpose: str, start: str, days: int) -> Column:
    """A time within `days` days from `start`."""
    seconds = F.unix_seconds(F.lit(f"{start} 00:00:00+00:00").cast("timestamp")) + _draw(i, purpose, days * 86_400)
    return F.to_timestamp_ntz(F.from_unixtime(seconds))


def _price(cents: Column) -> Column:
    return (cents.cast("decimal(18,0)") / 100).cast("decimal(18,3)")


def _names(c: Column, values: str) -> Column:
    words = values.split()
    return F.element_at(F.array(*map(F.lit, words)), (c % len(words) + 1).cast("int"))


def _id(prefix: str, i: Column, n: int, width: int) -> Column:
    return F.concat(F.lit(prefix), _pad(i, _width(n, width)))


CITIES = "Oakland Fresno Austin Dayton Salem Boise Tampa Reno Toledo Mesa"
FIRST_NAMES = "Ada Bruno Chloe Dario Elif Farah Goran Hana Ivo Jun Kofi Lena"
LAST_NAMES = "Abbott Brandt Castillo Dumont Eriksen Fischer Gupta Haddad Ito Jansen Kaya"


def customers(spark: SparkSession, sizes: Sizes) -> DataFrame:
    """Customers who signed up in 2023 and changed their profile once in 2024."""
    i = F.col("id")
    first, last = _names(_draw(i, "first", 97), FIRST_NAMES), _names(_draw(i, "last", 89), LAST_NAMES)
    changed = _moment(i, "profile", "2024-01-01", 300)
    return spark.range(1, sizes.customers + 1).select(
        _id("CUST-", i, sizes.customers, 5).alias("customer_id"), first.alias("first_name"), last.alias("last_name"),
        F.lower(F.concat(first, F.lit("."), last, F.lit("."), i.cast("string"), F.lit("@example.org"))).alias("email"),
        F.concat(F.lit("+1-555-"), _pad(_draw(i, "area", 900) + 100, 3), F.lit("-"), _pad(_draw(i, "phone", 10_000), 4)).alias("phone"),
        _pick(_draw(i, "segment", 1000), sales.CUSTOMER_SEGMENTS).alias("segment"),
        _pick(_draw(i, "tier", 1000), sales.CUSTOMER_TIERS).alias("tier"),
        _names(_draw(i, "home", 1000), CITIES).alias("city"), F.lit("OH").alias("state"), F.lit("US").alias("country"),
        _moment(i, "sign-up", "2023-01-01", 365).alias("created_at"), changed.alias("updated_at"),
        *_ingest(changed, "customers"),
    )


def orders(spark: SparkSession, sizes: Sizes) -> DataFrame:
    """Orders of 2025 by any of the customers, between 5 and 2,000 dollars."""
    i = F.col("id")
    placed = _moment(i, "order", "2025-01-01", 360)
    changed = placed + F.make_dt_interval(F.lit(0), (_draw(i, "delay", 72)).cast("int"))
    return spark.range(1, sizes.orders + 1).select(
        _id("ORD-", i, sizes.orders, 6).alias("order_id"),
        _id("CUST-", _draw(i, "buyer", sizes.customers) + 1, sizes.customers, 5).alias("customer_id"),
        placed.cast("date").alias("order_date"),
        _pick(_draw(i, "status", 1000), sales.ORDER_STATUSES).alias("order_status"),
        _pick(_draw(i, "channel", 1000), sales.ORDER_CHANNELS).alias("channel"),
        _names(_draw(i, "ship", 1000), CITIES).alias("shipping_city"),
        F.lit("OH").alias("shipping_state"), F.lit("US").alias("shipping_country"),
        placed.alias("created_at"), changed.alias("updated_at"),
        _price(_draw(i, "total", 199_501) + 500).alias("total_amount"),
        *_ingest(changed, "orders"),
    )


def order_items(spark: SparkSession, sizes: Sizes) -> DataFrame:
    """Order lines dealt evenly over all orders, each for one of the products."""
    i = F.col("id")
    quantity, price = (_draw(i, "quantity", 4) + 1).cast("int"), _price(_draw(i, "price", 20_000) + 199)
    order = (i - 1) % max(sizes.orders, 1) + 1
    return spark.range(1, sizes.order_items + 1).select(
        _id("ITEM-", i, sizes.order_items, 7).alias("order_item_id"),
        _id("ORD-", order, sizes.orders, 6).alias("order_id"),
        _id("PROD-", _draw(i, "product", sizes.products) + 1, sizes.products, 4).alias("product_id"),
        quantity.alias("quantity"), price.alias("unit_price"), F.lit(0).cast("decimal(18,3)").alias("discount_pct"),
        (quantity * price).cast("decimal(18,3)").alias("line_total"),
        *_ingest(_moment(order, "order", "2025-01-01", 360), "order_items"),
    )


def products(spark: SparkSession, sizes: Sizes) -> DataFrame:
    """Products that cost between a half and three quarters of their price."""
    i = F.col("id")
    listed, cents = _moment(i, "listing", "2022-01-01", 700), _draw(i, "list price", 20_000) + 400
    kind = _draw(i, "kind", 12)
    return spark.range(1, sizes.products + 1).select(
        _id("PROD-", i, sizes.products, 4).alias("product_id"),
        F.concat_ws(" ", _names(_draw(i, "look", 1000), "Plain Bright Sturdy Light"), _names(kind, "Lamp Chair Kettle Rug"), i.cast("string")).alias("product_name"),
        _names(kind, "Lighting Furniture Kitchen Textiles").alias("category"),
        _names(kind, "Indoor Outdoor Travel").alias("subcategory"),
        _names(_draw(i, "brand", 1000), "Norden Halcyon Pico Marlow Quill").alias("brand"),
        _price(cents).alias("unit_price"), _price(F.floor(cents * (_draw(i, "cost", 26) + 50) / 100)).alias("cost_price"),
        (_price(_draw(i, "weight", 2_000) + 10)).alias("weight_kg"),
        F.when(_draw(i, "active", 20) == 0, "False").otherwise("True").alias("is_active"), listed.alias("created_at"),
        *_ingest(listed, "products"),
    )


def generate_sales_tables(spark: SparkSession, sizes: Sizes = Sizes()) -> dict[str, DataFrame]:
    """Customers, orders, order lines and products of the given sizes."""
    return {
        "raw_customers": customers(spark, sizes),
        "raw_orders": orders(spark, sizes),
        "raw_order_items": order_items(spark, sizes),
        "raw_products": products(spark, sizes),
    }
