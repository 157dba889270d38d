"""Approximate reports stay within their error bounds; plans keep their shape."""

from __future__ import annotations

import math
import os
import re

import pytest
from pyspark.sql import functions as F

from martsmith.functions.columns import to_cents
from martsmith.plans import analytics, build, order_loads, sales
from martsmith.sources.tables import source_scan
from tests.conftest import data_dir


def _root(name="sf0.01"):
    return os.path.join(data_dir(), name)


def test_distinct_buyers_within_five_percent(spark):
    root = _root()
    got = {r["order_date"]: r["buyers"] for r in analytics.distinct_buyers_per_day(spark, root).collect()}
    exact = {r["order_date"]: r["n"] for r in source_scan(spark, root, "raw_orders")
             .groupBy("order_date").agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_quantiles_are_values_within_one_percent_of_rank(spark):
    root = _root()
    got = analytics.amount_quantiles_by_channel(spark, root).collect()
    cur = sales.current_orders(source_scan(spark, root, "raw_orders")).select(
        "channel", to_cents("total_amount").alias("a"))
    for row in got:
        ch = row["channel"]
        cond = F.col("channel").isNull() if ch is None else F.col("channel") == ch
        values = sorted(r["a"] for r in cur.where(cond & F.col("a").isNotNull()).collect())
        n = len(values)
        assert row["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            if n == 0:
                assert row[name] is None
                continue
            v = row[name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_frequent_products_meet_support_bounds(spark):
    root = _root()
    lines = source_scan(spark, root, "raw_order_items")
    n = lines.count()
    exact = {r["product_id"]: r["c"] for r in lines.where(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["product_id"]: r["est_lines"] for r in analytics.frequent_products(spark, root).collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.001 * n


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_udf_or_cartesian_product(spark):
    root = _root("sf0.001")
    for job in (build.nightly_build, order_loads.fact_two_loads, analytics.margin_by_product,
                analytics.enriched_order_lines):
        text = _plan(job(spark, root))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_latest_version_limits_rows_before_the_shuffle(spark):
    df = sales.current_orders(source_scan(spark, _root("sf0.001"), "raw_orders"))
    df.write.format("noop").mode("overwrite").save()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text


def test_watermark_literal_reaches_the_parquet_scan(spark):
    raw = source_scan(spark, _root("sf0.001"), "raw_orders")
    high = order_loads.watermark_value(sales.current_orders(raw))
    df = order_loads.newer_current_orders(raw, high)
    text = df._jdf.queryExecution().optimizedPlan().toString() + _plan(df)
    assert "GreaterThan(updated_at" in text.replace(" ", "") or "PushedFilters: [IsNotNull(updated_at), GreaterThan(updated_at" in text


def test_audit_sample_filters_before_the_shuffle(spark):
    df = analytics.audit_sample(spark, _root("sf0.001"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    window_at = text.index("Window")
    filter_at = text.rindex("md5")
    assert filter_at > window_at


@pytest.mark.parametrize("job, table, columns", [
    (analytics.top_customers, "raw_orders", {"order_id", "updated_at", "_ingest_timestamp", "customer_id", "total_amount"}),
    (analytics.lifetime_value, "raw_customers", {"customer_id"}),
    (analytics.margin_by_product, "raw_order_items", {"order_item_id", "_ingest_timestamp", "product_id", "quantity", "line_total"}),
    (analytics.revenue_by_category_and_month, "raw_orders", {"order_id", "updated_at", "_ingest_timestamp", "order_date"}),
])
def test_reports_read_only_the_columns_they_need(spark, job, table, columns):
    plan = job(spark, _root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and f"{table}.parquet" in line]
    read = [set(re.findall(r"(\w+)#", re.search(r"FileScan parquet \[([^\]]*)\]", line)[1])) for line in scans]
    assert read and all(r == columns for r in read)
