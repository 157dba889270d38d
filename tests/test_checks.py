"""Rules on a clean generated fixture pass; each kind fails on dirty input."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from martsmith.datasets.generate import Sizes, generate_sales_tables
from martsmith.operators import checks
from martsmith.operators.profile import freshness
from martsmith.plans import sales
from martsmith.plans.build import run_build
from martsmith.sources.store import TableStore, new_run_dir


@pytest.fixture(scope="module")
def fixture_tables(spark):
    return {k: v.cache() for k, v in generate_sales_tables(spark, Sizes()).items()}


@pytest.fixture(scope="module")
def built(spark, fixture_tables):
    store = TableStore(spark, new_run_dir(spark, "test_checks"))
    fact = run_build(store, fixture_tables["raw_orders"], fixture_tables["raw_customers"])
    return store, fact


def _report_all(fixture_tables, store, fact):
    orders, customers = fixture_tables["raw_orders"], fixture_tables["raw_customers"]
    tables = {"raw_orders": orders, "raw_customers": customers,
              "stg_orders": sales.stage_orders(orders),
              "stg_customers": sales.stage_customers(customers),
              "dim_customers": store.read("dim_customers"), "fact_orders": fact}
    contracts = {**sales.SOURCE_CONTRACTS, **sales.STAGING_CONTRACTS,
                 **sales.DIM_CONTRACTS, **sales.FACT_CONTRACTS}
    return checks.contract_report(tables, contracts)


def test_all_80_rules_pass_on_the_clean_fixture(fixture_tables, built):
    store, fact = built
    report = _report_all(fixture_tables, store, fact).collect()
    assert len(report) == 80
    assert {r["status"] for r in report} == {"pass"}
    counts = {}
    for r in report:
        counts[r["check_name"]] = counts.get(r["check_name"], 0) + 1
    assert counts == {"not_null": 54, "unique": 12, "accepted_values": 12,
                      "relationships": 1, "positive": 1}


def test_the_fact_holds_every_generated_order(fixture_tables, built):
    _, fact = built
    assert fact.count() == 50
    total = fixture_tables["raw_orders"].agg(F.sum("total_amount")).first()[0]
    assert fact.agg(F.sum("order_amount")).first()[0] == total
    keys = {r["order_id"]: r["order_key"] for r in fact.collect()}
    assert keys["ORD-000001"] == "a029c734933bf949058891ec4e8571f4"


def test_generated_lines_have_an_order_and_a_product_at_any_size(spark):
    tables = generate_sales_tables(spark, Sizes(customers=30, orders=600, order_items=2400, products=20))
    lines = tables["raw_order_items"]
    assert lines.join(tables["raw_orders"], "order_id").join(tables["raw_products"], "product_id").count() == 2400
    assert {r["count"] for r in lines.groupBy("order_id").count().collect()} == {4}
    assert lines.where("line_total <= 0 or line_total <> quantity * unit_price").isEmpty()
    large = tables["raw_orders"].agg(F.max("total_amount")).first()[0]
    assert 0 < large <= 2000


def test_dropping_an_accepted_value_fails_with_rows_and_groups(fixture_tables):
    rule = checks.AcceptedValues("channel", ("web", "mobile", "store"))
    report = checks.contract_report({"raw_orders": fixture_tables["raw_orders"]},
                                    {"raw_orders": [rule]}).first()
    assert (report["failing_rows"], report["failing_groups"], report["status"]) == (12, 1, "fail")


def test_positive_rule_fails_zero_negative_and_rounded_to_zero(spark):
    d = decimal.Decimal
    # Made-up amounts for the test.
    df = spark.createDataFrame([(d("0"),), (d("-1"),), (d("0.004"),), (None,), (d("5"),)],
                               "amount decimal(18,3)").select(
        F.round("amount", 2).cast("decimal(12,2)").alias("amount"))
    assert checks.check_positive(df, "amount").count() == 3
    assert checks.check_not_null(df, "amount").count() == 1


def test_case_variants_pass_source_unique_but_fail_staged_unique(spark, fixture_tables):
    first = fixture_tables["raw_customers"].where("customer_id = 'CUST-00001'").first()["email"]
    customers = fixture_tables["raw_customers"].withColumn(
        "email", F.when(F.col("customer_id") == "CUST-00002", first.upper())
        .otherwise(F.col("email")))
    raw = checks.contract_report({"c": customers}, {"c": [checks.Unique("email")]}).first()
    staged = checks.contract_report({"c": sales.stage_customers(customers)},
                                    {"c": [checks.Unique("email")]}).first()
    assert raw["status"] == "pass" and staged["status"] == "fail"
    assert (staged["failing_rows"], staged["failing_groups"]) == (2, 1)


def test_relationship_rule_reports_orphans(spark, built):
    store, fact = built
    orphan = fact.limit(1).withColumn("customer_key", F.lit("not-a-key")).withColumn(
        "order_id", F.lit("ORD-X"))
    report = checks.contract_report(
        {"fact_orders": fact.unionByName(orphan), "dim_customers": store.read("dim_customers")},
        {"fact_orders": [checks.Relationship("customer_key", "dim_customers", "customer_key")]}
    ).first()
    assert (report["failing_rows"], report["status"]) == (1, "fail")


def test_freshness_boundaries(spark):
    now = dt.datetime(2026, 3, 25)
    ages = {"a": dt.timedelta(hours=25), "b": dt.timedelta(hours=25, seconds=1),
            "c": dt.timedelta(hours=49), "d": dt.timedelta(hours=49, seconds=1)}
    got = {}
    for name, age in ages.items():
        df = spark.createDataFrame([(now - age,)], "loaded timestamp_ntz")
        got[name] = freshness(df, name, "loaded", now).first()["status"]
    assert got == {"a": "pass", "b": "warn", "c": "warn", "d": "error"}
    empty = spark.createDataFrame([], "loaded timestamp_ntz")
    row = freshness(empty, "e", "loaded", now).first()
    assert row["status"] == "error" and row["max_loaded_at"] is None


def test_quarantine_reasons_are_sorted_and_complete(spark):
    d = decimal.Decimal
    # Made-up current orders for the test.
    df = spark.createDataFrame(
        [("o1", None, "returned", "web", d("0.004")), ("o2", "c", "pending", "web", d("5"))],
        "order_id string, customer_id string, order_status string, channel string, "
        "total_amount decimal(18,3)")
    rules = [checks.NotNull("customer_id"), checks.AcceptedValues("order_status", sales.ORDER_STATUSES)]
    good, bad = checks.split_quarantine(df, checks.rule_reasons(
        rules, {"positive:total_amount": F.round("total_amount", 2) <= 0}))
    assert [r["order_id"] for r in good.collect()] == ["o2"]
    assert bad.first()["reasons"] == ["accepted_values:order_status", "not_null:customer_id",
                                      "positive:total_amount"]


def test_failing_source_gate_writes_no_model(spark, fixture_tables):
    from martsmith.plans.quality import gated_build
    store = TableStore(spark, new_run_dir(spark, "gate_fail"))
    orders = fixture_tables["raw_orders"].withColumn(
        "channel", F.when(F.col("order_id") == "ORD-000001", "phone").otherwise(F.col("channel")))
    report = gated_build(store, orders, fixture_tables["raw_customers"])
    failed = [r for r in report.collect() if r["status"] == "fail"]
    assert [(r["column_name"], r["failing_rows"]) for r in failed] == [("channel", 1)]
    assert store.read("source_contract_report") is not None
    for table in ("snap_customers", "dim_customers", "fact_orders"):
        assert store.read(table) is None


def test_passing_source_gate_builds_the_marts(spark, fixture_tables):
    from martsmith.plans.quality import gated_build
    store = TableStore(spark, new_run_dir(spark, "gate_pass"))
    report = gated_build(store, fixture_tables["raw_orders"], fixture_tables["raw_customers"])
    assert {r["status"] for r in report.collect()} == {"pass"}
    assert store.read("fact_orders").count() == 50


def test_custom_rule_counts_like_a_built_in_rule(spark):
    d = decimal.Decimal
    # Made-up amounts for the test.
    df = spark.createDataFrame([(d("0"),), (d("-1"),), (d("-1"),), (d("5"),)], "amount decimal(12,2)")
    custom = checks.CustomRule("amount", "non_positive", lambda t: t.where(F.col("amount") <= 0))
    rows = {r["check_name"]: (r["failing_rows"], r["failing_groups"]) for r in
            checks.contract_report({"t": df}, {"t": [custom, checks.Positive("amount")]}).collect()}
    assert rows == {"non_positive": (3, 2), "positive": (3, 2)}


def test_shared_email_held_by_many_customers_is_flagged_for_each(spark, fixture_tables):
    from martsmith.plans.quality import customer_quarantine
    # Made-up shared address: 8 of the 20 customers, in two spellings.
    customers = fixture_tables["raw_customers"].withColumn(
        "email",
        F.when(F.col("customer_id") <= "CUST-00004", F.lit("Shop@example.com"))
        .when(F.col("customer_id") <= "CUST-00008", F.lit("shop@example.com"))
        .otherwise(F.col("email")))
    store = TableStore(spark, new_run_dir(spark, "shared_email"))
    bad = {r["customer_id"]: r["reasons"] for r in customer_quarantine(store, customers).collect()}
    assert len(bad) == 8 and all(v == ["unique:email"] for v in bad.values())
    assert store.read("customers_loadable").count() == 12


def test_quarantine_reads_the_orders_once_and_stores_the_current_ones_whole(spark, fixture_tables):
    from martsmith.plans.quality import order_quarantine
    orders, read = fixture_tables["raw_orders"].localCheckpoint(), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    store = TableStore(spark, new_run_dir(spark, "orders_read_once"))
    bad = order_quarantine(store, orders.mapInArrow(counted, orders.schema))
    assert read.value == orders.count()
    checked = store.read("orders_checked")
    assert checked.columns == [*orders.columns, "reasons"]
    assert checked.count() == orders.select("order_id").distinct().count() == bad.count() + store.read("stg_orders").count()


def test_relationship_rule_joins_one_row_per_value(spark):
    # Made-up keys: one that the parent lacks, on a third of the rows.
    child = spark.range(300).selectExpr("CASE WHEN id % 3 = 0 THEN 'lost' ELSE 'known' END AS k")
    parent = spark.createDataFrame([("known",)], "k string")
    report = checks.contract_report({"c": child, "p": parent}, {"c": [checks.Relationship("k", "p", "k")]})
    assert [(r["failing_rows"], r["failing_groups"], r["status"]) for r in report.collect()] == [(100, 1, "fail")]
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("LeftAnti") < plan.index("Aggregate [k#", plan.index("LeftAnti"))
    assert "Aggregate [k#" not in plan[:plan.index("LeftAnti")]
