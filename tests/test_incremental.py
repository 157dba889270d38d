"""Watermark, merge and the daily-load replay against a run-by-run loop."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martsmith.operators.incremental import MergeKeyError, merge_upsert, reconcile, watermark_filter
from martsmith.operators.latest import latest_by_update
from martsmith.plans.order_loads import replay_daily_loads, watermark_value

ORDER_SCHEMA = ("order_id string, customer_id string, order_date date, order_status string, "
                "channel string, created_at timestamp_ntz, updated_at timestamp_ntz, "
                "total_amount decimal(18,3), _ingest_timestamp timestamp_ntz, ingest_date string")


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def _orders(spark, data):
    # Made-up order versions for the test.
    rows = [(o, "C1", dt.date(2024, 1, 1), st, "web", ts("2024-01-01 09:00"), ts(u), amt,
             ts(i), i[:10]) for o, st, u, amt, i in data]
    return spark.createDataFrame(rows, ORDER_SCHEMA).withColumn(
        "total_amount", F.col("total_amount").cast("decimal(18,3)"))


def test_watermark_is_strict_and_skips_nulls(spark):
    import decimal
    d = decimal.Decimal
    target = _orders(spark, [("o1", "pending", "2024-01-05 00:00", d("1"), "2024-01-06 00:00")])
    source = _orders(spark, [
        ("o2", "pending", "2024-01-05 00:00", d("1"), "2024-01-07 00:00"),
        ("o3", "pending", "2024-01-04 00:00", d("1"), "2024-01-07 00:00"),
        ("o4", "pending", None, d("1"), "2024-01-07 00:00"),
        ("o5", "pending", "2024-01-06 00:00", d("1"), "2024-01-07 00:00"),
    ])
    got = [r["order_id"] for r in watermark_filter(source, target, "updated_at").collect()]
    assert got == ["o5"]
    assert watermark_filter(source, target.limit(0), "updated_at").count() == 0


def test_merge_replaces_whole_rows_inserts_new_and_is_idempotent(spark):
    import decimal
    d = decimal.Decimal
    target = _orders(spark, [("o1", "pending", "2024-01-05 00:00", d("1"), "2024-01-06 00:00"),
                             ("o2", "pending", "2024-01-05 00:00", d("2"), "2024-01-06 00:00")])
    batch = _orders(spark, [("o1", "cancelled", "2024-01-01 00:00", d("9"), "2024-01-07 00:00"),
                            ("o3", "pending", "2024-01-08 00:00", d("3"), "2024-01-08 00:00")])
    once = merge_upsert(target, batch, "order_id").cache()
    got = {r["order_id"]: r["order_status"] for r in once.collect()}
    assert got == {"o1": "cancelled", "o2": "pending", "o3": "pending"}
    twice = merge_upsert(once, batch, "order_id")
    assert reconcile(once, twice).count() == 0


@pytest.mark.parametrize("bad", ["duplicate", "null"])
def test_merge_rejects_bad_keys(spark, bad):
    import decimal
    d = decimal.Decimal
    target = _orders(spark, [("o1", "pending", "2024-01-05 00:00", d("1"), "2024-01-06 00:00")])
    key = "o1" if bad == "duplicate" else None
    batch = _orders(spark, [("o1", "pending", "2024-01-05 00:00", d("1"), "2024-01-06 00:00"),
                            (key, "pending", "2024-01-06 00:00", d("1"), "2024-01-06 00:00")])
    with pytest.raises(MergeKeyError):
        merge_upsert(target, batch, "order_id")


def _day_feed(spark):
    import decimal
    d = decimal.Decimal
    # Made-up feed: late rows, ties with the watermark, NULL update times,
    # an order updated again later, and a file loaded twice.
    return _orders(spark, [
        ("o1", "pending", "2024-01-01 10:00", d("10"), "2024-01-02 02:00"),
        ("o2", "pending", None, d("11"), "2024-01-02 02:00"),
        ("o3", "pending", "2024-01-01 12:00", d("12"), "2024-01-02 02:00"),
        ("o1", "confirmed", "2024-01-02 10:00", d("10"), "2024-01-03 02:00"),
        ("o4", "pending", "2024-01-01 11:00", d("13"), "2024-01-03 02:00"),
        ("o5", "pending", "2024-01-02 10:00", d("14"), "2024-01-03 03:00"),
        ("o6", "pending", "2024-01-02 10:00", d("15"), "2024-01-04 02:00"),
        ("o3", "shipped", "2024-01-04 10:00", d("12"), "2024-01-05 02:00"),
        ("o1", "confirmed", "2024-01-02 10:00", d("10"), "2024-01-05 02:00"),
        ("o7", "pending", None, d("16"), "2024-01-05 02:00"),
    ])


def _loop(feed):
    """One incremental run per day: full first load, then watermark and merge."""
    days = sorted({r["ingest_date"] for r in feed.select("ingest_date").distinct().collect()})
    fact = None
    for day in days:
        seen = feed.where(F.col("ingest_date") <= day)
        cur = latest_by_update(seen, "order_id")
        if fact is not None:
            high = watermark_value(fact)
            cur = cur.where(F.col("updated_at") > F.lit(high)) if high is not None else cur.limit(0)
        batch = cur.select("order_id", "order_status", "updated_at",
                           F.lit(day).alias("loaded_on"))
        fact = batch if fact is None else merge_upsert(fact, batch, "order_id")
        fact = fact.cache()
    return sorted(tuple(r) for r in fact.collect())


def test_replay_equals_day_by_day_loads(spark):
    feed = _day_feed(spark)
    expected = _loop(feed)
    got = replay_daily_loads(None, None, feed).select(
        "order_id", "order_status", "updated_at", "loaded_on")
    assert sorted(tuple(r) for r in got.collect()) == expected
    early = feed.where("ingest_date < '2024-01-04'")
    first = replay_daily_loads(None, None, early).cache()
    resumed = replay_daily_loads(first, watermark_value(first),
                                 feed.where("ingest_date >= '2024-01-04'"))
    assert sorted(tuple(r) for r in resumed.select(
        "order_id", "order_status", "updated_at", "loaded_on").collect()) == expected


def test_a_first_day_without_update_times_ends_the_replay(spark):
    import decimal
    # Made-up feed: the first load has no update time, so there is never a watermark.
    feed = _orders(spark, [("o1", "pending", None, decimal.Decimal("1"), "2024-01-02 02:00"),
                           ("o2", "pending", "2024-01-02 10:00", decimal.Decimal("1"), "2024-01-03 02:00"),
                           ("o3", "pending", "2024-01-03 10:00", decimal.Decimal("1"), "2024-01-04 02:00")])
    assert [r["order_id"] for r in replay_daily_loads(None, None, feed).collect()] == ["o1"]
    assert [r[0] for r in _loop(feed)] == ["o1"]


def test_existing_empty_fact_loads_nothing(spark):
    feed = _day_feed(spark)
    empty = replay_daily_loads(None, None, feed).limit(0)
    assert replay_daily_loads(empty, watermark_value(empty), feed).count() == 0


def test_incremental_load_first_full_then_watermark_and_merge(spark):
    import decimal
    from martsmith.operators.incremental import incremental_load
    d = decimal.Decimal
    source = _orders(spark, [("o1", "pending", "2024-01-05 00:00", d("1"), "2024-01-06 00:00"),
                             ("o2", "pending", "2024-01-07 00:00", d("2"), "2024-01-08 00:00")])
    first = incremental_load(source.where("order_id = 'o1'"), None, "order_id", "updated_at")
    assert first.count() == 1
    second = incremental_load(source, first, "order_id", "updated_at")
    assert sorted(r["order_id"] for r in second.collect()) == ["o1", "o2"]
    assert incremental_load(source, first.limit(0), "order_id", "updated_at").count() == 0
    assert incremental_load(source, first.limit(0), "order_id", "updated_at",
                            full_refresh=True).count() == 2
