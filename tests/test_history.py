"""Type 2 history: snapshot transitions, replay against a step-by-step loop, reads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martsmith.operators.history import (
    change_log,
    history_as_of,
    point_in_time_join,
    scd2_replay,
    scd2_snapshot,
)
from martsmith.operators.latest import latest_by_update

SCHEMA = ("customer_id string, tier string, city string, updated_at timestamp_ntz, "
          "_ingest_timestamp timestamp_ntz, day string")


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def rows(history):
    return sorted(
        (r["customer_id"], r["tier"], r["valid_from"], r["valid_to"])
        for r in history.select("customer_id", "tier", "valid_from", "valid_to").collect()
    )


@pytest.fixture()
def first_source(spark):
    # Made-up customers for the test.
    return spark.createDataFrame(
        [(f"C{i}", "Bronze", f"City{i}", ts(f"2024-06-0{i}")) for i in range(1, 5)],
        "customer_id string, tier string, city string, updated_at timestamp_ntz",
    )


def test_first_run_opens_one_version_per_key(first_source):
    h = scd2_snapshot(None, first_source, "customer_id")
    assert h.count() == 4
    assert h.where(F.col("valid_to").isNull()).count() == 4
    assert h.select("scd_id").distinct().count() == 4


def test_rerun_without_change_changes_nothing(first_source):
    h1 = scd2_snapshot(None, first_source, "customer_id")
    h2 = scd2_snapshot(h1, first_source, "customer_id", run_ts=ts("2024-08-01"))
    assert rows(h1) == rows(h2)


def test_newer_update_splits_and_equal_update_is_ignored(spark, first_source):
    h1 = scd2_snapshot(None, first_source, "customer_id")
    changed = first_source.withColumn(
        "tier", F.when(F.col("customer_id") == "C2", "Gold").otherwise(F.col("tier"))
    ).withColumn(
        "updated_at", F.when(F.col("customer_id") == "C2", F.lit(ts("2024-07-01")))
        .otherwise(F.col("updated_at"))
    ).withColumn(
        # City changes for C3 without a newer update time: no new version.
        "city", F.when(F.col("customer_id") == "C3", "Elsewhere").otherwise(F.col("city")))
    h2 = scd2_snapshot(h1, changed, "customer_id", run_ts=ts("2024-08-01"))
    got = rows(h2)
    assert len(got) == 5
    assert ("C2", "Bronze", ts("2024-06-02"), ts("2024-07-01")) in got
    assert ("C2", "Gold", ts("2024-07-01"), None) in got
    assert h2.where("customer_id = 'C3'").count() == 1


def test_hard_delete_closes_and_return_reopens_after_gap(first_source):
    h1 = scd2_snapshot(None, first_source, "customer_id")
    h2 = scd2_snapshot(h1, first_source.where("customer_id <> 'C1'"), "customer_id",
                       run_ts=ts("2024-08-01"), invalidate_hard_deletes=True)
    assert ("C1", "Bronze", ts("2024-06-01"), ts("2024-08-01")) in rows(h2)
    assert h2.where("valid_to IS NULL").count() == 3
    h3 = scd2_snapshot(h2, first_source, "customer_id", run_ts=ts("2024-09-01"),
                       invalidate_hard_deletes=True)
    c1 = [r for r in rows(h3) if r[0] == "C1"]
    assert c1 == [("C1", "Bronze", ts("2024-06-01"), ts("2024-08-01")),
                  ("C1", "Bronze", ts("2024-09-01"), None)]
    assert h3.select("scd_id").distinct().count() == h3.count()
    assert history_as_of(h3, ts("2024-08-15")).where("customer_id = 'C1'").count() == 0


def test_without_hard_deletes_missing_key_stays_open(first_source):
    h1 = scd2_snapshot(None, first_source, "customer_id")
    h2 = scd2_snapshot(h1, first_source.where("customer_id <> 'C1'"), "customer_id",
                       run_ts=ts("2024-08-01"))
    assert h2.where("customer_id = 'C1' AND valid_to IS NULL").count() == 1


def _feed(spark):
    # Made-up feed rows: repeats, a late backdated version, a NULL update time,
    # ties on update time broken by load time, and several loads per day.
    data = [
        ("A", "Bronze", "x", "2024-01-01 10:00", "2024-01-02 02:00", "d1"),
        ("A", "Bronze", "x", "2024-01-01 10:00", "2024-01-02 02:00", "d1"),
        ("A", "Silver", "x", "2024-01-05 10:00", "2024-01-06 02:00", "d2"),
        ("A", "Gold", "x", "2024-01-03 10:00", "2024-01-07 02:00", "d3"),
        ("A", "Gold", "y", "2024-01-05 10:00", "2024-01-07 05:00", "d3"),
        ("A", "Platinum", "y", "2024-01-09 10:00", "2024-01-09 02:00", "d4"),
        ("B", None, None, None, "2024-01-02 02:00", "d1"),
        ("B", "Bronze", "z", "2024-01-03 10:00", "2024-01-06 02:00", "d2"),
        ("B", "Silver", "z", "2024-01-04 10:00", "2024-01-06 03:00", "d2"),
        ("B", "Gold", "z", "2024-01-04 10:00", "2024-01-09 03:00", "d4"),
        ("C", "Bronze", "q", None, "2024-01-06 02:00", "d2"),
    ]
    conv = [(c, t, city, ts(u) if u else None, ts(i), d) for c, t, city, u, i, d in data]
    return spark.createDataFrame(conv, SCHEMA)


def _brute_force(feed, steps):
    """Run one snapshot per step with the source seen so far."""
    history = None
    for s in steps:
        seen = feed.where(F.col("day") <= s)
        source = latest_by_update(seen, "customer_id").where(F.col("updated_at").isNotNull())
        source = source.select("customer_id", "tier", "city", "updated_at")
        history = scd2_snapshot(history, source, "customer_id", run_ts=ts("2030-01-01"))
        history = history.cache()
    return history


def _versions(h):
    return sorted(
        (r["customer_id"], r["tier"], r["city"], r["valid_from"], r["valid_to"])
        for r in h.select("customer_id", "tier", "city", "valid_from", "valid_to").collect())


def test_replay_equals_step_by_step_snapshots(spark):
    feed = _feed(spark)
    steps = ["d1", "d2", "d3", "d4"]
    expected = _versions(_brute_force(feed, steps))
    got = scd2_replay(None, feed, "customer_id", step="day")
    assert _versions(got) == expected
    # Two batches of steps give the same history as one.
    first = scd2_replay(None, feed.where("day <= 'd2'"), "customer_id", step="day").cache()
    both = scd2_replay(first, feed.where("day > 'd2'"), "customer_id", step="day")
    assert _versions(both) == expected
    # Properties: one open version per key, no overlapping intervals.
    opens = both.where("valid_to IS NULL").groupBy("customer_id").count()
    assert opens.where("count > 1").count() == 0
    for key in ("A", "B"):
        vs = sorted((r[3], r[4]) for r in _versions(both) if r[0] == key)
        for (f1, t1), (f2, _) in zip(vs, vs[1:]):
            assert t1 == f2 and f1 < t1


def test_replaying_the_same_step_again_changes_nothing(spark):
    feed = _feed(spark)
    once = scd2_replay(None, feed, "customer_id", step="day").cache()
    again = scd2_replay(once, feed.where("day = 'd4'"), "customer_id", step="day")
    assert _versions(again) == _versions(once)


def test_point_in_time_join_picks_version_in_force(spark):
    feed = _feed(spark)
    h = scd2_replay(None, feed, "customer_id", step="day")
    # Made-up orders for the test.
    orders = spark.createDataFrame(
        [("o1", "A", ts("2024-01-02 00:00")), ("o2", "A", ts("2024-01-06 00:00")),
         ("o3", "A", ts("2023-12-01 00:00")), ("o4", None, ts("2024-01-06 00:00")),
         ("o5", "A", None), ("o6", "A", ts("2024-01-10 00:00"))],
        "order_id string, customer_id string, created_at timestamp_ntz")
    got = {r["order_id"]: r["tier"] for r in
           point_in_time_join(orders, h, "customer_id", "created_at", ["tier"]).collect()}
    assert got == {"o1": "Bronze", "o2": "Silver", "o3": None, "o4": None, "o5": None,
                   "o6": "Platinum"}


def test_change_log_lists_changed_columns_only(spark):
    feed = _feed(spark)
    h = scd2_replay(None, feed, "customer_id", step="day")
    log = {(r["customer_id"], r["column_name"], r["old_value"], r["new_value"])
           for r in change_log(h, "customer_id", ["tier", "city"]).collect()}
    assert ("A", "tier", "Bronze", "Silver") in log
    assert ("A", "city", "x", "y") in log
    assert ("A", "city", "x", "x") not in log
    assert all(o != n for _, _, o, n in log)


def test_returned_key_with_a_backdated_change_keeps_intervals_apart(spark):
    # Made-up customer: present, gone, back, then changed with a time before the return.
    def source(updated, tier):
        rows = [(1, tier, updated)] if updated else []
        return spark.createDataFrame(rows, "id int, tier string, updated string").select(
            "id", "tier", F.to_timestamp_ntz("updated").alias("updated_at"))

    history = None
    for run, updated, tier in (("2024-01-02 00:00:00", "2024-01-01 00:00:00", "a"), ("2024-03-01 00:00:00", None, None),
                               ("2024-04-01 00:00:00", "2024-01-01 00:00:00", "a"), ("2024-05-01 00:00:00", "2024-03-20 00:00:00", "b")):
        history = scd2_snapshot(history, source(updated, tier), "id", run_ts=run, invalidate_hard_deletes=True)
    spans = [(r["tier"], str(r["valid_from"])[:10], str(r["valid_to"])[:10]) for r in history.orderBy("valid_from").collect()]
    assert spans == [("a", "2024-01-01", "2024-03-01"), ("a", "2024-04-01", "2024-05-01"), ("b", "2024-05-01", "None")]


def test_replay_broadcasts_no_history(spark):
    feed = spark.createDataFrame([("c1", dt.datetime(2024, 1, 1), "d1")], "customer_id string, updated_at timestamp_ntz, day string")
    feed = feed.withColumn("_ingest_timestamp", F.col("updated_at"))
    both = scd2_replay(scd2_replay(None, feed, "customer_id", step="day"), feed, "customer_id", step="day")
    assert "Broadcast" not in both._jdf.queryExecution().executedPlan().toString()
