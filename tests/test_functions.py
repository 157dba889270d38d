"""Column functions: rounding, keys and names."""

from __future__ import annotations

import decimal
import hashlib

import pytest
from pyspark.sql import functions as F

from martsmith.functions.columns import full_name, hours_between, md5_key, surrogate_key, to_cents


def test_to_cents_rounds_half_away_from_zero(spark):
    d = decimal.Decimal
    df = spark.createDataFrame([(d("1.005"),), (d("-1.005"),), (d("0.004"),), (d("2.675"),)],
                               "x decimal(18,3)")
    got = [r[0] for r in df.select(to_cents("x")).collect()]
    assert got == [d("1.01"), d("-1.01"), d("0.00"), d("2.68")]


def test_to_cents_overflow_is_an_error(spark):
    df = spark.createDataFrame([(decimal.Decimal("10000000000.000"),)], "x decimal(18,3)")
    with pytest.raises(Exception):
        df.select(to_cents("x")).collect()


def test_surrogate_key_escapes_parts_and_never_collides(spark):
    # Made-up pairs whose naive '|' join would collide.
    df = spark.createDataFrame([("a|b", "c"), ("a", "b|c"), (None, "x"), ("\\N", "x"), (None, None)],
                               "a string, b string")
    keys = [r[0] for r in df.select(surrogate_key("a", "b")).collect()]
    assert len(set(keys)) == 5 and all(keys)
    assert keys[0] == hashlib.md5("a\\|b|c".encode()).hexdigest()
    assert keys[2] == hashlib.md5("\\N|x".encode()).hexdigest()


def test_single_column_key_is_plain_md5(spark):
    df = spark.createDataFrame([("CUST-00001",)], "a string")
    assert df.select(surrogate_key("a")).first()[0] == "c0fc8a590b3763549915b524e7a86249"
    assert df.select(md5_key("a")).first()[0] == "c0fc8a590b3763549915b524e7a86249"


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([(" Ann", "Lee "), ("Bo", None)], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == [" Ann Lee ", None]


def test_hours_between_is_fractional(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ '2024-01-01 00:00:00' a, TIMESTAMP_NTZ '2024-01-02 01:30:00' b")
    assert df.select(hours_between("a", "b")).first()[0] == pytest.approx(25.5)
    assert df.select(hours_between(F.col("b"), F.col("a"))).first()[0] == pytest.approx(-25.5)


def test_timestamp_literal_ignores_time_zones(spark):
    import datetime as dt

    from martsmith.functions.columns import ts_literal
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        value = dt.datetime(2024, 3, 10, 2, 30, 0, 123456)
        got = spark.range(1).select(ts_literal(value).alias("t")).first()["t"]
        assert got == value
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
