"""Lookups with a key that holds a third of the fact."""

from __future__ import annotations

from pyspark.sql import functions as F

from martsmith.operators.incremental import reconcile
from martsmith.operators.joins import hot_key_salts, lookup_join


def _fact(spark):
    # Made-up fact: key 'hot' on a third of the rows, some NULL and unknown keys.
    ids = spark.range(0, 3000)
    key = (F.when(F.col("id") % 3 == 0, F.lit("hot"))
           .when(F.col("id") % 97 == 1, F.lit(None))
           .otherwise(F.concat(F.lit("k"), (F.col("id") % 400).cast("string"))))
    return ids.select(F.col("id").alias("row_id"), key.alias("key"))


def _dims(spark):
    keys = spark.range(0, 390).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"))
    dim_a = keys.unionByName(spark.range(1).select(F.lit("hot").alias("key"))).withColumn(
        "attr", F.upper("key"))
    dim_b = dim_a.select("key", F.md5("key").alias("dim_key"))
    return dim_a, dim_b


def test_hot_keys_get_salts_by_their_share(spark):
    # A third of 3000 rows over 8 partitions: three salts of about 333 rows.
    assert hot_key_salts(_fact(spark), "key", 0.05, partitions=8) == {"hot": 3}
    assert hot_key_salts(_fact(spark), "key", 0.05, partitions=2) == {}


def test_split_join_equals_plain_join(spark):
    fact = _fact(spark)
    dim_a, dim_b = _dims(spark)
    for how in ("left", "inner"):
        plain = fact.join(dim_a, "key", how).join(dim_b, "key", how)
        split = lookup_join(fact, [dim_a, dim_b], "key", how,
                            hot=hot_key_salts(fact, "key", 0.05, partitions=8))
        cols = plain.columns
        assert reconcile(plain.select(*cols), split.select(*cols)).count() == 0
        assert split.count() == plain.count()


def test_hot_key_rows_spread_over_salts(spark):
    from pyspark.sql.functions import spark_partition_id

    fact = _fact(spark)
    dim_a, _ = _dims(spark)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Keep the tiny test partitions apart so the spread is visible.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = lookup_join(fact, dim_a, "key", "left",
                             hot=hot_key_salts(fact, "key", 0.05, partitions=8))
        plan = joined._jdf.queryExecution().executedPlan().toString()
        # One join on (key, salt); the only union is inside the made-up dimension.
        assert "__salt" in plan and plan.count("Union") == 1
        tasks = (joined.where("key = 'hot'").select(spark_partition_id().alias("p"))
                 .distinct().count())
        assert tasks >= 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_rows_without_a_key_are_spread(spark):
    # Made-up fact: a third of the keys are NULL.
    fact = spark.range(0, 3000).select(
        F.col("id").alias("row_id"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("k"), (F.col("id") % 400).cast("string"))).alias("key"))
    dim, _ = _dims(spark)
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = lookup_join(fact, dim, "key", "left")
        tasks = joined.where("key IS NULL").groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) >= 4 and max(r["count"] for r in tasks) < 500
        assert joined.count() == 3000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_a_key_is_hot_from_five_average_partitions(spark):
    fact = _fact(spark)
    assert hot_key_salts(fact, "key", partitions=100) == {"hot": 34}
    assert hot_key_salts(fact, "key", partitions=10) == {"hot": 4}


def test_salted_semi_and_anti_joins_equal_plain_ones(spark):
    fact = _fact(spark)
    dim_a, _ = _dims(spark)
    keys = dim_a.select("key")
    salts = hot_key_salts(fact, "key", 0.05, partitions=8)
    for how in ("left_semi", "left_anti"):
        plain = fact.join(keys, "key", how)
        salted = lookup_join(fact, keys, "key", how, hot=salts)
        assert reconcile(plain, salted.select(*plain.columns)).count() == 0
