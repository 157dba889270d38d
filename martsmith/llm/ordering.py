"""Numbers and running sums within groups of any size.

Rows are dealt to range partitions by group and order, so a large group is spread over many tasks.
What a partition continues from earlier ones concerns one group at most, and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.llm.tables import stored


def deal_in_order(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """`rows` in partitions that follow each other in order, with the partition's number as `part` and the place in it as `at`."""
    dealt = rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    return stored(dealt.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "rows-in-order")


def running_sums(dealt: DataFrame, key: str, sums: dict[str, Column]) -> DataFrame:
    """Dealt rows with the sum of each column so far within `key`, the row's own value included."""
    valued = dealt.select("*", *(c.alias(name) for name, c in sums.items()))
    totals = valued.groupBy(key, "part").agg(*(F.sum(name).alias(name) for name in sums))
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(key, "part", *(F.sum(name).over(earlier).alias(f"carried_{name}") for name in sums))
    carried = stored(carried.where(F.col(f"carried_{next(iter(sums))}").isNotNull()), "carried-sums")
    inside = Window.partitionBy("part", key).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    summed = valued.withColumns({name: F.sum(name).over(inside) for name in sums})
    joined = summed.join(F.broadcast(carried), [key, "part"], "left")
    return joined.select(*dealt.columns, *((F.col(name) + F.coalesce(f"carried_{name}", F.lit(0))).alias(name) for name in sums))
