"""Lookups of facts against dimensions that stay balanced when one key is hot.

A dimension lookup is a left join from a large fact to a table with one row
(or a few rows) per key. When a single key carries a large share of the fact
(one reseller placing a third of all orders, one gift card on a tenth of all
lines), a sort-merge join sends all of that key's fact rows to one task.

:func:`lookup_join` salts such keys. One grouped count over the key column
(combined map-side) finds the keys that hold more than ``HOT_PARTITIONS``
average shuffle partitions; there can be at most ``partitions /
HOT_PARTITIONS`` of them, so the list that returns to the driver is bounded.
A hot key holding ``c`` of ``n`` rows gets ``ceil(c * partitions / n)`` salts,
so each salted piece is about one average partition. Fact rows of a hot key
take a salt from a hash of their own columns (deterministic, so a recomputed
task routes rows the same way); the dimension rows of hot keys are repeated
once per salt. Together the hot keys have at most ``partitions`` salts plus
one each, so with one dimension row per key the copies are as few. Rows
without a key match nothing and are spread by the same hash. The join then
runs on ``(key, salt)`` in a single plan that reads and shuffles the fact once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key is hot from this many average shuffle partitions on.
HOT_PARTITIONS = 5
SALT = "__salt"


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_key_salts(df: DataFrame, key: str, hot_share: float | None = None,
                  partitions: int | None = None) -> dict:
    """Salt counts for the non-NULL values of ``key`` holding at least ``hot_share`` of the rows.

    The share defaults to ``HOT_PARTITIONS`` average partitions, and to a third of the rows where
    there are too few partitions for that. At most ``1 / hot_share`` values qualify, so the collected result is
    bounded whatever the size of ``df``. Keys that would get a single salt
    are left out: they are not worth splitting.
    """
    if partitions is None:
        partitions = _partitions(df)
    if hot_share is None:
        hot_share = min(1 / 3, HOT_PARTITIONS / partitions)
    total = df.select(F.count(F.lit(1))).scalar()
    counts = (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("__rows")))
    hot = counts.where(F.col("__rows") >= F.lit(hot_share) * total).select(
        key, "__rows", total.alias("__total"))
    salts = {}
    for row in hot.limit(int(1 / hot_share) + 1).collect():
        n = math.ceil(row["__rows"] * partitions / row["__total"])
        if n > 1:
            salts[row[key]] = n
    return salts


def hot_keys(df: DataFrame, key: str, hot_share: float | None = None,
             partitions: int | None = None) -> dict:
    """Hot values of ``key`` and their salt counts (see :func:`hot_key_salts`)."""
    return hot_key_salts(df, key, hot_share, partitions)


def _salt_count(key: str, salts: dict) -> Column:
    if not salts:
        return F.lit(1)
    pairs = []
    for k, n in salts.items():
        pairs += [F.lit(k), F.lit(n)]
    return F.coalesce(F.create_map(*pairs)[F.col(key)], F.lit(1))


def salt_fact(fact: DataFrame, key: str, salts: dict) -> DataFrame:
    """Add the salt column: a hash of the row's columns modulo its key's salt count.

    Rows without a key take one of as many salts as there are partitions.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in fact.columns])
    count = F.when(F.col(key).isNull(), _partitions(fact)).otherwise(_salt_count(key, salts))
    return fact.withColumn(SALT, F.pmod(row_hash, count).cast("int"))


def salt_dimension(dim: DataFrame, key: str, salts: dict) -> DataFrame:
    """Repeat each hot key's dimension rows once per salt; other rows get salt 0."""
    n = _salt_count(key, salts)
    return dim.withColumn(SALT, F.explode(F.sequence(F.lit(0), n - 1)))


def lookup_join(fact: DataFrame, dims: DataFrame | list[DataFrame], key: str,
                how: str = "left", hot: dict | None = None,
                hot_share: float | None = None) -> DataFrame:
    """Join ``fact`` to one or more dimensions on ``key``, salting hot keys.

    Equal to ``fact.join(d1, key, how).join(d2, key, how)...`` for ``how`` in
    ``left``, ``inner``, ``left_semi`` and ``left_anti`` (a hot key's
    dimension rows are present under every salt, so a fact row finds its
    match whatever its salt). ``hot`` maps hot values to salt counts; it may be
    counted once on the raw feed the fact comes from, which is cheaper than
    counting a derived fact. Any map gives the same rows; it only changes
    how the work is spread.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError("lookup_join supports left, inner, left_semi and left_anti joins")
    dims = [dims] if isinstance(dims, DataFrame) else list(dims)
    if hot is None:
        hot = hot_key_salts(fact, key, hot_share)
    out = salt_fact(fact, key, hot)
    for d in dims:
        out = out.join(salt_dimension(d, key, hot), [key, SALT], how)
    return out.drop(SALT)
