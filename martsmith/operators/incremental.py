"""Incremental loading: watermark, keyed merge and reconciliation.

A keyed target table moves from one state to the next by taking only the
source rows strictly newer than the target's greatest update time, then
replacing the target rows with the same key and inserting the rest. Nothing
is ever deleted. The steps are pure functions of DataFrames; storing the
new state is left to :class:`martsmith.sources.store.TableStore`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MergeKeyError(ValueError):
    """A merge batch holds a NULL or repeated key."""


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def watermark_filter(source: DataFrame, target: DataFrame, source_col: str,
                     target_col: str | None = None) -> DataFrame:
    """Source rows strictly newer than the target's greatest ``target_col``.

    The maximum is an uncorrelated scalar subquery that Spark runs once. An
    empty target gives a NULL maximum, so nothing passes; a NULL source value
    never passes; ties with the maximum are skipped.
    """
    target_col = target_col or source_col
    high = target.select(F.max(target_col)).scalar()
    return source.where(F.col(source_col) > high)


def assert_unique_keys(batch: DataFrame, keys: str | Sequence[str]) -> None:
    """Raise :class:`MergeKeyError` when a key is NULL or repeated.

    One aggregate pass with map-side combine; only the answer returns to the
    driver.
    """
    keys = _keys(keys)
    any_null = None
    for k in keys:
        c = F.col(k).isNull()
        any_null = c if any_null is None else any_null | c
    grouped = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    bad = grouped.where((F.col("__n") > 1) | any_null).limit(1).count()
    if bad:
        raise MergeKeyError(f"merge batch has NULL or repeated values of {keys}")


def merge_upsert(target: DataFrame, batch: DataFrame, keys: str | Sequence[str],
                 validate: bool = True) -> DataFrame:
    """Replace target rows whose key is in ``batch``, insert the others, delete none.

    A matched row is replaced whole, even by an older one. The anti join ships
    only the batch's key column; AQE turns it into a broadcast join at run
    time when the measured batch is small. Merging the same batch twice gives
    the same table.
    """
    keys = _keys(keys)
    if validate:
        assert_unique_keys(batch, keys)
    if sorted(target.columns) != sorted(batch.columns):
        raise ValueError("merge batch and target have different columns")
    kept = target.join(batch.select(*keys), keys, "left_anti").select(*target.columns)
    return kept.unionByName(batch)


def merge_into_table(batch: DataFrame, table: str, keys: str | Sequence[str],
                     validate: bool = True) -> None:
    """Merge ``batch`` into a catalog table in place, for formats with row-level writes.

    ``MERGE INTO`` through ``DataFrame.mergeInto``: matched rows are replaced
    whole, new keys inserted, nothing deleted, so only the files holding
    matched keys are rewritten. Plain Parquet tables reject it; there
    :func:`merge_upsert` plus a new table version is the way.
    """
    keys = _keys(keys)
    if validate:
        assert_unique_keys(batch, keys)
    target = table.rsplit(".", 1)[-1]
    cond = " AND ".join(f"{target}.{k} = __batch.{k}" for k in keys)
    (batch.alias("__batch").mergeInto(table, F.expr(cond))
     .whenMatched().updateAll().whenNotMatched().insertAll().merge())


def incremental_load(source: DataFrame, target: DataFrame | None, keys: str | Sequence[str],
                     watermark: str, full_refresh: bool = False,
                     validate: bool = True) -> DataFrame:
    """The target's next state: everything on a first or full load, else watermark and merge.

    ``source`` holds one row per key (current versions). An absent target or
    a full refresh takes the whole source; otherwise only source rows
    strictly newer than the target's greatest ``watermark`` are merged in.
    An existing but empty target therefore loads nothing.
    """
    if target is None or full_refresh:
        return source
    batch = watermark_filter(source, target, watermark)
    return merge_upsert(target, batch, keys, validate=validate)


def reconcile(left: DataFrame, right: DataFrame, left_name: str = "left_only",
              right_name: str = "right_only", side: str = "side") -> DataFrame:
    """Rows of either table without a match in the other, compared as multisets.

    NULL equals NULL, and repeated rows count. Rows of both tables are counted
    together, with opposite signs, so each table is shuffled once.
    """
    cols = left.columns
    signed = left.withColumn("__n", F.lit(1)).unionByName(right.select(*cols).withColumn("__n", F.lit(-1)))
    surplus = signed.groupBy(*cols).agg(F.sum("__n").cast("int").alias("__n")).where("__n <> 0")
    name = F.when(F.col("__n") > 0, left_name).otherwise(right_name)
    return surplus.select(*cols, F.explode(F.array_repeat(name, F.abs("__n"))).alias(side))


def _row_digest(columns: Sequence[str]) -> Column:
    """Two hashes of a row's values and of which of them are NULL."""
    missing = F.concat(*(F.when(F.col(c).isNull(), "0").otherwise("1") for c in columns))
    return F.struct(*(F.xxhash64(F.lit(k), missing, *columns).alias(f"h{k}") for k in range(2)))


def keyed_changes(stored: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """``(key, action)`` for every key of two tables with unique keys.

    ``added`` is only in the target, ``removed`` only in the stored table,
    ``replaced`` differs in some column and ``kept`` in none (NULL equals
    NULL). Only keys and hashes of rows are shuffled, once for both tables.
    """
    sides = [df.select(key, F.lit(name).alias("__side"), _row_digest(target.columns).alias("__row")) for df, name in ((stored, "old"), (target, "new"))]
    both = sides[0].unionByName(sides[1]).groupBy(key).agg(
        *(F.max(F.when(F.col("__side") == s, F.col("__row"))).alias(s) for s in ("old", "new")))
    action = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.col("old") == F.col("new"), "kept").otherwise("replaced"))
    return both.select(key, action.alias("action"))
