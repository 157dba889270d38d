"""Pick the current version of each key from an append-only feed.

Bronze feeds append a row for every change, every repeated line and every
file that is loaded twice. Most models need one row per natural key: the
version with the greatest update time (NULL lowest), then the latest load.

The plan is ``row_number() = 1`` over a window partitioned by the key. Spark
turns that filter into a ``WindowGroupLimit`` that also runs *before* the
shuffle, so each map task forwards at most one row per key: a hot key that
holds a third of the feed is reduced map-side instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__version_rank"


def _order(cols: Sequence[str | Column]) -> list[Column]:
    out = []
    for c in cols:
        out.append(F.col(c).desc_nulls_last() if isinstance(c, str) else c)
    return out


def latest_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order_by: Sequence[str | Column],
) -> DataFrame:
    """One row per key: the greatest by ``order_by`` (each column descending, NULL lowest).

    NULL keys form one group of their own, as in SQL ``PARTITION BY``. Rows
    still tied are ordered by their remaining columns, greatest first (NULL
    lowest), so the pick is deterministic: a task that is recomputed after an
    executor loss chooses the same row, and a copy with missing values loses
    to a complete one. The extra sort keys cost nothing unless rows tie.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    named = {c for c in order_by if isinstance(c, str)}
    rest = [c for c in df.columns if c not in keys and c not in named]
    w = Window.partitionBy(*keys).orderBy(*_order(order_by), *_order(rest))
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def latest_by_update(df: DataFrame, key: str, updated_at: str = "updated_at",
                     loaded_at: str = "_ingest_timestamp") -> DataFrame:
    """Current version of a feed with an update time: greatest ``updated_at``, then latest load."""
    return latest_per_key(df, key, [updated_at, loaded_at])


def latest_by_load(df: DataFrame, key: str, loaded_at: str = "_ingest_timestamp") -> DataFrame:
    """Current version of a feed without an update time: the most recently loaded row."""
    return latest_per_key(df, key, [loaded_at])
