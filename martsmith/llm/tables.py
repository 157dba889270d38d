"""Reading text tables and storing intermediate ones in shared storage."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.operators.joins import lookup_join
from martsmith.sources.store import new_run_dir

#: Most bits of a filter; fuller filters let more codes through, which a join then sorts out.
FILTER_BITS = 1 << 26
#: Memory is released after groups of more bytes than this.
RELEASED_BYTES = 1 << 23

#: Whether Spark deletes the shuffle files of a query when it ends, rather than when its plan is collected as garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table `name` under the folder `root`, which may lie in any store Spark reads."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, partitions: int | None = None) -> DataFrame:
    """Write a table once under the shared checkpoint folder and return the stored rows.

    Later steps then read only the columns they need, and a lost executor costs no recomputation.
    What the write shuffled is of no more use, so its files go at once.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, name)
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, True)
    try:
        (df if partitions is None else df.coalesce(partitions)).write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(DROP_SHUFFLES)
        else:
            spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give memory that a Python worker no longer uses back to the system: Spark keeps workers for later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def map_batches(rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """`rows.mapInArrow(run, schema)`, with each task's memory released at its end."""
    def tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        release_memory()

    return rows.mapInArrow(tidy, schema)


def map_groups(rows: DataFrame, keys: list[str], run: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """`run` applied to the rows of each value of `keys`, with its memory released after each large group."""
    def tidy(group: pa.Table) -> pa.Table:
        size = group.nbytes
        out = run(group)
        del group
        if size > RELEASED_BYTES:
            release_memory()
        return out

    return rows.groupBy(*keys).applyInArrow(tidy, schema)


def broadcast_if_small(df: DataFrame, limit: int = 1_000_000) -> DataFrame:
    """Mark a table of a few numbers a row for a broadcast join if it has at most `limit` rows.

    Beyond it the planner is free to shuffle both sides; the join's rows are the same.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def row_key(id_column: str, text_column: str) -> Column:
    """What tells rows apart whose ids may repeat or be missing: the id with a hash of the text."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("code"))


def match_rows(docs: DataFrame, table: DataFrame, how: str, id_column: str, text_column: str) -> DataFrame:
    """Join `docs`, as `d`, to a table with `row_key` in `key`, as `t`; their other columns may share names."""
    same = F.col(f"d.`{id_column}`").eqNullSafe(F.col("t.key.id")) & (F.xxhash64(f"d.`{text_column}`") == F.col("t.key.code"))
    return docs.alias("d").join(broadcast_if_small(table).alias("t"), same, how)


def join_codes(rows: DataFrame, table: DataFrame, key: str, how: str = "inner", limit: int = 1_000_000) -> DataFrame:
    """Join `rows` to the columns that `table` has for their `key`: by broadcast if it is small, else with frequent keys salted."""
    if table.limit(limit + 1).count() <= limit:
        return rows.join(F.broadcast(table), key, how)
    return lookup_join(rows, table, key, how)


def code_filter(codes: DataFrame) -> np.ndarray:
    """Bits that are set for each code in the one column of `codes`, to leave out most others before a join."""
    bits = 1 << 16
    while bits < min(32 * codes.count(), FILTER_BITS):
        bits *= 2
    # A code is an unsigned number kept in a signed column; the number of bits divides 2 to the 64th.
    slots = codes.select(F.pmod(F.col(codes.columns[0]), F.lit(bits)).alias("slot"))
    found = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 AS int)))").alias("bits")).toPandas()
    out = np.zeros(bits // 64, np.int64)
    out[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return out.view(np.uint64)


def may_hold(wanted: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether each code may be one of those behind the filter `wanted`; it is never False for one that is."""
    slot = codes % np.uint64(64 * len(wanted))
    return (wanted[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
