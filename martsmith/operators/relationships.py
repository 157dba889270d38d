"""Find columns that refer to one another by the values they share."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_values(tables: Mapping[str, DataFrame], leave_out: Collection[str] = ()) -> DataFrame:
    """One row per ordered pair of text columns, child and parent, that share a value.

    ``child_values`` counts the child's distinct values, ``found_values`` those that the parent has too, and
    ``missing_rows`` the child's rows whose value the parent lacks; a relationship holds where it is 0.
    NULLs are ignored and text is compared exactly. Columns named in ``leave_out`` take no part.

    Rows are counted per value and column before they are shuffled. Pairs are formed only once values
    are summed up by the set of columns that hold them, so their number depends on the columns, not the rows.
    """
    names = [(t, f.name) for t, df in tables.items() for f in df.schema if f.dataType.typeName() == "string" and f.name not in leave_out]
    entries = [df.select(F.explode(F.array(*[F.struct(F.lit(names.index((t, c))).alias("column"), F.col(f"`{c}`").alias("value"))
                                             for u, c in names if u == t])).alias("e")).select("e.*")
               for t, df in tables.items() if any(u == t for u, _ in names)]
    counts = reduce(DataFrame.unionByName, entries).where("value IS NOT NULL").groupBy("value", "column").agg(F.count(F.lit(1)).alias("n"))
    held = counts.groupBy("value").agg(F.sort_array(F.collect_list(F.struct("column", "n"))).alias("held"))
    alike = (held.select(F.col("held.column").alias("holders"), F.inline("held"))
             .groupBy("holders", "column").agg(F.count(F.lit(1)).alias("n_values"), F.sum("n").alias("n_rows")))
    # Each column meets itself too, which gives its totals.
    pairs = (alike.select("column", F.explode("holders").alias("parent"), "n_values", "n_rows")
             .groupBy("column", "parent").agg(F.sum("n_values").alias("n_values"), F.sum("n_rows").alias("n_rows")))
    found = pairs.groupBy("column").agg(
        F.max(F.when(F.col("parent") == F.col("column"), F.struct("n_values", "n_rows"))).alias("all"),
        F.collect_list(F.when(F.col("parent") != F.col("column"), F.struct("parent", "n_values", "n_rows"))).alias("found"))
    label = F.array(*[F.struct(F.lit(t).alias("table"), F.lit(c).alias("column")) for t, c in names])
    child, parent = label[F.col("column")], label[F.col("parent")]
    return found.select("column", "all", F.inline("found")).select(
        child["table"].alias("child_table"), child["column"].alias("child_column"),
        parent["table"].alias("parent_table"), parent["column"].alias("parent_column"),
        F.col("all.n_values").alias("child_values"), F.col("n_values").alias("found_values"),
        (F.col("all.n_rows") - F.col("n_rows")).alias("missing_rows"))
