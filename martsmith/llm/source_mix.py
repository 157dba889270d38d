"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words. Of all rates at which documents could be taken, the
balanced ones stay closest in relative entropy to the documents' base rates while every source
meets its target. They have the form `base * exp(tilt of the source)`, cut off at a highest rate.
The tilts maximise a concave dual, solved for all sources at once by Newton's method; each
iteration is a grouped sum. Rates are then rounded to whole copies.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martsmith.llm.tables import broadcast_if_small, match_rows, read_table, row_key, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: A document is taken this many times at most.
MAX_COPIES = 3
#: Documents rounded together; larger sources are split into blocks.
BLOCK_ROWS = 50_000


def _ranked(names: DataFrame) -> DataFrame:
    """Distinct sources with their rank from 0 in code point order, null last, without a global sort in one task."""
    dealt = stored(names.withColumn("last", F.col("source").isNull()).repartitionByRange("last", "source")
                   .withColumn("part", F.spark_partition_id()), "sources")
    before = dealt.groupBy("part").count().withColumn(
        "before", F.sum("count").over(Window.orderBy("part")) - F.col("count"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("last", "source"))
    return dealt.withColumn("place", place).join(before, "part").withColumn("rank", F.col("place") + F.col("before") - 1)


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, cap: int = MAX_COPIES) -> DataFrame:
    """`(source, source_size, target)` from rows `(source, size)`: all words, shared by weight.

    A target above `cap` times its source's size stops there, and the others share the excess by
    weight until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = reduce(lambda c, k: c.when(F.col("rank") % len(weights) == k, weights[k]), range(len(weights)), F)
    table = stored(_ranked(totals).select("source", "source_size", weight.alias("weight")), "source-weights")
    words, level = table.agg(F.sum("source_size")).first()[0] or 0, -1.0
    while True:
        full = F.col("weight") * F.lit(level) >= cap * F.col("source_size")
        held, free = table.agg(F.sum(F.when(full, cap * F.col("source_size")).otherwise(0)),
                               F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        if not free or (words - held) / free <= level:
            break
        level = (words - held) / free
    limit = (cap * F.col("source_size")).cast("double")
    return table.select("source", "source_size", F.least(F.col("weight") * F.lit(level), limit).alias("target"))


def balanced_rates(sizes: DataFrame, goals: DataFrame, cap: int = MAX_COPIES, steps: int = 60) -> DataFrame:
    """`goals` with the `tilt` of each source, for rows `(source, size, base)`.

    Solves `sum(size * min(cap, base * exp(tilt))) = target`. Documents with equal base rates
    enter as one sum. Sources that cannot be met end with every rate at the cap.
    """
    cells = stored(sizes.where("size > 0 and base > 0").groupBy("source", "base").agg(F.sum("size").alias("size")), "rate-cells")
    state = goals.withColumn("tilt", F.lit(0.0))
    for _ in range(steps):
        rate = F.col("base") * F.exp("tilt")
        taken = (cells.join(broadcast_if_small(state.select(F.col("source").alias("of"), "tilt")), F.col("source").eqNullSafe(F.col("of")))
                 .groupBy("of").agg(F.sum(F.col("size") * F.least(F.lit(float(cap)), rate)).alias("taken"),
                                    F.sum(F.when(rate < cap, F.col("size") * rate).otherwise(0.0)).alias("slope")))
        miss = F.log(F.greatest("target", F.lit(1e-9)) / F.col("taken"))
        # Newton's step for the logarithm of the constraint, which is exact while no rate is cut off.
        step = F.when(F.abs(miss) < 1e-9, 0.0).when(F.col("slope") > 0, miss * F.col("taken") / F.col("slope")).otherwise(F.least(miss, F.lit(0.0)))
        state = stored(state.join(taken, F.col("source").eqNullSafe(F.col("of")), "left")
                       .withColumn("step", F.coalesce(step, F.lit(0.0)))
                       .select(*goals.columns, (F.col("tilt") + F.col("step")).alias("tilt"), "step"), "tilts")
        largest = state.agg(F.max(F.abs("step"))).first()[0] or 0.0
        state = state.drop("step")
        if largest < 1e-9 or math.isnan(largest):
            break
    return state


def _round(cap: int):
    """Whole copies: from the largest text down, each takes what its rate and the rest so far call for."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("code", "ascending")])
        sizes, rates = table["size"].to_numpy(), table["rate"].to_numpy()
        copies, rest = np.zeros(len(sizes), np.int64), 0.0
        for k, (size, rate) in enumerate(zip(sizes.tolist(), rates.tolist())):
            want = size * rate + rest
            if size:
                copies[k] = min(cap, max(0, math.floor(want / size + 0.5)))
            rest = want - size * int(copies[k])
        return table.select(["id", "source", "size", "source_size", "target"]).append_column("copies", pa.array(copies))

    return run


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, cap: int = MAX_COPIES, base: str | None = None,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """`(id, source, size, source_size, target, copies)` for each row of `docs`.

    `copies` says how often the mix takes the document, `cap` times at most. `base` may name a
    column of positive base rates, by which documents of a source are preferred; they are equal by
    default. Each source's taken words differ from its target by about the size of its smallest
    texts. Documents without a source form one of their own. Null and empty texts have size 0 and
    are never taken. Equal rows are treated alike up to rounding, reruns agree, other columns are
    ignored and an empty table gives an empty result.
    """
    size = F.regexp_count(F.coalesce(F.col(text_column), F.lit("")), F.lit(WORD)).cast("long")
    rate = F.coalesce(F.col(base).cast("double"), F.lit(1.0)) if base else F.lit(1.0)
    sizes = stored(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), size.alias("size"), rate.alias("base")), "sizes")
    goals = balanced_rates(sizes, targets(sizes, weights, cap), cap)
    rows = sizes.groupBy("source").count().select(F.col("source").alias("name"), F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks"))
    goals = (goals.join(rows, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumnRenamed("source", "of"))
    rated = (sizes.join(broadcast_if_small(goals), F.col("source").eqNullSafe(F.col("of")))
             .withColumn("rate", F.least(F.lit(float(cap)), F.col("base") * F.exp("tilt")))
             .withColumn("code", F.xxhash64("id", F.lit(3)))
             .withColumn("block", F.pmod("code", F.col("blocks"))))
    kind = docs.select(F.col(id_column).alias("id")).schema["id"].dataType.simpleString()
    return (rated.select("id", "source", "size", "source_size", "target", "rate", "code", "block").groupBy("source", "block")
            .applyInArrow(_round(cap), f"id {kind}, source string, size long, source_size long, target double, copies long"))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of `docs`, each as often as `mix_sources` takes it."""
    id_column, text_column = options.get("id_column", "doc_id"), options.get("text_column", "text")
    keyed = docs.withColumn(id_column, row_key(id_column, text_column))
    copies = mix_sources(keyed, **options).groupBy(F.col("id").alias("key")).agg(F.min("copies").cast("int").alias("copies"))
    taken = match_rows(docs, stored(copies.where("copies > 0"), "copies"), "inner", id_column, text_column)
    return taken.select("d.*", F.explode(F.sequence(F.lit(1), "t.copies"))).toDF(*docs.columns, "copy of the row").drop("copy of the row")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes of it."""
    mixed = mix_sources(read_table(spark, root, "documents"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
