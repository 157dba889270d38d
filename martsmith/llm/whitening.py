"""Whitening of embeddings: uncorrelated components of equal variance.

Embeddings become whole numbers first, so that sums over any number of rows are exact. Mean and
covariance are fitted on the distinct vectors: each task multiplies its centred rows, and the sums
have one entry for each pair of dimensions. The components come from `spectrum`, and the vectors
are projected on them where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm.spectrum import leading_components
from martsmith.llm.tables import map_batches, map_groups, read_table, stored

#: Embeddings are rounded down to a multiple of one over this.
SCALE = 64
#: Added to all whole numbers.
SHIFT = 1_000_000
#: Entries are cut off at this size either way, far beyond any embedding, so that they fit.
LARGEST = 2.0**40
#: Components returned at most.
COMPONENTS = 16


@dataclass
class Whitening:
    """What was fitted: the number of distinct vectors, their sums, and the components with their variances."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    def project(self, differences: np.ndarray) -> np.ndarray:
        """Whitened components of vectors, given `n * vector - sums`."""
        return (differences / self.n) @ (self.components / np.sqrt(self.variances)[:, None]).T


def whole_vectors(column: str, scale: int = SCALE, shift: int = SHIFT) -> Column:
    """An embedding as whole numbers; null if it is null, empty, or has a null, infinite or undefined entry."""
    bad = F.exists(column, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    cut = lambda c: F.greatest(F.least(c.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST))
    return F.when(~bad & (F.size(column) > 0), F.transform(column, lambda c: F.floor(cut(c) * scale).cast("long") + F.lit(shift)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(rows: DataFrame, make: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of `mᵀ m` over all rows, where `make` gives a batch's rows m of real numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                m = make(_matrix(batch.column(0)))
                total = m.T @ m if total is None else total + m.T @ m
        if total is not None:
            yield pa.RecordBatch.from_pydict({
                "i": pa.array(np.arange(len(total))), "task": pa.array(np.full(len(total), TaskContext.get().partitionId())),
                "products": pa.array(list(total), pa.list_(pa.float64()))})

    def add(table: pa.Table) -> pa.Table:
        table = table.sort_by("task").combine_chunks()  # always in the same order, so reruns agree
        total = _matrix(table["products"].combine_chunks()).sum(axis=0)
        return pa.table({"i": table["i"][:1], "products": pa.array([total], pa.list_(pa.float64()))})

    parts = map_batches(rows, run, "i long, task long, products array<double>")
    found = map_groups(parts, ["i"], add, "i long, products array<double>").toPandas().sort_values("i")
    return np.array(found["products"].tolist(), float)


def fit_whitening(vectors: DataFrame, most: int = COMPONENTS) -> tuple[Whitening, float]:
    """Fit on the distinct `vectors`, a column `x` of whole numbers in lists of one length.

    Also returns the largest entry by which the covariance of the whitened vectors, taken from the
    rows themselves, differs from the identity. One matrix of all pairs of dimensions has to fit
    the driver. Vectors that are all equal have no components.
    """
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")
    sums = distinct.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("s"), F.count(F.lit(1)).alias("n")).toPandas().sort_values("i")
    if not len(sums):
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0), 0.0
    n, total = int(sums["n"].iloc[0]), sums["s"].to_numpy(np.int64)
    covariance = _products(distinct, lambda x: (n * x - total) / n) / n
    variances, components = leading_components((covariance + covariance.T) / 2, most)
    fitted = Whitening(n, total, variances, components, float(np.trace(covariance)))
    if not len(variances):
        return fitted, 0.0
    white = _products(distinct, lambda x: fitted.project(n * x - total)) / n
    return fitted, float(np.abs(white - np.eye(len(white))).max())


def _apply(fitted: Whitening):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            differences = fitted.n * _matrix(batch.column(1)) - fitted.sums
            if float(np.abs(differences).max()) ** 2 * differences.shape[1] < 2.0**62:
                deviation = (differences**2).sum(axis=1).tolist()
            else:  # exact all the same, and null where it doesn't fit
                deviation = [d if (d := sum(v * v for v in row)) < 2**63 else None for row in differences.tolist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(deviation, pa.int64()), pa.array(list(fitted.project(differences)), pa.list_(pa.float64()))],
                ["id", "deviation", "whitened"])

    return run


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """`(id, deviation, whitened)` for rows `(id, x)`.

    `deviation` is the squared distance of `n * x` from the sums over all `n` fitted vectors, an exact
    whole number (null beyond 64 bits), and `whitened` the list of components.
    """
    kind = vectors.schema["id"].dataType.simpleString()
    return map_batches(vectors.select("id", "x"), _apply(fitted), f"id {kind}, deviation long, whitened array<double>")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The leading whitened components of all embeddings, a row for each.

    Embeddings that are null or hold null, infinite or undefined entries are left out, and so are
    those whose length isn't the most frequent one. Repeated vectors count once in the fit, and each
    of their rows is returned. An empty table gives an empty result.
    """
    rows = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), whole_vectors("embedding").alias("x")).where("x is not null")
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = stored(rows.where(F.size("x") == (lengths["length"] if lengths else 0)), "whole-vectors")
    fitted, error = fit_whitening(rows)
    explained = F.array(*map(F.lit, (fitted.variances / (fitted.total_variance or 1.0)).tolist())).cast("array<double>")
    return whiten(rows, fitted).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
