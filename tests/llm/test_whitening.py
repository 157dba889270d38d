"""Whitened embeddings against numpy's own decomposition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from martsmith.llm import whitening
from martsmith.llm.spectrum import count_below, leading_components, tridiagonal


@pytest.mark.parametrize("values", [[9, 5, 4, 1], [3, 3, 3, 2, 2, 1], [7], [1, 0, 0], [0, 0], [1e6, 1e6 - 1e-3, 1, 1e-3]])
def test_leading_components_of_known_matrices(values):
    turn = np.linalg.qr(np.random.default_rng(0).standard_normal((len(values),) * 2))[0]
    a = turn @ np.diag(np.array(values, float)) @ turn.T
    a = (a + a.T) / 2
    found, vectors = leading_components(a, 4)
    want = np.array([v for v in values if v > 0][:4], float)
    assert np.allclose(found, want, rtol=1e-9, atol=1e-9 * max(values))
    assert np.allclose(vectors @ vectors.T, np.eye(len(want)), atol=1e-12)
    assert np.allclose(vectors @ a, found[:, None] * vectors, atol=1e-10 * max(max(values), 1))
    assert count_below(*tridiagonal(a), max(values) + 1) == len(values)


def test_whitened_embeddings_equal_numpy(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = [(k, v.tolist()) for k, v in enumerate(rng.standard_normal((200, 6)) * [3, 2, 1, 0.5, 0.2, 0.1])]
    rows += [(500 + k, rows[0][1]) for k in range(50)]  # repeated vectors count once
    odd = [(900, None), (901, [1.0, None, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [1.0]), (905, [])]
    spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id long, embedding array<float>, x string").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()

    x = np.floor(64 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    white = (x - sums / n) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    got = found.pivot(index="vec_id", columns="component", values="whitened").loc[[r[0] for r in rows]].to_numpy()
    assert got.shape == white.shape == (250, 6)
    assert np.allclose(np.abs(got), np.abs(white), atol=1e-6)
    one = found[found.component == 1].set_index("vec_id").loc[[r[0] for r in rows]]
    assert one["deviation"].tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist() and (found.n == n).all()
    assert np.allclose(one["explained"], values[-1] / values.sum()) and found.identity_error.max() < 1e-9


def test_deviations_beyond_64_bits_are_null(spark):
    rows = spark.createDataFrame([(1, [0, 0]), (2, [3_000_000_000, 0]), (3, [0, 4])], "id long, x array<long>")
    fitted, _ = whitening.fit_whitening(rows)
    assert [r["deviation"] for r in whitening.whiten(rows, fitted).orderBy("id").collect()][1] is None


def test_equal_vectors_and_empty_tables_have_no_components(spark, tmp_path):
    for name, rows in (("same", [(1, [1.0, 2.0]), (2, [1.0, 2.0])]), ("none", [])):
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / name / "embeddings.parquet"))
        assert whitening.whitened_embeddings(spark, str(tmp_path / name)).select(F.count("*")).first()[0] == 0
