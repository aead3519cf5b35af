"""Whitening against a dense eigenvalue decomposition of small tables."""

from __future__ import annotations

import numpy as np
import pytest

from padron.llm.whitening import whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, n string"


def dense(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = np.floor(256 * vectors.astype(np.float32).astype(float))
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, turn = np.linalg.eigh(centred.T @ centred / len(fit))
    return x, fit, (x - fit.mean(axis=0)) @ turn[:, ::-1] / np.sqrt(np.maximum(values[::-1], 1e-300))


@pytest.mark.parametrize("dims", [3, 4, 23])
def test_agrees_with_a_dense_decomposition(spark, dims):
    rng = np.random.default_rng(dims)
    vectors = rng.standard_normal((300, dims)) @ rng.standard_normal((dims, dims)) + 3
    vectors = np.concatenate([vectors, vectors[:1].repeat(150, axis=0)])
    odd = [None, [], [1.0] * (dims + 1), [None] + [0.0] * (dims - 1), [float("nan")] * dims, [float("-inf")] * dims]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    found = sorted(whiten_vectors(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r.vec_id)
    x, fit, whitened = dense(vectors)
    assert [r.vec_id for r in found] == list(range(450))
    got, want = np.array([r.whitened for r in found]), whitened[:, : min(4, dims)]
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-9
    exact = ((len(fit) * x - fit.sum(axis=0)).astype(object) ** 2).sum(axis=1)
    assert [r.deviation for r in found] == exact.tolist()
    assert found[0].n == len(fit) and found[0].identity_error < 1e-9
    variances = np.linalg.eigvalsh(np.cov(fit.T, bias=True))[::-1]
    assert np.allclose(found[0].explained, variances[:4] / variances.sum(), rtol=1e-9)


def test_equal_variances_are_all_found(spark):
    rows = [(i, [0.0] * j + [s] + [0.0] * (5 - j), None) for i, (j, s) in enumerate((j, s) for j in range(6) for s in (-1.0, 1.0))]
    found = whiten_vectors(spark.createDataFrame(rows, SCHEMA)).first()
    assert np.allclose(found.explained, [1 / 6] * 4) and found.identity_error < 1e-9


def test_tables_without_variance_and_without_vectors(spark):
    same = whiten_vectors(spark.createDataFrame([(i, [1.0, 2.0], None) for i in range(3)], SCHEMA)).collect()
    assert [(r.n, r.deviation, r.whitened) for r in same] == [(1, 0, [])] * 3
    line = whiten_vectors(spark.createDataFrame([(i, [float(i), 2.0], None) for i in range(3)], SCHEMA)).collect()
    assert [len(r.whitened) for r in line] == [1, 1, 1]
    assert whiten_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten_vectors(spark.createDataFrame([(1, None, None)], SCHEMA)).count() == 0


def test_deviations_beyond_64_bits_are_null(spark):
    rows = [(i, [float(v), 0.0], None) for i, v in enumerate([-1e12, 1e12, 3e38])]
    assert [r.deviation for r in whiten_vectors(spark.createDataFrame(rows, SCHEMA)).collect()] == [None] * 3
