"""Whitened vectors against numpy's eigenvectors, with odd rows, equal eigenvalues and missing variance."""

from __future__ import annotations

import numpy as np
import pytest

from accesslens.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, n string"


def whitened(spark, vectors):
    """Result rows for invented vectors."""
    return whitening.whitened(spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA).repartition(3), "vec_id", "embedding").collect()


def test_matches_full_decomposition(spark):
    draw = np.random.default_rng(1)
    good = (draw.standard_normal((400, 20)) * np.linspace(0.3, 0.01, 20) + 0.1).astype(np.float32)
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19, [1.0, 2.0]]
    rows = whitened(spark, [*good.tolist(), *odd])
    x = np.floor(1024 * good.astype(float)).astype(np.int64) + 100_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(rows) == 400 * 8 and {r.n for r in rows} == {400}
    expected = (x - x.mean(0)) @ vectors[:, :8] / np.sqrt(values[:8])
    found = np.zeros((400, 8))
    for r in rows:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == sum((400 * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], x.sum(0), strict=True))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    signs = np.sign((found * expected).sum(0))
    assert np.abs(found * signs - expected).max() < 1e-8


@pytest.mark.parametrize("vectors", [[], [None], [[0.5, 0.25]], [[0.5, 0.25]] * 3])
def test_no_variance_no_components(spark, vectors):
    assert whitened(spark, vectors) == []


def test_fewer_components_than_wanted(spark):
    """All vectors lie on a line."""
    rows = whitened(spark, [[float(i), 2.0 * i, 0.0] for i in range(10)])
    assert {r.component for r in rows} == {1} and len(rows) == 10 and rows[0].identity_error < 1e-9


def test_huge_entries_stay_exact(spark):
    rows = whitened(spark, [[1e30, 0.0], [-1e30, 1.0], [0.0, 2.0]])
    assert {r.deviation for r in rows if r.vec_id < 2} == {None} and rows[0].identity_error < 1e-6


@pytest.mark.parametrize("eigenvalues", [[1.0] * 12, [5, 4, 3, 2, 1, 1, 1, 1, 1, 1, 0.5, 0.1], [1, 1e-3, 1e-6, 1e-9, 0, 0], [3.0], list(np.linspace(1, 0.98, 64))])
def test_components_of_known_matrices(eigenvalues):
    """Equal, tiny and missing eigenvalues."""
    size = len(eigenvalues)
    axes = np.linalg.qr(np.random.default_rng(2).standard_normal((size, size)))[0]
    matrix = (axes * np.array(eigenvalues, float)) @ axes.T
    values, vectors = whitening.leading_components((matrix + matrix.T) / 2)
    wanted = [v for v in eigenvalues if v > 0][:8]
    assert values == pytest.approx(wanted, rel=1e-5)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12
    assert np.abs(vectors.T @ vectors - np.eye(len(wanted))).max() < 1e-12
