"""Whitening: eigenvalues against numpy's own, sums against Python numbers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from chatlens.llm import spectrum, whitening


@pytest.mark.parametrize("size", [1, 2, 5, 30])
def test_leading_eigenpairs(size):
    draw = np.random.default_rng(size)
    basis = np.linalg.qr(draw.normal(size=(size, size)))[0]
    for values in (draw.normal(size=size), np.ones(size), np.r_[[3.0] * (size // 2), [3 + 1e-9] * (size - size // 2)], np.arange(size) < 2, np.zeros(size)):
        matrix = basis @ np.diag(np.sort(values)[::-1]) @ basis.T * 1e4
        matrix = (matrix + matrix.T) / 2
        expected = np.linalg.eigvalsh(matrix)[::-1]
        for shift in (-1e4, 0.5, 20_000.0):
            assert spectrum.count_above(matrix, shift) == (expected > shift).sum()
        found, vectors = spectrum.leading_eigenpairs(matrix, 4)
        expected = expected[:4][expected[:4] > 1e-6]
        assert found == pytest.approx(expected, rel=1e-12)
        assert np.abs(matrix @ vectors.T - vectors.T * found).max(initial=0) < 1e-8
        assert np.abs(vectors @ vectors.T - np.eye(len(found))).max(initial=0) < 1e-9


def usable(vector, width) -> bool:
    return vector is not None and len(vector) == width and all(c is not None and math.isfinite(c) for c in vector)


def test_whitened_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(400, 6)) @ draw.normal(size=(6, 6)) * 0.3).tolist()
    vectors += vectors[:50] + [None, [], [1.0], [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [-0.0] * 6] + [vectors[7]] * 200
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    embeddings = spark.createDataFrame(rows, "vec_id int, embedding array<double>, whitened string").repartition(7)
    model = whitening.fit_whitening(embeddings)
    found = {r.vec_id: r for r in whitening.whiten(embeddings, model).collect()}
    assert len(found) == len(rows) and list(found[0].asDict()) == ["vec_id", "embedding", "whitened", "deviation"]

    grid = {i: tuple(math.floor(256 * c) for c in v) for i, v in enumerate(vectors) if usable(v, 6)}
    fitted = sorted(set(grid.values()))
    count, total = len(fitted), [sum(c) for c in zip(*fitted)]
    assert (model.count, model.total) == (count, total)
    covariance = np.cov(np.array(fitted, float).T, bias=True)
    assert model.variances == pytest.approx(np.linalg.eigvalsh(covariance)[::-1][:4], rel=1e-10)
    assert model.trace == pytest.approx(np.trace(covariance)) and model.error < 1e-8
    for i, vector in enumerate(vectors):
        if i not in grid:
            assert found[i].whitened is None and found[i].deviation is None
            continue
        assert found[i].deviation == sum((count * x - s) ** 2 for x, s in zip(grid[i], total))
        white = [sum((x - s / count) * u for x, s, u in zip(grid[i], total, d)) / e**0.5 for d, e in zip(model.directions, model.variances)]
        assert found[i].whitened == pytest.approx(white, abs=1e-9)
    white = np.array([next(found[i].whitened for i in grid if grid[i] == x) for x in fitted])
    assert np.abs(np.cov(white.T, bias=True) - np.eye(4)).max() < 1e-8


def test_tables_without_variance_and_huge_entries(spark):
    schema = "vec_id int, embedding array<float>"
    for vectors in ([], [None], [[]], [[1.0, 2.0]] * 3):
        embeddings = spark.createDataFrame(list(enumerate(vectors)), schema)
        model = whitening.fit_whitening(embeddings)
        assert len(model.variances) == 0 and model.error == 0
        assert all(not r.whitened for r in whitening.whiten(embeddings, model).collect())
    embeddings = spark.createDataFrame([(0, [1e20, 0.0]), (1, [-1e20, 1.0]), (2, [3e38, 0.5])], schema)
    found = whitening.whiten(embeddings, whitening.fit_whitening(embeddings)).collect()
    assert all(r.deviation is None and all(map(math.isfinite, r.whitened)) for r in found)
