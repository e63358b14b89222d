"""Whitening against numpy's own eigenvectors, on vectors drawn here."""

from __future__ import annotations

import numpy as np
import pytest

from curvematch.llm.whitening import fit_whitening, identity_error, strongest, whiten


def close_spectrum(depth: int) -> np.ndarray:
    """A covariance with two strong directions and a long, nearly flat rest."""
    draw = np.random.default_rng(1)
    axes = np.linalg.qr(draw.normal(size=(depth, depth)))[0]
    return (axes * np.concatenate(([400.0, 130.0], np.linspace(68, 48, depth - 2)))) @ axes.T


@pytest.mark.parametrize(("depth", "wanted"), [(64, 32), (200, 5), (6, 32), (1, 1)])
def test_strongest_directions(depth, wanted):
    matrix = close_spectrum(depth) if depth > 2 else np.eye(depth)
    products = []
    values, vectors = strongest(lambda q: products.append(q) or matrix @ q, depth, wanted)
    right = np.linalg.eigvalsh(matrix)[::-1][:wanted]
    assert np.allclose(values, right, rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-10
    assert len(products) > 5 or depth < 10  # the block alone doesn't span a large space


def test_whitened_vectors(spark):
    draw = np.random.default_rng(2)
    x = np.floor(40 * draw.normal(size=(700, 20)) @ draw.normal(size=(20, 20))) + 1_000_000
    rows = [(i, "kept", v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None, None), (901, "", []), (902, "", [None] * 20), (903, "", [float("nan")] * 20), (904, "", [1.0, 2.0])]
    table = spark.createDataFrame(rows + rows[:3] + odd, "vec_id long, v string, embedding array<double>")
    x = np.concatenate((x, x[:3]))
    fit = fit_whitening(table, 6)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1][:6], vectors[:, ::-1][:, :6]
    assert np.allclose(fit.variances, values, rtol=1e-10) and np.isclose(fit.total, np.cov(x.T, bias=True).trace())
    right = (x - x.mean(0)) @ vectors / np.sqrt(values)
    found = whiten(table, fit)
    assert found.columns == ["vec_id", "v", "embedding"]
    got = np.array([r.embedding for r in found.collect()])
    assert len(got) == 703
    assert np.allclose(np.abs(np.sort(got[:, 0])), np.abs(np.sort(right[:, 0] * np.sign(fit.axes[:, 0] @ vectors[:, 0]))), atol=1e-8)
    assert np.allclose(got.T @ got / len(got), np.eye(6), atol=1e-9) and identity_error(found) < 1e-9


def test_vectors_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    assert fit_whitening(spark.createDataFrame([], schema)) is None
    same = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], schema)
    fit = fit_whitening(same)
    assert fit.axes.shape == (2, 0) and [r.embedding for r in whiten(same, fit).collect()] == [[], []]
    assert identity_error(whiten(same, fit)) == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(9)], schema)
    assert fit_whitening(line).axes.shape == (2, 1)
