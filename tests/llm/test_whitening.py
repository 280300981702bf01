"""Whitening against a plain eigendecomposition. All vectors are made up for the tests."""

import numpy as np
import pytest

from stockroom.llm import whitening


def frame(spark, rows, kind="double"):
    return spark.createDataFrame([(i, None if r is None else list(r), "x") for i, r in enumerate(rows)], f"vec_id long, v array<{kind}>, whitened_by string")


def test_equals_a_plain_eigendecomposition(spark):
    rng = np.random.default_rng(5)
    made = rng.normal(size=(700, 30)) * np.linspace(5, 1, 30) + 1e4
    odd = [None, [1.0] * 29 + [None], [1.0] * 29 + [float("nan")], [float("inf")] * 30, [1.0], made[0].tolist()]
    rows = whitening.usable(frame(spark, [r.tolist() for r in made] + odd), "v")
    fitted = whitening.fit_whitening(rows, "v", 6)
    data = np.vstack([made, made[:1]])
    values, vectors = np.linalg.eigh(np.cov(data.T, bias=True))
    expected = (data - data.mean(axis=0)) @ vectors[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    got = np.array([r.whitened for r in sorted(whitening.whiten(rows, "v", fitted).collect(), key=lambda r: r.vec_id)])
    assert fitted.n == 701 and fitted.trace == pytest.approx(values.sum()) and fitted.identity_error < 1e-9
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-7)


def test_whole_numbers_are_summed_exactly(spark):
    made = [[2**52 + i, i * i] for i in range(9)]
    fitted = whitening.fit_whitening(frame(spark, made, "long"), "v", 5)
    assert fitted.sums == [sum(r[0] for r in made), sum(r[1] for r in made)]
    assert len(fitted.eigenvalues) == 2


def test_directions_without_variance_and_no_vectors(spark):
    flat = whitening.fit_whitening(frame(spark, [[1.0, float(i), 3.0] for i in range(5)]), "v", 3)
    assert len(flat.eigenvalues) == 1
    assert len(whitening.fit_whitening(frame(spark, [[1.0, 2.0]] * 3), "v").eigenvalues) == 0
    assert whitening.fit_whitening(whitening.usable(frame(spark, [None]), "v"), "v") is None
