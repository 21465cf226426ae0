"""Whitened vectors against numpy's eigenvectors of the covariance."""

import numpy as np

from molsieve.llm import whitening

SCHEMA = "vec_id long, vector array<double>, whitened string, row string"


def vectors_table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", None) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_components_match_the_covariance_and_come_out_uncorrelated(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(500, 6)) * [9, 5, 3, 1, 0.01, 1e-5] @ np.linalg.qr(rng.normal(size=(6, 6)))[0] + 1000
    odd = [None, [], [1.0], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6]
    rows = whitening.usable_vectors(vectors_table(spark, x.tolist() + odd + x[:3].tolist()), "vector")
    fit = whitening.fit_whitening(rows, "vector")
    x = np.concatenate([x, x[:3]])
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert fit.n == len(x) and np.allclose(fit.variances[:4], values[::-1][:4], rtol=1e-9)
    assert np.allclose(np.abs((fit.components[:, :4] * directions[:, ::-1][:, :4]).sum(axis=0)), 1, atol=1e-9)
    found = whitening.whiten(rows, "vector", fit, 5)
    assert found.columns == ["vec_id", "vector", "row", "whitened"] and found.count() == len(x)
    assert whitening.identity_error(found) < 1e-9
    assert np.isclose(fit.explained.sum(), 1)


def test_whole_numbers_far_from_zero_have_exact_sums(spark):
    rows = [(i, [10**12 + i, 10**12 - i * i % 7]) for i in range(1000)]
    fit = whitening.fit_whitening(whitening.usable_vectors(spark.createDataFrame(rows, "id long, x array<long>"), "x"), "x")
    assert fit.sums == [sum(v[k] for _, v in rows) for k in range(2)]


def test_directions_without_variance_are_left_out(spark):
    rng = np.random.default_rng(1)
    flat = np.outer(rng.normal(size=40), [1, 2, 0]) + np.outer(rng.normal(size=40), [0, 1, 0]) + 5
    rows = vectors_table(spark, flat.tolist())
    found = whitening.whiten(rows, "vector", whitening.fit_whitening(rows, "vector"), 3)
    assert {len(r.whitened) for r in found.collect()} == {2} and whitening.identity_error(found) < 1e-9


def test_equal_vectors_and_no_vectors(spark):
    for vectors in ([[1.0, 2.0]] * 5, [], [None]):
        rows = whitening.usable_vectors(vectors_table(spark, vectors), "vector")
        found = whitening.whiten(rows, "vector", whitening.fit_whitening(rows, "vector"), 4)
        assert all(r.whitened == [] for r in found.collect()) and whitening.identity_error(found) == 0.0
