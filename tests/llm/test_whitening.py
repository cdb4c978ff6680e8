"""Whitening against plain linear algebra. All vectors are made up."""

import numpy as np
import pytest

from marketfills.llm import whitening as W


def rotated(values, seed=0):
    """A symmetric matrix with the given eigenvalues, exact in extended precision."""
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))[0].astype(np.longdouble)
    for _ in range(3):
        q = q + q @ (np.eye(len(q)) - q.T @ q) / 2
    return q @ np.diag(np.asarray(values, np.longdouble)) @ q.T


@pytest.mark.parametrize("values", [
    np.linspace(1, 2, 30),
    [1] * 5 + [1 + 1e-9] * 3 + [1 + 1e-12, 2, 2, 3, 4],
    list(1 + 1e-8 * np.arange(20)) + [5],
    [1, 1, 1e-7, 0, 0],
    [0, 0],
    [3],
])
def test_refined_eigenvectors(values):
    a = rotated(values)
    found, x = W.refined_eigenvectors(a)
    assert np.abs(a @ x - x * found).max() < 1e-17
    assert np.abs(x.T @ x - np.eye(len(a))).max() < 1e-17
    assert np.abs(found - np.sort(np.asarray(values, np.longdouble))[::-1]).max() < 1e-17


def test_whitened_vectors_match_plain_algebra(spark):
    r = np.random.default_rng(1)
    vectors = r.normal(size=(400, 6)) @ r.normal(size=(6, 6)) + 3
    odd = [None, [], [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6, [1e300] * 6]
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)] + [(None, vectors[0].tolist(), 1)] + [(900 + k, v, 2) for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x int").repartition(5)
    points = W.on_grid(table, "vec_id", "embedding", steps=64, offset=1_000_000)
    model = W.fit_whitening(points)
    got = {row.id: row for row in W.whiten(points, model, components=4).collect()}
    x = np.floor(64 * np.concatenate([vectors, vectors[:1]])) + 1_000_000
    n, centred = len(x), x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ axes[:, ::-1] / np.sqrt(values[::-1]))[:, :4]
    ids = [*range(400), None]
    found = np.array([got[k].whitened for k in ids])
    assert len(got) == n == model.n
    assert np.abs(np.abs(found) - np.abs(expected)).max() < 1e-8
    assert [got[k].deviation for k in ids] == [int(v) for v in ((n * x - x.sum(0)) ** 2).sum(1)]
    assert model.explained == pytest.approx((values[::-1] / values.sum()).tolist())
    assert W.identity_error(W.whiten(points, model, components=4)) < 1e-12


def test_tables_without_variance(spark):
    table = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "id long, v array<double>")
    same = W.on_grid(table, "id", "v", steps=64)
    assert [r.whitened for r in W.whiten(same, W.fit_whitening(same), 2).collect()] == [[], []]
    none = same.limit(0)
    model = W.fit_whitening(none)
    assert W.whiten(none, model, 2).count() == 0 and W.identity_error(W.whiten(none, model, 2)) == 0
    mixed = W.on_grid(spark.createDataFrame([(1, [2.0]), (2, [2.0, 3.0])], "id long, v array<double>"), "id", "v", steps=64)
    with pytest.raises(ValueError):
        W.fit_whitening(mixed)


def test_values_beyond_double_precision_are_summed_exactly(spark):
    table = spark.createDataFrame([(1, [2.0**40, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 2.0])], "id long, v array<double>")
    points = W.on_grid(table, "id", "v", steps=64)
    model = W.fit_whitening(points)
    assert model.sums == [2**46 + 64, 192]
    assert {r.id: r.deviation for r in W.whiten(points, model, 2).collect()} == {1: None, 2: None, 3: None}
