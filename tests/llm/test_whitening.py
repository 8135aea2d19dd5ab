"""Whitened embeddings against a dense eigenvalue solver on small tables."""

import numpy as np
import pytest

from promolens.llm.whitening import UNITS, bidiagonalise, fit_whitening, identity_error, whiten

ODD = [None, [1.0, None, 0.0], [float("nan")] * 3, [float("inf"), 0.0, 0.0]]


def table(spark, rows):
    return spark.createDataFrame([(k, v, "x") for k, v in enumerate(rows)], "vec_id long, embedding array<double>, white string").repartition(3)


def dense(rows):
    x = np.floor(np.array(rows) * UNITS)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    return x - x.mean(axis=0), values[::-1], vectors[:, ::-1]


@pytest.mark.parametrize("steps", [3, 12])
def test_components_equal_dense_solver(spark, steps):
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) + 5).tolist()
    docs = table(spark, rows + ODD)
    model = fit_whitening(docs, most=7, steps=steps)
    centred, values, vectors = dense(rows)
    assert model.n == 400 and model.total == pytest.approx(values.sum(), rel=1e-12)
    assert model.variances == pytest.approx(values[:7], rel=1e-10)
    want = centred @ vectors[:, :7] / np.sqrt(values[:7])
    got = {r.id: r for r in whiten(docs, model).collect()}
    assert got.keys() == set(range(400))
    white = np.array([got[k].white for k in range(400)])
    assert white * np.sign((white * want).sum(axis=0)) == pytest.approx(want, abs=1e-8)
    assert identity_error(docs, model) < 1e-10
    x = [[int(np.floor(c * UNITS)) for c in v] for v in rows]
    sums = [sum(c) for c in zip(*x)]
    assert all(int(got[k].deviation) == sum((400 * c - s) ** 2 for c, s in zip(x[k], sums)) for k in range(400))


@pytest.mark.parametrize("steps", [1, 3, 20])
def test_equal_and_missing_variances(steps):
    some = np.linalg.qr(np.random.default_rng(1).normal(size=(20, 20)))[0]
    for spread in ([5.0] * 6 + [1.0] * 14, [3.0, 2.0, 1.0] + [0.0] * 17, [1.0] * 20, 10.0 ** -np.arange(20), [1e3] + [1.0] * 19):
        square = some * np.array(spread) ** 2 @ some.T
        values, vectors = bidiagonalise(lambda v: square @ v, 20, steps)
        assert values == pytest.approx(sorted(spread, reverse=True), abs=1e-6 * max(spread))
        assert vectors.T @ vectors == pytest.approx(np.eye(20), abs=1e-12)
        assert square @ vectors == pytest.approx(vectors * values ** 2, abs=1e-12 * max(spread) ** 2)


def test_odd_tables(spark):
    for rows in ([], ODD, [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 5):
        docs = table(spark, rows or ODD[:1])
        model = fit_whitening(docs)
        assert model.vectors.shape[1] == 0 and all(r.white == [] and r.deviation == 0 for r in whiten(docs, model).collect())
    mixed = table(spark, [[1.0, 2.0], [3.0], [], [1e300, -1e300], [2.0, 2.0]])
    model = fit_whitening(mixed)
    assert model.n == 5 and whiten(mixed, model).count() == 5 and identity_error(mixed, model) < 1e-4
