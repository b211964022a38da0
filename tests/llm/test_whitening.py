"""Whitened components against numpy in double precision, and eigenvectors of clustered eigenvalues."""

import numpy as np

from parasol.llm import whitening


def test_refined_vectors_of_clustered_eigenvalues():
    rng = np.random.default_rng(5)
    for values in ([5, 1 + 1e-9, 1, 1 - 1e-9, 0.5, 1e-7], [3, 3, 3, 1, 0, 0], [1, 1 - 1e-13, 0.2, 0.1, 0.01, 0.001]):
        turn = np.linalg.qr(rng.normal(size=(6, 6)))[0].astype(np.longdouble)
        turn = turn @ (1.5 * np.eye(6) - 0.5 * turn.T @ turn)
        matrix = (turn * np.array(values, dtype=np.longdouble)) @ turn.T
        matrix = (matrix + matrix.T) / 2
        rough = np.linalg.eigh(matrix.astype(np.float32))[1][:, ::-1]
        got, vectors = whitening.refine(matrix, rough)
        assert np.abs(got - np.array(sorted(values, reverse=True), dtype=np.longdouble)).max() < 1e-16
        assert np.abs(matrix @ vectors - vectors * got).max() < 1e-16
        assert np.abs(vectors.T @ vectors - np.eye(6)).max() < 1e-14


def test_components_equal_numpy(spark):
    rng = np.random.default_rng(6)
    data = (rng.normal(size=(200, 6)) * [9, 5, 3, 2, 1, 1] + 4).astype(np.float32)
    data[50:120] = data[7]  # made-up copies count once in the fit
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    rows += [(900, None, "x"), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (902, [float("nan")] * 6, "x"), (903, [float("inf")] + [0.0] * 5, "x"),
             (904, [], "x"), (905, [1.0, 2.0], "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, Component string").repartition(5)
    got = whitening.whitened(df).collect()
    x = np.floor(256 * data.astype(float)).astype(np.int64)
    once = np.unique(x, axis=0)
    n, sums = len(once), once.sum(axis=0)
    centred = once - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == 200 * 4
    table = {(r.vec_id, r["_component"]): r for r in got}
    signs = np.sign([table[0, k + 1].whitened * ((x[0] - sums / n) @ vectors[:, k]) for k in range(4)])
    for i in range(200):
        for k in range(4):
            r = table[i, k + 1]
            assert r.Component == "x" and r.n == n and r.deviation == ((n * x[i] - sums) ** 2).sum()
            assert abs(r.whitened - signs[k] * ((x[i] - sums / n) @ vectors[:, k]) / values[k] ** 0.5) < 1e-10
            assert abs(r.explained - values[k] / values.sum()) < 1e-12 and r.identity_error < 1e-10


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whitened(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whitened(spark.createDataFrame([(1, None)], schema)).count() == 0
    same = whitening.whitened(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect()
    assert [(r.n, r.deviation, r.whitened) for r in same] == [(1, 0, None)] * 4
    huge = whitening.whitened(spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e30, 1.0]), (3, [3.0, 5.0])], schema)).collect()
    assert len(huge) == 6 and {r.deviation for r in huge if r.vec_id < 3} == {None}
