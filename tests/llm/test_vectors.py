"""Clusters and whitening of vectors against plain versions, on small rows made here."""

from hashlib import sha256

import numpy as np
import pytest

from gridwarp.llm import centroids, whitening

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def rows_of(vectors, ids=None):
    return [(None if ids is None else int(ids[k]), [float(c) for c in v], "own") for k, v in enumerate(vectors)]


@pytest.fixture(scope="module")
def vectors():
    pick = np.random.default_rng(5)
    return np.float32(pick.normal(size=(300, 7)) * [3, 1, 1, 0.5, 0.5, 0.2, 0.1] + pick.integers(0, 3, (300, 1)))


@pytest.fixture(scope="module")
def table(spark, vectors):
    """The vectors, a repeated row, and rows that no operator can use."""
    bad = [(900, None, ""), (901, [], ""), (902, [1.0] * 6 + [None], ""), (903, [1.0] * 6 + [float("nan")], ""), (904, [float("inf")] * 7, ""), (905, [1.0] * 6, "")]
    return spark.createDataFrame(rows_of(vectors, range(300)) + rows_of(vectors[:1], [0]) + bad, SCHEMA).repartition(3)


def plain_clusters(x, ids, k, rounds):
    order = sorted(range(len(x)), key=lambda i: sha256(f"1:{ids[i]}".encode()).hexdigest())
    middle = [[int(c) for c in x[i]] for i in order[:k]]
    for last in [False] * rounds + [True]:
        found = [min((sum((int(a) - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(middle)) for v in x]
        if last:
            return found, middle
        for j in range(len(middle)):
            mine = [v for v, (_, near) in zip(x, found) if near == j]
            middle[j] = [int(sum(int(v[d]) for v in mine) // len(mine)) for d in range(x.shape[1])] if mine else middle[j]


@pytest.mark.parametrize("block", [centroids.BLOCK, 7])
def test_clusters_equal_plain_k_means(table, vectors, monkeypatch, block):
    monkeypatch.setattr(centroids, "BLOCK", block)
    x = np.floor(8 * np.vstack([vectors, vectors[:1]]).astype(float)).astype(int)
    found, middle = plain_clusters(x, [*range(300), 0], 5, 3)
    got, last = centroids.cluster(table, clusters=5, dimensions=7, scale=8)
    assert last.tolist() == middle
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got.collect()) == sorted((i, c, d) for i, (d, c) in zip([*range(300), 0], found))


def test_clusters_of_few_equal_and_huge_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 1.0], ""), (2, [1.0, 1.0], ""), (None, [3e38, -3e38], "")], SCHEMA)
    got, middle = centroids.cluster(few, clusters=9, dimensions=2)
    assert {(r.vec_id, r.cluster, r.distance) for r in got.collect()} == {(1, 0, 0), (2, 0, 0), (None, 2, 0)}
    assert middle.tolist() == [[64, 64], [64, 64], [1 << 27, -(1 << 27)]]
    got, middle = centroids.cluster(few.limit(0), dimensions=2)
    assert got.count() == 0 and len(middle) == 0


def test_whitened_vectors_are_uncorrelated(table, vectors):
    points, width = whitening.integer_vectors(table)
    x = np.floor(1024 * np.vstack([vectors, vectors[:1]]).astype(float)) + 100_000
    model = whitening.fit(points, width, 6)
    spread, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(model.variances, spread[::-1][:6], rtol=1e-9)
    assert np.allclose(np.abs((model.components * directions[:, ::-1].T[:6]).sum(1)), 1, atol=1e-9)
    assert np.isclose(model.total_variance, spread.sum())
    rows = sorted(whitening.whiten(points, width, model).collect())
    white = np.array([r.whitened for r in rows])
    assert len(rows) == 301 and np.abs(white.T @ white / 301 - np.eye(6)).max() < 1e-9
    exact = [sum((301 * int(c) - int(s)) ** 2 for c, s in zip(v, x.sum(0))) for v in x]
    assert sorted(r.deviation for r in rows) == sorted(exact)


def test_directions_without_variance_are_no_components(spark):
    pick = np.random.default_rng(6)
    flat = pick.normal(size=(50, 2)) @ np.array([[1, 2, 0, 1], [0, 1, 0, 1]])
    for vectors, rank in ((np.round(flat * 8) / 8 @ np.eye(4), None), (np.ones((9, 4)), 0), (np.eye(4)[:1], 0), (np.eye(4)[:2], 1), (np.zeros((0, 4)), 0)):
        points, width = whitening.integer_vectors(spark.createDataFrame(rows_of(vectors), SCHEMA))
        model = whitening.fit(points, width)
        if rank is None:
            rank = np.linalg.matrix_rank(np.floor(1024 * vectors) - np.floor(1024 * vectors).mean(0))
        assert len(model.variances) == rank
        got = whitening.whiten(points, width, model).collect()
        assert len(got) == len(vectors) and all(len(r.whitened) == rank for r in got)


def test_deviations_too_large_for_a_long_are_null():
    model = whitening.Whitening(1 << 30, np.array([0, 1 << 30]), np.zeros((0, 2)), np.zeros(0), 0.0)
    assert model.deviation(np.array([[1, 2], [2, 3], [0, 1]])).to_pylist() == [2**61, None, 0]
