"""Whitening and clustering of embeddings against plain numpy, with odd vectors among them."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from termsift.llm import clustering, whitening

COLUMNS = "vec_id long, embedding array<float>, cluster string, vector string, component int, n string"


def table(spark, rows):
    """Vectors beside columns named like those the operators make."""
    return spark.createDataFrame([(i, v, None, "x", None, None) for i, v in rows], COLUMNS)


def invented(count=300, length=64, seed=3):
    """Vectors of very different variances, so that a single Cholesky pass would lose digits."""
    rng = np.random.default_rng(seed)
    scale = np.geomspace(40, 0.3, length)
    return (rng.normal(size=(count, length)) * scale).astype(np.float32)


ODD_VECTORS = [(9001, None), (9002, []), (9003, [float("nan")] * 64), (9004, [float("inf")] + [0.0] * 63),
               (9005, [None] + [1.0] * 63), (9006, [1.0, 2.0])]


@pytest.fixture(scope="module")
def mixed(spark):
    vectors = invented()
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5, vectors[5].tolist()), (None, vectors[6].tolist())]
    return table(spark, rows + ODD_VECTORS).repartition(5), np.array([v for _, v in rows], dtype=float)


def test_whitening_equals_eigenvectors_of_the_covariance(mixed):
    df, vectors = mixed
    got = whitening.whiten(df, components=32, scale=64, offset=1_000_000).toPandas()
    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    n = len(x)
    assert len(got) == 32 * n and set(got.n) == {n}
    centred = (x - 1_000_000) - (x - 1_000_000).mean(axis=0)
    variance, axes = np.linalg.eigh(centred.T @ centred / n)
    variance, axes = variance[::-1], axes[:, ::-1]
    wide = got[got.vec_id.notna() & (got.vec_id != 5)].pivot(index="vec_id", columns="component", values="whitened")
    expected = (centred @ axes[:, :32] / np.sqrt(variance[:32]))[wide.index.astype(int)]
    sign = np.sign((wide.to_numpy() * expected).sum(axis=0))
    assert np.allclose(wide.to_numpy() * sign, expected, atol=1e-8)
    assert np.allclose(got.groupby("component").explained.first(), variance[:32] / variance.sum(), rtol=1e-9)
    assert got.identity_error.max() < 1e-9
    exact = ((n * x.astype(object) - x.sum(axis=0)) ** 2).sum(axis=1)
    assert set(got[got.vec_id == 7].deviation) == {exact[7]}


def test_directions_without_variance_have_no_component(spark):
    x = invented(50, 3)
    flat = np.column_stack([x[:, 0], x[:, 1], x[:, 0], np.full(50, 7.5)])  # one repeated, one constant
    got = whitening.whiten(table(spark, [(i, v.tolist()) for i, v in enumerate(flat)]))
    assert sorted(r.component for r in got.select("component").distinct().collect()) == [1, 2]
    assert got.agg(F.max("identity_error")).first()[0] < 1e-9


def test_equal_vectors_and_empty_tables_have_no_components(spark):
    assert whitening.whiten(table(spark, [(i, [1.0, 2.0]) for i in range(3)])).count() == 0
    empty = whitening.whiten(table(spark, ODD_VECTORS[:5]))
    assert empty.count() == 0 and empty.columns[:2] == ["vec_id", "component"]


def by_hand(ids, vectors, k, rounds):
    x = np.floor(64 * vectors).astype(np.int64)
    keys = [hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest() for i in ids]
    centroids = [x[i] for i in sorted(range(len(x)), key=lambda i: (keys[i], tuple(vectors[i])))[:k]]
    for turn in range(rounds + 1):
        distance = np.array([((x - c) ** 2).sum(axis=1) for c in centroids]).T
        nearest = distance.argmin(axis=1)
        if turn < rounds:
            centroids = [x[nearest == j].sum(axis=0) // (nearest == j).sum() if (nearest == j).any() else c
                         for j, c in enumerate(centroids)]
    return nearest, distance.min(axis=1), centroids


@pytest.mark.parametrize("k", [16, 400])
def test_clusters_equal_plain_k_means(mixed, k):
    df, vectors = mixed
    ids = [*range(300), 5, None]
    nearest, distance, centroids = by_hand(ids, vectors, k, 3)
    got = clustering.cluster(df, k=k).collect()
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    expected = [(i, c, d, distance[nearest == c].sum(), distance.sum(), digest[c]) for i, c, d in zip(ids, nearest, distance)]
    key = lambda row: (row[0] is None, row[0] or 0, row[2])
    assert sorted((tuple(r) for r in got), key=key) == sorted(expected, key=key)


def test_chunks_do_not_change_clusters(mixed, monkeypatch):
    df, _ = mixed
    whole = sorted(map(str, clustering.cluster(df).collect()))
    monkeypatch.setattr(clustering, "CHUNK", 7)
    assert sorted(map(str, clustering.cluster(df, block=5).collect())) == whole


def test_no_vector_gives_no_cluster(spark):
    assert clustering.cluster(table(spark, ODD_VECTORS)).count() == 0


def test_entries_beyond_exact_arithmetic_fail(spark):
    with pytest.raises(Exception, match="an entry beyond"):
        clustering.cluster(table(spark, [(1, [3e38] * 64)])).collect()
