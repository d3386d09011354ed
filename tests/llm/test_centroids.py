"""k-means with heaps of bounds gives the clusters of the plain method, whatever the rows."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from labledger.llm import centroids

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows, clusters, rounds, size, scale):
    """Every distance in every round."""
    good = [(i, [math.floor(scale * x) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    points = np.array([v for _, v in good], np.int64)
    first = sorted(range(len(good)), key=lambda k: (hashlib.sha256(f"1:{'' if good[k][0] is None else good[k][0]}".encode())
                                                    .hexdigest(), good[k][1]))[:clusters]
    centers = points[first].copy()
    for turn in range(rounds + 1):
        squared = ((points[:, None] - centers[None]) ** 2).sum(2)
        nearest = squared.argmin(1)
        if turn < rounds:
            for k in set(nearest.tolist()):
                centers[k] = points[nearest == k].sum(0) // (nearest == k).sum()
    least = squared.min(1)
    return sorted((str(i), int(k), int(d), int(least[nearest == k].sum()), int(least.sum()), tuple(centers[k].tolist()))
                  for (i, _), k, d in zip(good, nearest, least, strict=True))


def clusters_of(df):
    return sorted((str(r.vec_id), r.cluster, r.distance, r.cluster_inertia, r.inertia, tuple(r.centroid)) for r in df.collect())


@pytest.mark.parametrize("rounds", [1, 6])
def test_equals_plain_method(spark, monkeypatch, rounds):
    monkeypatch.setattr(centroids, "BLOCK_COMPONENTS", 90)  # several blocks, whose rows keep their heaps
    random = np.random.default_rng(rounds)
    around = random.normal(size=(5, 3)) * 3
    rows = [(i, (around[i % 5] + random.normal(size=3)).tolist(), "x") for i in range(400)]
    rows += [rows[3]] * 20 + [(None, [0.0, 0.5, -0.5], "x"), (500, None, "x"), (501, [1.0], "x"), (502, [1.0, None, 2.0], "x"),
                              (503, [math.nan, 0.0, 0.0], "x"), (504, [math.inf, 0.0, 0.0], "x"), (505, [], "x")]
    found = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters=7, rounds=rounds, size=3, scale=8)
    assert clusters_of(found) == plain_clusters(rows, 7, rounds, 3, 8)


def test_ties_and_few_vectors(spark):
    rows = [(1, [0.0, 0.0], "x"), (2, [4.0, 0.0], "x"), (3, [2.0, 0.0], "x"), (4, [2.0, 0.0], "x")]
    found = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters=9, rounds=2, size=2, scale=1)
    assert clusters_of(found) == plain_clusters(rows, 9, 2, 2, 1)


def test_too_large_components_and_empty_tables(spark):
    rows = [(1, [1e30, 0.0], "x"), (2, None, "x")]
    found = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA), size=2)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    assert found.count() == 0


def test_only_expired_gaps_are_popped():
    heaps = centroids.Heaps(*(np.zeros(0, kind) for kind in (np.int64, np.float64, np.int64)))
    heaps.push(np.arange(3), np.array([[0, 100], [16, 25], [81, 1]]), np.zeros(2))  # gaps 10, 1 and 8
    assert heaps.pop(np.array([2.0, 2.0])).tolist() == [1]
    assert heaps.pop(np.array([2.0, 2.0])).tolist() == []
    assert sorted(heaps.pop(np.array([11.0, 9.0])).tolist()) == [0, 2]


def test_distances_are_exact_for_large_numbers():
    big = np.array([[centroids.LARGEST, -centroids.LARGEST]])
    assert centroids.squared_distances(big, -big + 1).tolist() == [[(2 * 2**27 - 1) ** 2 + (2 * 2**27 + 1) ** 2]]
