"""Vector clusters against plain k-means, on small tables made up for the tests."""

import hashlib
import math

import numpy as np
import pytest

from aerolake.llm import drift_clusters as dc


def plain_clusters(rows, clusters, rounds, size):
    """``{row: (cluster, distance)}`` and the centroids by comparing everything with whole numbers."""
    kept = [(i, v) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    x = np.array([[math.floor(256 * c) for c in v] for _, v in kept], dtype=np.int64).reshape(-1, size)
    draw = [(i is None, hashlib.sha256(f"2:{i}".encode()).hexdigest() if i is not None else "", x[k].tolist()) for k, (i, _) in enumerate(kept)]
    centroids = x[sorted(range(len(kept)), key=lambda k: draw[k])[:clusters]]
    for turn in range(rounds + 1):
        distances = ((x[:, None, :] - centroids[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if turn < rounds:
            centroids = np.array([x[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any() else c for k, c in enumerate(centroids)])
    return [(i, int(k), int(d)) for (i, _), k, d in zip(kept, nearest, distances.min(axis=1))], centroids


@pytest.mark.parametrize("size, clusters", [(64, 12), (2, 40)])
def test_equals_plain_k_means(spark, size, clusters):
    rng = np.random.default_rng(size)
    middles = rng.normal(0, 1, (9, size))
    rows = [(int(i), (middles[int(rng.integers(0, 9)) // 2] + rng.normal(0, 0.3, size)).tolist()) for i in range(1500)]
    rows += [(5000, None), (5001, [1.0]), (5002, [float("nan")] * size), (5003, [None] * size), (5004, [float("inf")] * size), (None, [0.1] * size), rows[0], rows[0]]
    df = spark.createDataFrame([(i, v, 3) for i, v in rows], "vec_id long, embedding array<double>, cluster int")
    got = dc.drift_clusters(df, clusters, 5, size).collect()
    expected, centroids = plain_clusters(rows, clusters, 5, size)
    order = lambda row: (row[0] is None, row[0] or 0, row[1:])
    assert sorted(((r["id"], r["cluster"], r["distance"]) for r in got), key=order) == sorted(expected, key=order)
    sums = np.bincount([k for _, k, _ in expected], [d for _, _, d in expected], clusters)
    for r in got:
        assert r["cluster_inertia"] == sums[r["cluster"]] and r["inertia"] == sums.sum()
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()
    assert dc.drift_clusters(df.limit(0)).count() == 0


def test_huge_components_have_a_result(spark):
    df = spark.createDataFrame([(1, [1e300] * 64), (2, [-1e300] * 64), (3, [0.0] * 64)], "vec_id long, embedding array<double>")
    got = {r["id"]: r for r in dc.drift_clusters(df, clusters=2).collect()}
    assert len(got) == 3 and all(r["distance"] >= 0 for r in got.values())


def test_loosening_covers_every_point_of_a_sphere_and_is_less_than_the_move():
    rng = np.random.default_rng(0)
    old = rng.normal(0, 10, (12, 3))
    new = old + rng.normal(0, 1, old.shape)
    radius = rng.uniform(0.5, 6, 12)
    loosened = dc.nearing(old, new, radius)
    for i in range(12):
        way = rng.normal(0, 1, (4000, 3))
        points = old[i] + radius[i] * way / np.linalg.norm(way, axis=1)[:, None] * rng.uniform(0, 1, (4000, 1)) ** 0.2
        others = np.arange(12) != i
        nearer = np.linalg.norm(points[:, None] - old[others], axis=2) - np.linalg.norm(points[:, None] - new[others], axis=2)
        assert nearer.max() <= loosened[i]
    full = [np.linalg.norm(np.delete(new - old, i, axis=0), axis=1).max() for i in range(12)]
    assert (loosened <= np.array(full) * (1 + 1e-6)).all() and (loosened < 0.98 * np.array(full)).any()
