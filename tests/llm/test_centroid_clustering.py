"""Clusters against a plain implementation in whole numbers."""

import hashlib
import math

import numpy as np

from surveylake.llm import centroid_clustering as clustering

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows, clusters, rounds, scale):
    points = [(i, [math.floor(scale * x) for x in v]) for i, v in rows]
    centroids = [v for _, v in sorted(points, key=lambda p: (hashlib.sha256(f"1:{p[0]}".encode()).hexdigest(), p[1]))[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in points]

    for _ in range(rounds):
        nearest = assign()
        for k in range(len(centroids)):
            members = [v for (_, v), (_, c) in zip(points, nearest) if c == k]
            if members:
                centroids[k] = [sum(column) // len(members) for column in zip(*members)]
    return sorted((i, k, d) for (i, _), (d, k) in zip(points, assign())), centroids


def test_clusters_match_a_plain_implementation(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(5, 6))
    rows = [(i, (centres[i % 5] + rng.normal(size=6) * 0.4).tolist()) for i in range(150)]
    # Equal vectors under several ids, a repeated row, and points halfway between others.
    rows += [(1000 + i, rows[0][1]) for i in range(20)] + [rows[3], (2000, [0.0] * 6), (2001, [1e5, -1e5, 0.0, 0.0, 0.0, 0.0])]
    odd = [(1, None), (2, []), (3, [1.0] * 5), (4, [None] + [1.0] * 5), (5, [math.nan] + [1.0] * 5), (6, [math.inf] * 6)]
    vectors = spark.createDataFrame([(*r, "clashing") for r in rows + odd], SCHEMA).repartition(5)
    for scale in (2, 64):
        found, centroids = clustering.find_clusters(vectors, 7, 3, scale, 6)
        want, want_centroids = plain_clusters(rows, 7, 3, scale)
        assert sorted(map(tuple, found.collect())) == want
        assert centroids.tolist() == want_centroids


def test_fewer_vectors_than_clusters(spark):
    vectors = spark.createDataFrame([(4, [1.0, 2.0], ""), (5, [3.0, 2.0], "")], SCHEMA)
    for n in (0, 1, 2):
        found, centroids = clustering.find_clusters(vectors.orderBy("vec_id").limit(n), 3, 2, 64, 2)
        assert len(centroids) == n and [r["distance"] for r in found.collect()] == [0] * n


def test_every_centroid_that_is_nearest_passes_the_bound():
    rng = np.random.default_rng(6)
    vectors, centroids = rng.integers(-50, 50, (400, 9)), rng.integers(-50, 50, (12, 9))
    vectors[::7] = centroids[rng.integers(0, 12, len(vectors[::7]))]
    axes = np.linalg.qr(rng.normal(size=(9, 3)))[0]
    best, least = clustering.nearest(vectors, *clustering.rotate(vectors.astype(float), axes), centroids, axes)
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (best == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()
