"""K-means on whole numbers against plain loops over Python integers."""

from __future__ import annotations

import random
from hashlib import sha256
from math import floor

import numpy as np

from tabml.llm.clustering import SIZE, cluster_vectors, nearest_centroids, walsh_hadamard

SCHEMA = "vec_id long, embedding array<float>, cluster string, sums int"


def plain_clusters(vectors: dict, clusters: int, rounds: int) -> dict:
    points = {i: [floor(256 * x) for x in v] for i, v in vectors.items()}
    order = sorted(points, key=lambda i: sha256(f"2:{i}".encode()).hexdigest())
    centroids = [points[i] for i in order[:clusters]]

    def assign():
        def distance(p, c):
            return sum((a - b) ** 2 for a, b in zip(p, c))
        return {i: min((distance(p, c), k) for k, c in enumerate(centroids)) for i, p in points.items()}

    for _ in range(rounds):
        members = assign()
        for k in range(len(centroids)):
            mine = [points[i] for i, (_, cluster) in members.items() if cluster == k]
            if mine:
                centroids[k] = [sum(column) // len(mine) for column in zip(*mine)]
    return {i: (k, distance, centroids[k]) for i, (distance, k) in assign().items()}


def test_clusters_equal_plain_loops(spark):
    draw = random.Random(5)
    # Few different values, so that equally near centroids and equal vectors occur.
    vectors = {i: [float(np.float32(draw.choice([-0.5, 0.0, 0.013, 0.25]))) for _ in range(SIZE)] for i in range(150)}
    vectors |= {200 + i: vectors[i] for i in range(30)}
    rows = [(i, v, "x", 1) for i, v in vectors.items()]
    odd = [None, [], [1.0] * 63, [None] + [0.0] * 63, [float("nan")] * SIZE, [float("inf")] + [0.0] * 63, [1e30] * SIZE]
    table = spark.createDataFrame(rows + [(1000 + i, v, "x", 1) for i, v in enumerate(odd)], SCHEMA).repartition(5)
    got = cluster_vectors(table, clusters=7, rounds=3).collect()
    expected = plain_clusters(vectors, 7, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["centroid"]) for r in got} == expected
    total = sum(distance for _, distance, _ in expected.values())
    assert {r["inertia"] for r in got} == {total}
    assert sum({r["cluster"]: r["cluster_inertia"] for r in got}.values()) == total


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(None, [0.5] * SIZE, "x", 1)] * 2, SCHEMA)
    assert [(r["vec_id"], r["cluster"], r["distance"]) for r in cluster_vectors(one).collect()] == [(None, 0, 0)] * 2
    none = cluster_vectors(one.where("false"))
    assert none.columns == cluster_vectors(one).columns and none.count() == 0


def test_search_is_exact_where_early_differences_mislead():
    draw = np.random.default_rng(3)
    vectors, centroids = draw.integers(-300, 300, (500, SIZE)), draw.integers(-300, 300, (40, SIZE))
    full = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    cluster, distance = nearest_centroids(vectors, centroids)
    assert (cluster == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()
    assert ((walsh_hadamard(vectors) ** 2).sum(axis=1) == SIZE * (vectors ** 2).sum(axis=1)).all()
