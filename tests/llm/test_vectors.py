"""Centroid clustering against plain k-means in whole numbers."""

import hashlib

import numpy as np
import pytest

from cartpulse.llm import vector_clusters

SCHEMA = "vec_id bigint, embedding array<double>, cluster string, distance int"


def plain(rows, k, rounds):
    """The same rounds over all pairs, with Python's integers."""
    vectors = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows}
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for v in vectors.values():
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(members[n]) for x in zip(*members[n])] if n in members else c for n, c in enumerate(centroids)]
    return {i: nearest(v) for i, v in vectors.items()}, centroids


@pytest.mark.parametrize("spread", [0.02, 1.0, 3000.0])
def test_clusters_equal_plain_rounds(spark, spread):
    r = np.random.default_rng(4)
    middles = r.normal(0, spread, (6, 8))
    rows = [(i, (middles[i % 6] + r.normal(0, spread / 4, 8)).tolist()) for i in range(150)]
    rows += [(i, rows[0][1]) for i in range(150, 170)]  # ties
    odd = [(200, None), (201, [1.0] * 7), (202, [1.0] * 7 + [None]), (203, [1.0] * 7 + [float("nan")]), (204, [float("-inf")] * 8)]
    table = spark.createDataFrame([(*x, "clash", 1) for x in rows + odd], SCHEMA).repartition(3)
    got = vector_clusters.cluster_vectors(table, clusters=12, rounds=3, dimensions=8).collect()
    want, centroids = plain(rows, 12, 3)
    assert {x.vec_id: (x.distance, x.cluster) for x in got} == want
    for x in got:
        assert x.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[x.cluster])).encode()).hexdigest()
        assert x.cluster_inertia == sum(d for d, n in want.values() if n == x.cluster)
        assert x.inertia == sum(d for d, _ in want.values())


def test_few_equal_or_no_vectors(spark):
    same = spark.createDataFrame([(i, [0.5] * 4, None, None) for i in (1, 1, 2)], SCHEMA)
    assert {(x.cluster, x.distance, x.inertia) for x in vector_clusters.cluster_vectors(same, dimensions=4).collect()} == {(0, 0, 0)}
    assert vector_clusters.cluster_vectors(same.filter("false"), dimensions=4).collect() == []


def test_bounds_rule_most_centroids_out_and_never_the_nearest():
    r = np.random.default_rng(1)
    centroids = r.integers(-300, 300, (40, 16))
    rows = centroids[r.integers(0, 40, 2000)] + r.integers(-20, 20, (2000, 16))
    simplex = vector_clusters.Simplex(centroids, 12)
    open_pairs = vector_clusters.possible(simplex.apexes(rows), simplex.apexes(centroids))
    distances = ((rows[:, None] - centroids) ** 2).sum(axis=2)
    assert open_pairs[np.arange(2000), distances.argmin(axis=1)].all()
    assert open_pairs.mean() < 0.3
