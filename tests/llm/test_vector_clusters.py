"""Clustering against a plain loop over all vectors and centroids."""

import hashlib
import math

import numpy as np
import pytest

from marketlens.llm import vector_clusters

SIZE = 64


def plain_clusters(rows, clusters=16, rounds=3):
    kept = {k: [math.floor(64 * x) for x in v] for k, v in rows
            if v is not None and len(v) == SIZE and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda k: hashlib.sha256(f"1:{k}".encode()).hexdigest())
    centroids = [kept[k] for k in order[:clusters]]

    def closest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        member = {k: closest(v)[1] for k, v in kept.items()}
        for n in range(len(centroids)):
            mine = [kept[k] for k in kept if member[k] == n]
            if mine:
                centroids[n] = [sum(column) // len(mine) for column in zip(*mine)]
    found = {k: closest(v) for k, v in kept.items()}
    return {k: (n, d, sum(e for e, m in found.values() if m == n), sum(e for e, _ in found.values()),
                hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()) for k, (d, n) in found.items()}


@pytest.mark.parametrize("spread", [0.01, 1.0])
def test_clusters_match_a_plain_loop(spark, spread):
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(5, SIZE))
    rows = [(k, [float(x) for x in middles[k % 5] + spread * rng.normal(size=SIZE)]) for k in range(150)]
    rows += [(k, rows[0][1]) for k in range(200, 230)]
    rows += [(300, None), (301, []), (302, [1.0] * 63), (303, [float("nan")] + [0.0] * 63),
             (304, [float("-inf")] + [0.0] * 63), (305, [None] + [0.0] * 63), (306, [0.0] * SIZE)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<double>, cluster int")
    found = {r["vec_id"]: tuple(r)[1:] for r in vector_clusters.cluster_vectors(df).collect()}
    assert found == plain_clusters(rows)


def test_few_equal_repeated_and_unnumbered_vectors(spark):
    row = ([0.5] * SIZE,)
    df = spark.createDataFrame([(1, *row), (1, *row), (None, *row)], "vec_id bigint, embedding array<float>")
    found = vector_clusters.cluster_vectors(df).collect()
    assert [(r["cluster"], r["distance"]) for r in found] == [(0, 0)] * 3
    assert vector_clusters.cluster_vectors(df.where("false")).count() == 0


def test_apexes_bound_distances():
    rng = np.random.default_rng(1)
    points = rng.integers(-99, 99, (200, SIZE))
    simplex = vector_clusters.Simplex(points[:16])
    apexes = simplex.apexes(points)
    low, high = vector_clusters.distance_bounds(apexes, apexes)
    true = np.sqrt(vector_clusters.squared_distances(points, points))
    assert (low <= true + 1e-3).all() and (high >= true - 1e-3).all()
    assert low.max() > 0
