"""Centroid clustering on small built tables and whole vectors."""

import hashlib

import numpy as np
import pytest

from reviewlake.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, clusters=8, rounds=10):
    """By computing every distance."""
    ids = [i for i, _ in rows]
    points = np.array([[int(np.floor(1024 * float(np.float32(x)))) for x in v] for _, v in rows], object)
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())
    centers = [points[i] for i in order[:clusters]]
    assign = lambda: [min((sum((p - c) ** 2), n) for n, c in enumerate(centers)) for p in points]
    for _ in range(rounds):
        nearest = assign()
        for n in range(len(centers)):
            own = [p for p, (_, c) in zip(points, nearest, strict=True) if c == n]
            if own:
                centers[n] = sum(own) // len(own)
    nearest = assign()
    inertia = [sum(d for d, c in nearest if c == n) for n in range(len(centers))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    return {i: (c, d, inertia[c], sum(inertia), digest[c]) for i, (d, c) in zip(ids, nearest, strict=True)}


@pytest.mark.parametrize("case", ["clouds", "ties", "far", "few"])
def test_clusters_equal_a_computation_of_all_distances(spark, case):
    rng = np.random.default_rng(3)
    if case == "clouds":
        vectors = rng.normal(0, 1, (12, 64))[rng.integers(0, 12, 300)] + rng.normal(0, 0.2, (300, 64))
    elif case == "ties":
        vectors = rng.integers(0, 2, (200, 64)) * (np.arange(64) < 4.0) * 1.0
    else:
        vectors = rng.normal(0, 1e4, (90 if case == "far" else 3, 64))
    rows = [(i * 7, v) for i, v in enumerate(vectors.tolist())]
    found = centroids.cluster_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA))
    assert {r.vec_id: tuple(r)[1:] for r in found.collect()} == plain_clusters(rows)


def test_most_distances_are_ruled_out_between_distant_clusters():
    rng = np.random.default_rng(5)
    centers = rng.integers(-1000, 1000, (8, 64))
    vectors = np.repeat(centers, 50, axis=0) + rng.integers(-20, 20, (400, 64))
    assigner = centroids._Assigner(centers[:5], centers)
    gaps = np.sqrt(np.array([centroids.squared_distances(vectors, p) for p in centers[:5]], float)).T
    bounds = centroids.distance_bounds(assigner.gaps, assigner.to_centroids, gaps)
    real = np.sqrt(np.array([centroids.squared_distances(vectors, c) for c in centers], float)).T
    assert (bounds <= real).all()
    assert (bounds > real.min(axis=1)[:, None]).mean() > 0.6


def test_odd_vectors_take_no_part(spark):
    good, one = [0.5] * 64, [1.0] * 64
    rows = [(1, good, ""), (1, good, ""), (None, one, None), (2, None, ""), (3, [], ""), (4, [0.5] * 63, ""),
            (5, [None] + [0.5] * 63, ""), (6, [float("nan")] * 64, ""), (7, [float("inf")] * 64, ""), (8, [3e38] * 64, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = centroids.cluster_vectors(docs).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in found) == [(0, 0), (1, 0), (1, 0), (8, 0)]
    assert centroids.cluster_vectors(docs.where("vec_id = 99")).count() == 0
