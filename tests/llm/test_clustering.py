"""Clusters of vectors against plain k-means over the same whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from ledgerlens.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string, row string"


def plain_k_means(rows, dims, k, rounds):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    drawn = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in drawn[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[v for _, v in kept if nearest(v)[1] == n] for n in range(len(centroids))]
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    return sorted(((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), key=repr), centroids


def found(spark, rows, dims, **options):
    vectors = clustering.usable_vectors(spark.createDataFrame(rows, SCHEMA), dims)
    assigned, centroids = clustering.cluster_vectors(vectors, **options)
    return sorted((tuple(r) for r in assigned.collect()), key=repr), centroids


def test_matches_plain_k_means_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(clustering, "BUCKET_ROWS", 100)
    rng = random.Random(8)
    rows = [(i, [rng.gauss(i % 5, 1.0) for _ in range(4)], "x", "y") for i in range(400)]
    rows = [(i, [float(np.float32(x)) for x in v], a, b) for i, v, a, b in rows]
    rows += rows[:3] + [(i, rows[7][1], None, None) for i in range(500, 560)]
    rows += [(600, None, None, None), (601, [], None, None), (602, [1.0, None, 1.0, 1.0], None, None), (603, [1.0] * 5, None, None)]
    rows += [(604, [float("nan")] * 4, None, None), (605, [float("-inf")] * 4, None, None), (None, [2.0] * 4, None, None)]
    assert found(spark, rows, 4, k=6, rounds=7) == plain_k_means(rows, 4, 6, 7)


def test_fewer_vectors_than_centroids_and_ties(spark):
    rows = [(i, [1.0, 1.0], None, None) for i in range(3)]
    assert found(spark, rows, 2) == plain_k_means(rows, 2, 8, 10)


def test_empty_table(spark):
    assigned, centroids = clustering.cluster_vectors(clustering.usable_vectors(spark.createDataFrame([], SCHEMA)))
    assert clustering.with_inertia(assigned, centroids).count() == 0


def test_intervals_hold_every_distance():
    rng = np.random.default_rng(1)
    x, centroids = rng.integers(-500, 500, (300, 8)), rng.integers(-500, 500, (5, 8))
    low, high = x.min(axis=0), x.max(axis=0)
    edges = np.ceil(np.linspace(low, high, clustering.CELLS + 1)[1:-1]).astype(np.int64)
    cells = np.stack([np.searchsorted(edges[:, d], x[:, d], "right") for d in range(8)], axis=1)
    tables = clustering.interval_tables(centroids, edges, low, high)
    nearest = clustering.distances(x, centroids).argmin(axis=1)
    told = clustering.decided(cells, tables)
    assert ((told == nearest) | (told == -1)).all() and (told >= 0).mean() > 0.5
