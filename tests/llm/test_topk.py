"""Exact top-k search against a plain comparison of all vectors."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from ledgerlens.llm import topk

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, k):
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v, _ in rows
              if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for q, a in usable:
        if q % 10 == 0:
            found = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q and len(a) == len(b))
            out |= {(q, r, i, -s) for r, (s, i) in enumerate(found[:k], 1)}
    return out


def test_matches_brute_force_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(topk, "VECTOR_BLOCK", 50)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 7)
    rng = random.Random(5)
    # Quarters are exact in single precision.
    rows = [(i, [rng.randint(-8, 8) / 4 for _ in range(6)], "x") for i in range(300)]
    rows += [(i, rows[0][1], None) for i in range(300, 340)]
    rows += [(400, None, None), (410, [1.0, None, 1.0, 1.0, 1.0, 1.0], None), (420, [float("nan")] * 6, None), (430, [], None)]
    rows += [(440, [float("inf")] * 6, None), (None, [9.0] * 6, None), (450, [1.0, 2.0], None), (460, [1.0], None), (451, [3.0, 1.0], None)]
    vectors = topk.quantized(spark.createDataFrame(rows, SCHEMA))
    got = {tuple(r) for r in topk.search(vectors, vectors.where(F.col("vec_id") % 10 == 0), k=4).collect()}
    assert got == brute_force(rows, 4)


def test_large_components_stay_exact(spark):
    rows = [(0, [3e5, 1e5], None), (1, [3e5, 1e5], None), (2, [3e5, 99999.0], None)]
    vectors = topk.quantized(spark.createDataFrame(rows, SCHEMA))
    got = topk.search(vectors, vectors.where("vec_id = 0"), k=2).collect()
    assert [(r.vec_id, r.score) for r in got] == [
        (1, 1024**2 * (9 * 10**10 + 10**10)), (2, 1024**2 * (9 * 10**10 + 10**5 * 99999)),
    ]


def test_empty_table(spark):
    vectors = topk.quantized(spark.createDataFrame([], SCHEMA))
    assert topk.search(vectors, vectors, k=3).count() == 0
