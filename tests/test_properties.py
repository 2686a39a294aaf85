"""Properties: shares sum to 100, tiles equal NTILE, and results do not depend on partitioning."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens import SalesTables, jobs
from ledgerlens.operators import ranking, rfm
from ledgerlens.operators.ranking import tile_bounds
from tests.conftest import rows_of


def _ntile(n: int, k: int) -> list[int]:
    """Plain NTILE: the first n mod k tiles get one extra row."""
    q, r = divmod(n, k)
    out = []
    for t in range(1, k + 1):
        out += [t] * (q + (1 if t <= r else 0))
    return out


def test_tile_bounds_match_ntile_for_small_n():
    for n in range(1, 61):
        for k in (1, 2, 3, 5, 7):
            assert [1 + sum(p > b for b in tile_bounds(n, k)) for p in range(1, n + 1)] == _ntile(n, k)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 5) | st.none(), st.integers(0, 3)), min_size=1, max_size=40))
def test_scores_equal_brute_force_ntile(spark, rows):
    # Made-up companies: recency may be NULL, frequencies repeat.
    data = [(f"n{i:03d}", rec, freq + 1, Decimal(i % 4)) for i, (rec, freq) in enumerate(rows)]
    base = spark.createDataFrame(data, "company_name string, recency int, frequency long, monetary decimal(38,4)")
    got = {r.company_name: (r.r_score, r.f_score) for r in rfm.rfm_scores(base).collect()}
    n = len(data)
    by_r = sorted(data, key=lambda d: (d[1] is not None, -(d[1] or 0), d[0]))
    by_f = sorted(data, key=lambda d: (d[2], d[0]))
    tiles = _ntile(n, 5)
    assert {d[0]: tiles[i] for i, d in enumerate(by_r)} == {k: v[0] for k, v in got.items()}
    assert {d[0]: tiles[i] for i, d in enumerate(by_f)} == {k: v[1] for k, v in got.items()}


def test_shares_sum_to_100(spark, sf001):
    for job in (jobs.customer_revenue_share, jobs.product_revenue_share, jobs.segment_revenue_share):
        total = job(spark, sf001).agg(F.sum("revenue_share")).first()[0]
        assert total == pytest.approx(100.0, abs=1e-6), job.__name__


def test_tile_sizes_differ_by_at_most_one(spark, sf001):
    scores = jobs.rfm_scores(spark, sf001).collect()
    for col in ("r_score", "f_score", "m_score"):
        sizes = Counter(r[col] for r in scores).values()
        assert max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("job", [jobs.rfm_segments, jobs.customer_top_products_all, jobs.revenue_reconciliation, jobs.segment_roster])
def test_results_do_not_depend_on_partitioning(spark, sf001, job):
    results = []
    for partitions in ("3", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append(rows_of(job(spark, sf001).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_scores_do_not_depend_on_the_number_of_pivots(spark, sf001, monkeypatch):
    base = rfm.rfm_base(SalesTables.load(spark, sf001))
    at_once = rows_of(rfm.rfm_scores(base).collect())
    monkeypatch.setattr(ranking, "PIVOT_ROWS", 200)
    assert rows_of(rfm.rfm_scores(base).collect()) == at_once
