"""The paths taken at scale give the same results as the small-data paths."""

from __future__ import annotations

import pytest

from ledgerlens import jobs, session
from ledgerlens.operators import revenue, shipping
from tests.builders import account, day, line, order, product, tables
from tests.conftest import rows_of

JOBS = [
    jobs.rfm_segments,
    jobs.top_customers,
    jobs.customer_top_products_all,
    jobs.product_revenue,
    jobs.order_lines_quarantine,
    jobs.revenue_reconciliation,
    jobs.hotspot_late_orders,
    jobs.segment_roster,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_shuffle_joins_past_the_broadcast_bound(spark, sf001, monkeypatch, job):
    expected = rows_of(job(spark, sf001).collect())
    monkeypatch.setattr(session, "BROADCAST_ROW_LIMIT", 5)
    monkeypatch.setattr(revenue, "ACCOUNT_BROADCAST_ROWS", 5)
    monkeypatch.setattr(shipping, "HOTSPOT_BROADCAST_ROWS", 0)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = job(spark, sf001)
        got = rows_of(df.collect())
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert got == expected
    if job in (jobs.top_customers, jobs.product_revenue, jobs.customer_top_products_all):
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


def test_tasks_that_rank_purchases_follow_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(revenue, "ROWS_PER_TASK", 20, raising=False)
    monkeypatch.setattr(revenue, "ACCOUNT_BROADCAST_ROWS", 1)
    # One customer places 200 of 210 orders; one header row is stored twice.
    buyers = ["BIG"] * 200 + [f"C{i}" for i in range(10)]
    orders = [order(i, c, day(0)) for i, c in enumerate(buyers)]
    t = tables(
        spark,
        accounts=[account("BIG", "Big"), *[account(f"C{i}", f"Company {i}") for i in range(10)]],
        products=[product(1, "Tea"), product(2, "Rice")],
        orders=[*orders, orders[0]],
        lines=[line(i, p, price=f"{p}.00") for i in range(210) for p in (1, 2)],
    )
    top = revenue.top_products_per_company(t)
    assert top.rdd.getNumPartitions() == 32  # 631 headers and lines
    got = {(r.company_name, r["rank"]): (r.product_name, r.total_quantity, int(r.total_spent)) for r in top.collect()}
    expected = {("Big", 1): ("Rice", 201, 402), ("Big", 2): ("Tea", 201, 201)}
    for i in range(10):
        expected |= {(f"Company {i}", 1): ("Rice", 1, 2), (f"Company {i}", 2): ("Tea", 1, 1)}
    assert got == expected


def test_bucketed_orders_remove_shuffles_and_keep_results(spark, sf001):
    import tempfile

    from ledgerlens import SalesTables
    from ledgerlens.operators import rfm
    from ledgerlens.sources.bucketing import store_bucketed

    t = SalesTables.load(spark, sf001)
    b = store_bucketed(spark, t, tempfile.mkdtemp(prefix="bucketed-"), database="bucket_test", buckets=8)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = {}
        for label, tables in (("plain", t), ("bucketed", b)):
            df = revenue.company_totals(tables)
            df.collect()
            plans[label] = df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
        assert rows_of(rfm.rfm_base(b).collect()) == rows_of(rfm.rfm_base(t).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert plans["bucketed"] < plans["plain"]
