"""Physical plans: no Python in the hot path, pushed-down filters, top-k without a full sort."""

from __future__ import annotations

from ledgerlens import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_core_queries(spark, sf001):
    for job in (jobs.rfm_segments, jobs.product_revenue, jobs.shipping_delays, jobs.customer_top_products_all,
                jobs.revenue_reconciliation, jobs.csv_ingest, jobs.column_null_counts):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_top_k_uses_take_ordered(spark, sf001):
    for job in (jobs.top_products, jobs.top_customers, jobs.slowest_countries):
        assert "TakeOrderedAndProject" in _plan(job(spark, sf001)), job.__name__


def test_company_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.customer_top_products(spark, sf001))
    assert "PushedFilters: [IsNotNull(company_name), EqualTo(company_name" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.shipping_delays(spark, sf001))
    assert "ReadSchema: struct<order_date:date,required_date:date,shipped_date:date,ship_country:string>" in plan


def test_tiles_have_no_window_over_company_rows(spark, sf001):
    from ledgerlens import SalesTables
    from ledgerlens.operators import rfm

    df = rfm.rfm_scores(rfm.rfm_base(SalesTables.load(spark, sf001)))
    assert "Window" not in _plan(df) and "Exchange" not in _plan(df)
