"""Every query with a stated SQL result matches DuckDB on the stored tables."""

from __future__ import annotations

import pytest

from ledgerlens import jobs
from ledgerlens.model import ACCOUNTS_SCHEMA, LANDING_SCHEMA, ORDER_LINES_SCHEMA, ORDERS_SCHEMA, PRODUCTS_SCHEMA
from ledgerlens.operators import baskets, companies, cube, facts, profiling, quality, revenue, rfm, risk, shipping, timeline
from ledgerlens.plans import pipeline, reports
from ledgerlens.sources import landing, merge
from ledgerlens.streaming import alerts, ingest
from tests.conftest import assert_same_rows

CUSTOMER_SHARES = risk.customer_share_sql(rfm.RFM_SEGMENTS_SQL)
PRODUCT_SHARES = risk.product_share_sql(revenue.PRODUCT_REVENUE_SQL)

SCHEMAS = {
    "accounts": ACCOUNTS_SCHEMA, "products": PRODUCTS_SCHEMA, "order_headers": ORDERS_SCHEMA,
    "order_lines": ORDER_LINES_SCHEMA, "landing_lines": LANDING_SCHEMA,
}

CASES = [
    (jobs.revenue_cube, cube.REVENUE_CUBE_SQL),
    (jobs.company_master, companies.COMPANY_MASTER_SQL),
    (jobs.unmatched_lines_stream, alerts.UNMATCHED_LINES_SQL),
    (jobs.dormant_customers_stream, alerts.DORMANT_CUSTOMERS_SQL),
    (jobs.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (jobs.price_before_order, timeline.PRICE_BEFORE_ORDER_SQL),
    (jobs.open_orders_by_day, timeline.OPEN_ORDERS_BY_DAY_SQL),
    (jobs.csv_rejects, landing.CSV_REJECTS_SQL),
    (jobs.csv_ingest, landing.CSV_INGEST_SQL),
    (jobs.accounts_merge, landing.ACCOUNTS_MERGE_SQL),
    (jobs.carrier_delays, shipping.CARRIER_DELAYS_SQL),
    (jobs.monthly_revenue, revenue.MONTHLY_REVENUE_SQL),
    (jobs.sales_fact, facts.SALES_FACT_SQL),
    (jobs.stockout_risk, facts.STOCKOUT_RISK_SQL),
    (jobs.cohort_retention, facts.COHORT_RETENTION_SQL),
    (jobs.load_tables, landing.LOAD_TABLES_SQL),
    (jobs.text_export, landing.TEXT_EXPORT_SQL),
    (jobs.orders_upsert, merge.ORDERS_UPSERT_SQL),
    (jobs.table_columns, profiling.TABLE_COLUMNS_SQL),
    (jobs.shipped_orders_preview, profiling.SHIPPED_ORDERS_PREVIEW_SQL),
    (jobs.column_null_counts, profiling.column_null_counts_sql({t: s.fieldNames() for t, s in SCHEMAS.items()})),
    (jobs.duplicate_rows_report, quality.duplicate_rows_sql(
        {"accounts": "customer_id", "products": "product_id", "order_headers": "order_id", "order_lines": "order_id"})),
    (jobs.segment_revenue_share, risk.segment_revenue_share_sql(rfm.RFM_SEGMENTS_SQL)),
    (jobs.segment_late_rates, shipping.segment_late_rates_sql(rfm.RFM_SEGMENTS_SQL)),
    (jobs.rfm_segment_export, pipeline.segment_export_sql(rfm.RFM_SEGMENTS_SQL)),
    (jobs.roster_report, reports.roster_report_sql(rfm.SEGMENT_ROSTER_SQL)),
    (jobs.csv_export, "SELECT * FROM accounts"),
    (jobs.table_preview, profiling.TABLE_PREVIEW_SQL),
    (jobs.table_row_counts, profiling.TABLE_ROW_COUNTS_SQL),
    (jobs.referential_integrity_report, quality.REFERENTIAL_INTEGRITY_SQL),
    (jobs.order_lines_quarantine, quality.ORDER_LINES_QUARANTINE_SQL),
    (jobs.revenue_reconciliation, quality.REVENUE_RECONCILIATION_SQL),
    (jobs.shared_company_names, quality.SHARED_COMPANY_NAMES_SQL),
    (jobs.order_date_anomalies, quality.ORDER_DATE_ANOMALIES_SQL),
    (jobs.line_revenue, revenue.LINE_REVENUE_SQL),
    (jobs.product_revenue, revenue.PRODUCT_REVENUE_SQL),
    (jobs.top_products, revenue.TOP_PRODUCTS_SQL),
    (jobs.top_customers, revenue.TOP_CUSTOMERS_SQL),
    (jobs.customer_top_products, revenue.CUSTOMER_TOP_PRODUCTS_SQL),
    (jobs.customer_top_products_all, revenue.CUSTOMER_TOP_PRODUCTS_ALL_SQL),
    (jobs.rfm_base, rfm.RFM_BASE_SQL),
    (jobs.rfm_scores, rfm.RFM_SCORES_SQL),
    (jobs.rfm_segments, rfm.RFM_SEGMENTS_SQL),
    (jobs.rfm_top_spenders, rfm.RFM_TOP_SPENDERS_SQL),
    (jobs.segment_counts, rfm.SEGMENT_COUNTS_SQL),
    (jobs.segment_profile, rfm.SEGMENT_PROFILE_SQL),
    (jobs.segment_roster, rfm.SEGMENT_ROSTER_SQL),
    (jobs.rfm_map_points, rfm.RFM_MAP_POINTS_SQL),
    (jobs.rfm_score_grid, rfm.RFM_SCORE_GRID_SQL),
    (jobs.customer_revenue_share, CUSTOMER_SHARES),
    (jobs.product_revenue_share, PRODUCT_SHARES),
    (jobs.customer_hhi, risk.hhi_sql(CUSTOMER_SHARES)),
    (jobs.product_hhi, risk.hhi_sql(PRODUCT_SHARES)),
    (jobs.customer_whales, f"SELECT * FROM ({CUSTOMER_SHARES}) s WHERE revenue_share >= 10.0"),
    (jobs.product_whales, f"SELECT * FROM ({PRODUCT_SHARES}) s WHERE revenue_share >= 10.0"),
    (jobs.shipping_delays, shipping.SHIPPING_DELAYS_SQL),
    (jobs.slowest_countries, shipping.SLOWEST_COUNTRIES_SQL),
    (jobs.late_rates, shipping.LATE_RATES_SQL),
    (jobs.late_hotspots, shipping.LATE_HOTSPOTS_SQL),
    (jobs.hotspot_late_orders, shipping.HOTSPOT_LATE_ORDERS_SQL),
    (jobs.whale_top_products, risk.whale_top_products_sql(CUSTOMER_SHARES, revenue.CUSTOMER_TOP_PRODUCTS_ALL_SQL)),
    (jobs.risk_indicators, risk.risk_indicators_sql(CUSTOMER_SHARES, PRODUCT_SHARES, shipping.LATE_HOTSPOTS_SQL)),
    (jobs.report_run, pipeline.report_run_sql(rfm.RFM_SEGMENTS_SQL, revenue.TOP_PRODUCTS_SQL, shipping.SHIPPING_DELAYS_SQL,
                                              CUSTOMER_SHARES, PRODUCT_SHARES, shipping.LATE_HOTSPOTS_SQL)),
    (jobs.orders_stream_ingest, "SELECT DISTINCT * FROM order_headers"),
    (jobs.order_lines_stream_ingest, ingest.VALID_DISTINCT_LINES_SQL),
    (jobs.shipping_delays_stream, shipping.SHIPPING_DELAYS_SQL),
    (jobs.late_hotspots_stream, shipping.LATE_HOTSPOTS_SQL),
    (jobs.product_revenue_stream, revenue.PRODUCT_REVENUE_SQL),
    (jobs.rfm_base_stream, rfm.RFM_BASE_SQL),
    (jobs.rfm_segments_stream, rfm.RFM_SEGMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_at_sf001(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


ODD_CASES = [c for c in CASES if c[0] in (
    jobs.rfm_segments, jobs.product_revenue, jobs.top_customers, jobs.shipping_delays,
    jobs.revenue_reconciliation, jobs.order_lines_quarantine, jobs.customer_top_products_all,
    jobs.referential_integrity_report, jobs.late_rates, jobs.customer_hhi, jobs.csv_rejects, jobs.load_tables,
    jobs.duplicate_rows_report, jobs.column_null_counts, jobs.roster_report, jobs.orders_upsert,
    jobs.csv_ingest, jobs.accounts_merge, jobs.products_bought_together, jobs.price_before_order, jobs.open_orders_by_day,
    jobs.revenue_cube, jobs.company_master, jobs.unmatched_lines_stream, jobs.dormant_customers_stream,
)]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
