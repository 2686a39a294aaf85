"""The whole reporting job: segments, product ranking, shipping delays and risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlens.functions.literals import literal_rows
from ledgerlens.model import SalesTables
from ledgerlens.operators import revenue, rfm, risk, shipping
from ledgerlens.plans.reports import risk_report, roster_report
from ledgerlens.session import ensure_checkpoint_dir
from ledgerlens.sources.bucketing import store_bucketed
from ledgerlens.sources.export import write_csv, write_lines
from ledgerlens.sources.landing import LAYOUTS
from ledgerlens.sources.tables import load_tables, replace_table

# Display headers of the CSV deliverables.
SEGMENT_HEADERS = {"company_name": "companyName"}
TOP_PRODUCT_HEADERS = {"product_name": "Product Name", "total_revenue": "Total Revenue"}
SHIPPING_HEADERS = {
    "ship_country": "Ship Country",
    "total_orders": "Total Orders",
    "avg_days_to_ship": "Avg Days to Ship",
    "late_shipments": "Late Shipments",
}

ARTIFACT_SCHEMA = StructType([StructField("artifact", StringType()), StructField("row_count", LongType())])


def export_segments(segments: DataFrame, path: str) -> None:
    """Write customer segments as the segments CSV deliverable."""
    write_csv(segments.select(*rfm.SEGMENT_COLUMNS), path, SEGMENT_HEADERS)


def run_reports(
    spark: SparkSession,
    t: SalesTables,
    out_dir: str,
    top_n: int = 10,
    whale_threshold: float = 10.0,
    hotspot_threshold: float = 15.0,
    order_buckets: int | None = None,
    segments: DataFrame | None = None,
) -> DataFrame:
    """Compute every analysis, write all deliverables into ``out_dir``, report what was written.

    The shared aggregates (segments, product revenue, shipping figures) are
    checkpointed once and read by every deliverable. With ``order_buckets``,
    headers and lines are first stored bucketed by order id below
    ``out_dir`` so the order joins need no shuffle. ``segments`` may be given if
    they are known already. Each deliverable is
    replaced whole, so a rerun after a stop leaves a complete set. Any
    failure raises.
    """
    ensure_checkpoint_dir(spark)
    out = out_dir.rstrip("/")
    if order_buckets:
        t = store_bucketed(spark, t, f"{out}/_bucketed", buckets=order_buckets)
    if segments is None:
        segments = rfm.customer_segments(t).checkpoint(eager=True)
    product_rev = revenue.product_revenue(t).checkpoint(eager=True)
    delays = shipping.shipping_delays(t.orders).checkpoint(eager=True)
    rates = shipping.late_rates_from_delays(delays)

    export_segments(segments, f"{out}/rfm_customer_segments.csv")
    top = revenue.top_by(product_rev, "total_revenue", "product_name", top_n)
    write_csv(top, f"{out}/top_products_revenue.csv", TOP_PRODUCT_HEADERS)
    slowest_first = delays.orderBy(F.col("avg_days_to_ship").desc_nulls_last(), F.col("ship_country").asc_nulls_first())
    write_csv(slowest_first, f"{out}/shipping_delays_by_country.csv", SHIPPING_HEADERS)

    roster = rfm.segment_roster(segments)
    write_lines(roster_report(roster), f"{out}/customer_roster_report.md", ["section", "position"])

    c_shares = risk.customer_revenue_share(segments)
    p_shares = risk.product_revenue_share(product_rev)
    c_whales = risk.whales(c_shares, whale_threshold)
    p_whales = risk.whales(p_shares, whale_threshold)
    hotspots = shipping.late_hotspots(rates, hotspot_threshold)
    briefing = risk_report(c_shares, p_shares, hotspots, c_whales, p_whales, whale_threshold, hotspot_threshold)
    write_lines(briefing, f"{out}/executive_risk_summary.md", ["section", "position"])

    n_segments = segments.count()
    counts = [
        ("rfm_customer_segments.csv", n_segments),
        ("top_products_revenue.csv", top.count()),
        ("shipping_delays_by_country.csv", delays.count()),
        ("customer_roster_report.md", n_segments),
        ("executive_risk_summary.md", c_whales.count() + p_whales.count() + hotspots.count()),
    ]
    return literal_rows(spark, ARTIFACT_SCHEMA, counts)


def delivery_to_reports(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Load delivered CSV lines into four tables below ``root``, write all reports on them there, and return the segments.

    ``tables/`` gets the loaded tables, ``load_report`` the rows loaded and
    skipped per table, and ``reports/`` the deliverables. Loading the same
    delivery again replaces the tables and gives the same rows. A table that
    fails to load stops the run before anything is reported.
    """
    ensure_checkpoint_dir(spark)
    outcome = load_tables(spark, lines, f"{root}/tables")
    replace_table(outcome, f"{root}/load_report")
    failed = [r.table_name for r in outcome.where("status <> 'loaded'").collect()]  # one row per table
    if failed:
        raise RuntimeError(f"could not load {', '.join(failed)}")
    loaded = {kind: spark.read.parquet(f"{root}/tables/{kind}") for kind in LAYOUTS}
    t = SalesTables(loaded["customers"], loaded["products"], loaded["orders"], loaded["order_details"])
    segments = rfm.customer_segments(t).checkpoint()
    run_reports(spark, t, f"{root}/reports", segments=segments)
    return segments


def segment_export_sql(segments_sql: str) -> str:
    """DuckDB statement for the segments CSV read back as text."""
    return f"""
SELECT company_name AS "companyName", CAST(recency AS VARCHAR) AS recency, CAST(frequency AS VARCHAR) AS frequency,
       CAST(monetary AS VARCHAR) AS monetary, CAST(r_score AS VARCHAR) AS r_score, CAST(f_score AS VARCHAR) AS f_score,
       CAST(m_score AS VARCHAR) AS m_score, segment
FROM ({segments_sql}) g
"""


def report_run_sql(segments_sql: str, top_products_sql: str, delays_sql: str, customer_shares_sql: str,
                   product_shares_sql: str, hotspots_sql: str) -> str:
    """DuckDB statement for the deliverables and their row counts."""
    return f"""
SELECT 'rfm_customer_segments.csv' AS artifact, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({segments_sql}) a
UNION ALL SELECT 'top_products_revenue.csv', CAST(COUNT(*) AS BIGINT) FROM ({top_products_sql}) b
UNION ALL SELECT 'shipping_delays_by_country.csv', CAST(COUNT(*) AS BIGINT) FROM ({delays_sql}) c
UNION ALL SELECT 'customer_roster_report.md', CAST(COUNT(*) AS BIGINT) FROM ({segments_sql}) d
UNION ALL SELECT 'executive_risk_summary.md', CAST(
    (SELECT COUNT(*) FROM ({customer_shares_sql}) e WHERE revenue_share >= 10.0)
  + (SELECT COUNT(*) FROM ({product_shares_sql}) f WHERE revenue_share >= 10.0)
  + (SELECT COUNT(*) FROM ({hotspots_sql}) g) AS BIGINT)
"""
