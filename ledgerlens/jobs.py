"""Ready-to-run jobs: each reads the tables stored in a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
tables as ``<name>.parquet``. Jobs that write deliverables or tables write
to a fresh folder below the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.money import round_cents
from ledgerlens.model import SalesTables, read_table
from ledgerlens.operators import approx, baskets, companies, cube, demand, facts, late_risk, profiling, quality, reorders, revenue, rfm, risk, shipping, timeline
from ledgerlens.plans import pipeline, reports
from ledgerlens.session import ensure_checkpoint_dir, new_work_path
from ledgerlens.sources import export, landing, merge
from ledgerlens.sources.tables import load_tables as load_delivered_tables
from ledgerlens.streaming import aggregates, alerts, ingest
from ledgerlens.streaming import sources as stream_sources

# Company whose purchases the drill-down jobs show, and the accounts the map flags.
DRILLDOWN_COMPANY = "Brandvik Großhandel AG"
MAP_HIGHLIGHT = (DRILLDOWN_COMPANY,)
WHALE_THRESHOLD = 10.0
HOTSPOT_THRESHOLD = 15.0

# Stored tables the profiling jobs cover.
PROFILED_TABLES = ("accounts", "products", "order_headers", "order_lines", "landing_lines")
SALES_TABLES = ("accounts", "products", "order_headers", "order_lines")


def _tables(spark: SparkSession, tables_dir: str) -> SalesTables:
    return SalesTables.load(spark, tables_dir)


def _named(spark: SparkSession, tables_dir: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    return {n: read_table(spark, tables_dir, n) for n in names}


def _segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.customer_segments(_tables(spark, tables_dir))


# --- RFM -----------------------------------------------------------------


def rfm_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and exact spend per company."""
    return rfm.rfm_base(_tables(spark, tables_dir))


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM scores 1..5 per company."""
    t = _tables(spark, tables_dir)
    return rfm.rfm_scores(rfm.rfm_base(t))


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM scores and segment label per company."""
    return _segments(spark, tables_dir)


def rfm_top_spenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten segmented companies with the highest rounded spend."""
    return rfm.rfm_top_spenders(_segments(spark, tables_dir))


def segment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies per segment."""
    return rfm.segment_counts(_segments(spark, tables_dir))


def segment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean recency, frequency and spend per segment."""
    return rfm.segment_profile(_segments(spark, tables_dir))


def segment_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment members by descending spend, with segment sizes."""
    t = _tables(spark, tables_dir)
    return rfm.segment_roster(rfm.customer_segments(t))


def rfm_map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data behind the spend-against-recency map."""
    return rfm.rfm_map_points(_segments(spark, tables_dir), MAP_HIGHLIGHT)


def rfm_score_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies per score triple with the triple's segment."""
    return rfm.rfm_score_grid(_segments(spark, tables_dir))


# --- Revenue -------------------------------------------------------------


def line_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line with its exact net revenue."""
    return revenue.line_revenue(read_table(spark, tables_dir, "order_lines"))


def product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue per product name."""
    return revenue.product_revenue(_tables(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten product names with the most revenue."""
    return revenue.top_products(_tables(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten companies with the most spend."""
    return revenue.top_customers(_tables(spark, tables_dir))


def customer_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drill-down company's five products with the most spend."""
    return revenue.customer_top_products(_tables(spark, tables_dir), DRILLDOWN_COMPANY)


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and net revenue per calendar month."""
    return revenue.monthly_revenue(_tables(spark, tables_dir))


def customer_top_products_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every company's five products with the most spend."""
    return revenue.top_products_per_company(_tables(spark, tables_dir))


def sales_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean base table of sales lines and return it."""
    path = new_work_path(spark, "sales-fact")
    facts.sales_fact(_tables(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def stockout_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each product's stock lasts, and the revenue at risk."""
    return facts.stockout_risk(_tables(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies still ordering, and their spend, per quarter since their first order."""
    return facts.cohort_retention(_tables(spark, tables_dir))


def segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies whose segment changed over the year 2025."""
    return facts.segment_migration(_tables(spark, tables_dir), date(2024, 12, 31), date(2025, 12, 31))


# --- Shipping ------------------------------------------------------------


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_headers")


def shipping_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipped orders, mean days to ship and late shipments per destination."""
    return shipping.shipping_delays(_orders(spark, tables_dir))


def slowest_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten slowest destinations."""
    return shipping.slowest_countries(shipping.shipping_delays(_orders(spark, tables_dir)))


def late_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-shipment percentage per destination."""
    return shipping.late_rates(_orders(spark, tables_dir))


def late_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destinations with a late rate of 15% or more."""
    return shipping.late_hotspots(shipping.late_rates(_orders(spark, tables_dir)), HOTSPOT_THRESHOLD)


def hotspot_late_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late orders bound for hotspot destinations, for follow-up."""
    return shipping.hotspot_late_orders(_orders(spark, tables_dir), HOTSPOT_THRESHOLD)


def segment_late_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-shipment rate per customer segment."""
    t = _tables(spark, tables_dir)
    return shipping.segment_late_rates(t, rfm.customer_segments(t))


def carrier_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipping delays and late rate per carrier."""
    return shipping.carrier_delays(_orders(spark, tables_dir))


def delay_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile days to ship per destination."""
    return shipping.delay_quantiles_approx(_orders(spark, tables_dir))


# --- Risk ----------------------------------------------------------------


def _customer_shares(t: SalesTables) -> DataFrame:
    spend = rfm.rfm_base(t).select("company_name", round_cents("monetary").alias("monetary"))
    return risk.customer_revenue_share(spend)


def _product_shares(t: SalesTables) -> DataFrame:
    return risk.product_revenue_share(revenue.product_revenue(t))


def customer_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's share of all company spend."""
    return _customer_shares(_tables(spark, tables_dir))


def product_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product name's share of all product revenue."""
    return _product_shares(_tables(spark, tables_dir))


def customer_hhi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concentration index of company spend, with its band."""
    return risk.hhi(_customer_shares(_tables(spark, tables_dir)))


def product_hhi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concentration index of product revenue, with its band."""
    return risk.hhi(_product_shares(_tables(spark, tables_dir)))


def customer_whales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies holding 10% or more of spend."""
    return risk.whales(_customer_shares(_tables(spark, tables_dir)), WHALE_THRESHOLD)


def product_whales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names holding 10% or more of revenue."""
    return risk.whales(_product_shares(_tables(spark, tables_dir)), WHALE_THRESHOLD)


def segment_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each segment's company count and share of spend."""
    return risk.segment_revenue_share(_segments(spark, tables_dir))


def whale_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five products of each company holding 10% or more of spend."""
    t = _tables(spark, tables_dir)
    return risk.whale_top_products(t, _customer_shares(t), WHALE_THRESHOLD)


def risk_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline risk figures in one row."""
    t = _tables(spark, tables_dir)
    return risk.risk_indicators(
        spark, _customer_shares(t), _product_shares(t), shipping.late_rates(t.orders),
        WHALE_THRESHOLD, HOTSPOT_THRESHOLD,
    )


# --- Profiling and quality -----------------------------------------------


def table_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of each table with their types."""
    return profiling.table_columns(spark, _named(spark, tables_dir, PROFILED_TABLES))


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five products with the smallest ids, id and name only."""
    products = read_table(spark, tables_dir, "products")
    return profiling.preview(products, ["product_id", "product_name"], 5, ["product_id"])


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows per table."""
    return profiling.row_counts(_named(spark, tables_dir, PROFILED_TABLES))


def shipped_orders_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five shipped orders by id."""
    return profiling.shipped_orders_preview(_orders(spark, tables_dir))


def column_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values of every column of every table."""
    return profiling.column_null_counts(_named(spark, tables_dir, PROFILED_TABLES))


def referential_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and dangling references per link between the sales tables."""
    return quality.referential_integrity(_tables(spark, tables_dir))


def duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows and repeated keys per sales table."""
    return quality.duplicate_rows(_named(spark, tables_dir, SALES_TABLES))


def order_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split order lines into clean and quarantined tables in one pass; return the quarantine."""
    root = new_work_path(spark, "order-lines")
    quality.write_split_order_lines(_tables(spark, tables_dir), root)
    return quality.read_split_order_lines(spark, root, "quarantine")


def order_date_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header rows with missing or contradictory dates."""
    return quality.order_date_anomalies(_orders(spark, tables_dir))


def shared_company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company names held by several account ids."""
    return quality.shared_company_names(read_table(spark, tables_dir, "accounts"))


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line revenue split by which joins it survives."""
    return quality.revenue_reconciliation(_tables(spark, tables_dir))


# --- Deliveries, tables and exports --------------------------------------


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_lines")


def csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered order-detail files read leniently into typed lines."""
    return landing.parse_delivered(_landing(spark, tables_dir), landing.ORDER_DETAILS)


def csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines skipped for carrying too many fields."""
    return landing.rejected_lines(_landing(spark, tables_dir))


def load_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every delivered file kind into its table; one outcome row per table."""
    return load_delivered_tables(spark, _landing(spark, tables_dir), new_work_path(spark, "loaded"))


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write accounts as CSV and read the files back as text columns."""
    path = new_work_path(spark, "accounts-csv")
    export.write_csv(read_table(spark, tables_dir, "accounts"), path)
    return export.read_csv_text(spark, path)


def text_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the delivered catalog file's lines as text, in order, and read them back."""
    lines = _landing(spark, tables_dir).where(F.col("file_name") == "products.csv")
    path = new_work_path(spark, "products-text")
    export.write_lines(lines, path, ["line_no"])
    return export.read_lines(spark, path)


def orders_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge order headers into a current-orders table, latest arrival winning.

    Arrivals are appended by date of ``loaded_at``; the latest row per order is
    picked when the table is read, so a merge never rewrites what is there.
    """
    orders = _orders(spark, tables_dir)
    table = merge.LatestTable(spark, new_work_path(spark, "current-orders"), orders.schema, "order_id", "loaded_at")
    table.merge(orders)
    return table.current()


def accounts_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge delivered customer records into the accounts by customer id."""
    accounts = read_table(spark, tables_dir, "accounts")
    delivered = landing.parse_delivered(_landing(spark, tables_dir), landing.CUSTOMERS).where(
        F.col("customer_id").isNotNull()
    )
    table = merge.VersionedTable(spark, new_work_path(spark, "accounts"))
    table.commit(accounts)
    table.commit(merge.merge_by_priority(table.current(), delivered, "customer_id", ["file_name", "line_no"]))
    return table.current()


# --- Reports -------------------------------------------------------------


def _write_report(spark: SparkSession, lines: DataFrame, name: str) -> DataFrame:
    """Materialize report lines once, write them as ordered text, and return them."""
    ensure_checkpoint_dir(spark)
    stored = lines.checkpoint(eager=True)
    export.write_lines(stored, new_work_path(spark, name), ["section", "position"])
    return stored


def rfm_segment_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write customer segments as the segments CSV and read it back as text."""
    path = new_work_path(spark, "segments-csv")
    pipeline.export_segments(_segments(spark, tables_dir), path)
    return export.read_csv_text(spark, path)


def roster_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markdown customer roster, written as text and returned as ordered lines."""
    t = _tables(spark, tables_dir)
    lines = reports.roster_report(rfm.segment_roster(rfm.customer_segments(t)))
    return _write_report(spark, lines, "roster-md")


def risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markdown risk briefing, written as text and returned as ordered lines."""
    t = _tables(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    segments = rfm.customer_segments(t).checkpoint(eager=True)
    c_shares = risk.customer_revenue_share(segments)
    p_shares = risk.product_revenue_share(revenue.product_revenue(t).checkpoint(eager=True))
    hotspots = shipping.late_hotspots(shipping.late_rates(t.orders), HOTSPOT_THRESHOLD)
    lines = reports.risk_report(
        c_shares, p_shares, hotspots,
        risk.whales(c_shares, WHALE_THRESHOLD), risk.whales(p_shares, WHALE_THRESHOLD),
        WHALE_THRESHOLD, HOTSPOT_THRESHOLD,
    )
    return _write_report(spark, lines, "risk-md")


def report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole reporting job into a fresh folder; one row per deliverable."""
    return pipeline.run_reports(spark, _tables(spark, tables_dir), new_work_path(spark, "reports"))


def delivery_to_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load a raw CSV delivery into its four tables, report on them alone, and return the customer segments."""
    return pipeline.delivery_to_reports(spark, read_table(spark, tables_dir, "landing_lines"), new_work_path(spark, "delivery"))


# --- Orders over time, and products together -----------------------------


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that orders hold together, with how much more often than chance."""
    return baskets.products_bought_together(_tables(spark, tables_dir))


def price_before_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line beside the last price of its product on an earlier day."""
    return timeline.price_before_order(_tables(spark, tables_dir))


def revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and companies by quarter, destination and category, with every subtotal."""
    return cube.revenue_cube(_tables(spark, tables_dir))


def company_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One id and name for the accounts of each company, however its name was typed."""
    return companies.company_master(read_table(spark, tables_dir, "accounts"))


def open_orders_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, open and overdue orders of every day."""
    return timeline.open_orders_by_day(read_table(spark, tables_dir, "order_headers"))


def late_order_risk(spark: SparkSession, tables_dir: str, first_day: date = date(2025, 1, 1)) -> DataFrame:
    """Probability of late shipment for orders since ``first_day``, learned from earlier ones."""
    return late_risk.late_order_risk(read_table(spark, tables_dir, "order_headers"), first_day)


def demand_forecast(spark: SparkSession, tables_dir: str, first_day: date = date(2025, 10, 1)) -> DataFrame:
    """Units that each product is expected to sell in the quarter from ``first_day``, beside those it sold."""
    return demand.demand_forecast(_tables(spark, tables_dir), first_day)


def reorder_likelihood(spark: SparkSession, tables_dir: str, first_day: date = date(2025, 7, 1)) -> DataFrame:
    """Probability that each company orders again within half a year from ``first_day``."""
    return reorders.reorder_likelihood(_tables(spark, tables_dir), first_day)


# --- Streams -------------------------------------------------------------


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    schema = read_table(spark, tables_dir, name).schema
    return stream_sources.stream_table(spark, tables_dir, name, schema)


def orders_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream order headers into a table, each distinct row once; return the table."""
    root = new_work_path(spark, "orders-stream")
    ingest.ingest_orders(_stream(spark, tables_dir, "order_headers"), f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/table")


def order_lines_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream order lines: valid distinct lines to a table, invalid ones to quarantine."""
    root = new_work_path(spark, "lines-stream")
    queries = ingest.ingest_order_lines(
        _stream(spark, tables_dir, "order_lines"), f"{root}/table", f"{root}/quarantine", f"{root}/checkpoint"
    )
    for q in queries:
        q.awaitTermination()
    return spark.read.parquet(f"{root}/table")


def _shipping_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_path(spark, "shipping-stream")
    aggregates.maintain_shipping_counts(
        _stream(spark, tables_dir, "order_headers"), f"{root}/result", f"{root}/checkpoint"
    ).awaitTermination()
    return aggregates.read_result(spark, f"{root}/result")


def shipping_delays_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-destination shipping delays kept current by a stream over order headers."""
    return aggregates.shipping_delays_view(_shipping_counts_stream(spark, tables_dir))


def late_hotspots_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hotspot set kept current by a stream over order headers."""
    return aggregates.late_hotspots_view(_shipping_counts_stream(spark, tables_dir), HOTSPOT_THRESHOLD)


def product_revenue_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue per product name kept current by a stream over order lines."""
    root = new_work_path(spark, "product-stream")
    aggregates.maintain_product_revenue(
        _stream(spark, tables_dir, "order_lines"), read_table(spark, tables_dir, "products"),
        f"{root}/result", f"{root}/checkpoint",
    ).awaitTermination()
    return aggregates.read_result(spark, f"{root}/result")


def _rfm_stream(spark: SparkSession, tables_dir: str, refresh) -> DataFrame:
    root = new_work_path(spark, "rfm-stream")
    aggregates.maintain_rfm(
        _stream(spark, tables_dir, "order_headers"), _stream(spark, tables_dir, "order_lines"),
        read_table(spark, tables_dir, "accounts"),
        f"{root}/orders", f"{root}/result", f"{root}/checkpoint", refresh,
    ).awaitTermination()
    return aggregates.read_result(spark, f"{root}/result")


def rfm_base_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM base kept current by streams over order headers and lines."""
    return _rfm_stream(spark, tables_dir, aggregates.rfm_base_from_orders)


def rfm_segments_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer segments kept current by streams over order headers and lines."""
    return _rfm_stream(spark, tables_dir, aggregates.rfm_segments_from_orders)


def unmatched_lines_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose order header didn't arrive within 30 days, found while both tables stream in."""
    root = new_work_path(spark, "unmatched-lines")
    lines, headers = _stream(spark, tables_dir, "order_lines"), _stream(spark, tables_dir, "order_headers")
    alerts.report_unmatched_lines(lines, headers, root, f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(lines.schema).parquet(f"{root}/unmatched")


def dormant_customers_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers silent for over 180 days, and their return, kept current by a stream over order headers."""
    root = new_work_path(spark, "silences")
    alerts.maintain_silences(_stream(spark, tables_dir, "order_headers"), root, f"{root}/checkpoint").awaitTermination()
    return aggregates.read_result(spark, f"{root}/silences")


# --- Approximate ---------------------------------------------------------


def rfm_scores_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer segments from sampled quintile cut points."""
    return approx.rfm_scores_approx(_tables(spark, tables_dir))


def company_frequency_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct order count per company."""
    return approx.company_frequency_approx(_tables(spark, tables_dir))
