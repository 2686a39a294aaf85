"""Base tables and analyses over time: clean sales lines, cohorts, segment changes and stock cover."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import REVENUE_TYPE, net_revenue
from ledgerlens.model import SalesTables
from ledgerlens.operators import rfm
from ledgerlens.operators.revenue import company_order_rows, header_copies, order_revenue, product_names
from ledgerlens.session import bounded_broadcast
from ledgerlens.sources.merge import latest_by_key

LINE_COLUMNS = ("order_id", "product_id", "unit_price", "quantity", "discount", "loaded_at")


def account_lookup(accounts: DataFrame) -> DataFrame:
    """``code, exact, customer_id, company_name``: accounts by their code, and by the loose code where only one has it.

    The loose code has no outer spaces and upper-case A-Z.
    """
    one = accounts.select("customer_id", "company_name").where("customer_id is not null").dropDuplicates(["customer_id"])
    exact = one.select(F.col("customer_id").alias("code"), F.lit(True).alias("exact"), "customer_id", "company_name")
    loose = one.groupBy(loose_code("customer_id").alias("code")).agg(
        F.lit(False).alias("exact"), F.count("*").alias("n"), F.min("customer_id").alias("customer_id"), F.min_by("company_name", "customer_id").alias("company_name")
    )
    return exact.union(loose.where("n = 1").drop("n"))


def loose_code(column: str):
    """A customer code without outer spaces and with a-z in upper case."""
    return F.translate(F.trim(column), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def sales_fact(t: SalesTables) -> DataFrame:
    """Every distinct order line with its order, company and product; what has no match is NULL.

    The order's latest header row counts. An account code that no account has
    exactly is matched without outer spaces and case if that leaves one account.
    """
    lines = t.lines.select(*LINE_COLUMNS).distinct()
    headers = latest_by_key(t.orders.select("order_id", "customer_id", "order_date", "ship_country", "loaded_at"), "order_id", [F.col("loaded_at")])
    lookup = account_lookup(t.accounts)
    exact = lookup.where("exact").select(F.col("code").alias("customer_code"), F.col("customer_id").alias("exact_id"), F.col("company_name").alias("exact_name"))
    loose = lookup.where("not exact").select(F.col("code").alias("loose"), F.col("customer_id").alias("loose_id"), F.col("company_name").alias("loose_name"))
    known = (
        headers.withColumnRenamed("customer_id", "customer_code").withColumn("loose", loose_code("customer_code"))
        .join(bounded_broadcast(exact), "customer_code", "left").join(bounded_broadcast(loose), "loose", "left")
    )
    matched = F.col("exact_id").isNotNull()
    orders = known.select(
        "order_id", "order_date", "ship_country", F.coalesce("exact_id", "loose_id").alias("customer_id"),
        F.when(matched, F.col("exact_name")).otherwise(F.col("loose_name")).alias("company_name"),
    )
    return lines.join(orders, "order_id", "left").join(product_names(t.products.dropDuplicates(["product_id"])), "product_id", "left").select(
        *LINE_COLUMNS, "order_date", "ship_country", "customer_id", "company_name", "product_name", net_revenue().alias("revenue")
    )


def stockout_risk(t: SalesTables, days: int = 90) -> DataFrame:
    """Per catalog product how long its stock lasts at the sales of the last ``days`` days, and their revenue."""
    last = t.orders.agg(F.max("order_date")).scalar()
    dates = latest_by_key(t.orders.select("order_id", "order_date", "loaded_at"), "order_id", [F.col("loaded_at")])
    recent = dates.where(F.col("order_date") > F.date_sub(last, days)).select("order_id")
    sold = t.lines.select(*LINE_COLUMNS).distinct().join(recent, "order_id").groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum(net_revenue()).alias("revenue")
    )
    units = F.coalesce("units", F.lit(0)).cast("bigint")
    return t.products.join(sold, "product_id", "left").select(
        "product_id", "product_name", "units_in_stock", units.alias("units_sold"),
        F.coalesce("revenue", F.lit(0)).cast(REVENUE_TYPE).alias("recent_revenue"),
        F.when(units > 0, float(days) * F.col("units_in_stock") / units).alias("days_of_cover"),
    )


def cohort_retention(t: SalesTables) -> DataFrame:
    """Per quarter of first order and quarter since: companies still ordering and what they spent."""
    dated = t.orders.where("order_date is not null")
    per_order = order_revenue(t.lines).select("order_id", "revenue")
    quarters = (
        company_order_rows(header_copies(dated), t.accounts, per_order)
        .groupBy("company_name", F.trunc("order_date", "quarter").alias("quarter")).agg(F.sum("revenue").alias("revenue"))
    )
    cohorts = quarters.groupBy("company_name").agg(F.min("quarter").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("companies"))
    first = cohorts.withColumnRenamed("company_name", "_name")
    since = F.round(F.months_between("quarter", "cohort") / 3).cast("int")
    active = (
        quarters.join(first, quarters["company_name"].eqNullSafe(first["_name"]))
        .groupBy("cohort", since.alias("quarters_since")).agg(F.count("*").alias("active_companies"), F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"))
    )
    # One row per quarter of the calendar.
    return active.join(bounded_broadcast(sizes), "cohort").select(
        "cohort", "quarters_since", "companies", "active_companies",
        (F.lit(100.0) * F.col("active_companies") / F.col("companies")).alias("retention"), "revenue",
    )


def segment_migration(t: SalesTables, from_date: date, to_date: date) -> DataFrame:
    """Companies whose segment at ``from_date`` differs from the one at ``to_date``."""
    at = lambda day: rfm.customer_segments(replace(t, orders=t.orders.where(F.col("order_date") <= F.lit(day))))
    before = at(from_date).select(F.col("company_name").alias("_name"), F.col("segment").alias("from_segment"))
    after = at(to_date).select("company_name", F.col("segment").alias("to_segment"))
    return after.join(before, F.col("company_name").eqNullSafe(F.col("_name"))).where("from_segment <> to_segment").select(
        "company_name", "from_segment", "to_segment"
    )


COHORT_RETENTION_SQL = """
WITH j AS (
  SELECT a.company_name, date_trunc('quarter', h.order_date)::DATE AS quarter, l.unit_price * l.quantity * (1 - l.discount) AS revenue
  FROM accounts a JOIN order_headers h ON a.customer_id = h.customer_id JOIN order_lines l ON l.order_id = h.order_id
  WHERE h.order_date IS NOT NULL),
c AS (SELECT company_name, MIN(quarter) AS cohort FROM j GROUP BY company_name),
s AS (SELECT cohort, COUNT(*) AS companies FROM c GROUP BY cohort)
SELECT c.cohort, CAST(date_diff('quarter', c.cohort, j.quarter) AS INTEGER) AS quarters_since, s.companies,
       COUNT(DISTINCT COALESCE('n' || j.company_name, '')) AS active_companies,
       100.0::DOUBLE * COUNT(DISTINCT COALESCE('n' || j.company_name, '')) / s.companies AS retention,
       CAST(SUM(j.revenue) AS DECIMAL(38,4)) AS revenue
FROM j JOIN c ON j.company_name IS NOT DISTINCT FROM c.company_name JOIN s ON s.cohort = c.cohort
GROUP BY 1, 2, 3
"""

SALES_FACT_SQL = """
WITH h AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM order_headers) r WHERE rn = 1),
a AS (SELECT DISTINCT ON (customer_id) customer_id, company_name, translate(trim(customer_id), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS loose FROM accounts WHERE customer_id IS NOT NULL),
u AS (SELECT loose, MIN(customer_id) AS customer_id, MIN(company_name) AS company_name FROM a GROUP BY loose HAVING COUNT(*) = 1),
p AS (SELECT DISTINCT ON (product_id) product_id, product_name FROM products)
SELECT l.*, h.order_date, h.ship_country, COALESCE(a.customer_id, u.customer_id) AS customer_id,
       CASE WHEN a.customer_id IS NOT NULL THEN a.company_name ELSE u.company_name END AS company_name, p.product_name,
       CAST(l.unit_price * l.quantity * (1 - l.discount) AS DECIMAL(38,4)) AS revenue
FROM (SELECT DISTINCT order_id, product_id, unit_price, quantity, discount, loaded_at FROM order_lines) l
LEFT JOIN h ON h.order_id = l.order_id LEFT JOIN a ON a.customer_id = h.customer_id
LEFT JOIN u ON u.loose = translate(trim(h.customer_id), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
LEFT JOIN p ON p.product_id = l.product_id
"""

STOCKOUT_RISK_SQL = f"""
SELECT p.product_id, p.product_name, p.units_in_stock, CAST(COALESCE(s.units, 0) AS BIGINT) AS units_sold,
       CAST(COALESCE(s.revenue, 0) AS DECIMAL(38,4)) AS recent_revenue,
       CASE WHEN s.units > 0 THEN 90.0::DOUBLE * p.units_in_stock / s.units END AS days_of_cover
FROM products p LEFT JOIN (
  SELECT product_id, SUM(quantity) AS units, SUM(revenue) AS revenue FROM ({SALES_FACT_SQL}) f
  WHERE order_date > (SELECT MAX(order_date) FROM order_headers) - 90 GROUP BY product_id) s ON s.product_id = p.product_id
"""
