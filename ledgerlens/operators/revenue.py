"""Revenue measures and rankings.

Net line revenue is ``unit_price * quantity * (1 - discount)``, exact in
decimal. Line-level work is aggregated as early as the grouping allows
(per order, per product) so the joins above it run on order or product
scale instead of line scale, and hot products or accounts are combined
map-side before any shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import REVENUE_TYPE, net_revenue
from ledgerlens.model import SalesTables
from ledgerlens.session import bounded_broadcast

# Accounts (id and name only, well under 100 bytes a row) up to this many rows are broadcast.
ACCOUNT_BROADCAST_ROWS = 1_000_000

# Headers and lines that one task joins and sums when every company's purchases are ranked.
ROWS_PER_TASK = 500_000


def line_revenue(lines: DataFrame) -> DataFrame:
    """Every order line with its exact net ``revenue`` (DECIMAL(38,4))."""
    return lines.withColumn("revenue", net_revenue())


def order_revenue(lines: DataFrame) -> DataFrame:
    """Per ``order_id``: summed line ``revenue`` (NULL if no line has one) and line count."""
    return lines.groupBy("order_id").agg(
        F.sum(net_revenue()).cast(REVENUE_TYPE).alias("revenue"),
        F.count(F.lit(1)).alias("line_count"),
    )


def account_names(accounts: DataFrame) -> DataFrame:
    """``customer_id, company_name`` of the accounts, broadcast when the size check allows."""
    return bounded_broadcast(accounts.select("customer_id", "company_name"), ACCOUNT_BROADCAST_ROWS)


def product_names(products: DataFrame) -> DataFrame:
    """``product_id, product_name`` of the catalog, broadcast when the size check allows."""
    return bounded_broadcast(products.select("product_id", "product_name"))


def header_copies(orders: DataFrame, cols: tuple[str, ...] = ("order_id", "customer_id", "order_date")) -> DataFrame:
    """Distinct header projections with ``copies``, the stored rows each stands for.

    Repeated header rows are collapsed map-side, so even a group of copies
    holding a large share of all rows becomes one row before any join;
    weighting by ``copies`` keeps every stored row counting.
    """
    return orders.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def company_order_rows(headers: DataFrame, accounts: DataFrame, per_order: DataFrame) -> DataFrame:
    """Header rows joined to their account and to their order's line totals.

    ``headers`` holds ``order_id, customer_id, order_date`` per stored header
    row (or per distinct header with a ``copies`` count) and ``per_order``
    holds ``order_id, revenue`` for orders with lines.
    One row per header row whose ``customer_id`` matches an account exactly
    and whose order has lines. Summing ``revenue`` over these rows equals
    summing line revenue over the line-level inner join, since every header
    copy joins every line.
    """
    with_account = headers.join(account_names(accounts), "customer_id")
    joined = with_account.join(per_order, "order_id")
    # A ``copies`` column, when present, stands for that many identical header rows.
    weighted = F.col("revenue") * F.col("copies") if "copies" in headers.columns else F.col("revenue")
    return joined.select("company_name", "order_id", "order_date", weighted.alias("revenue"))


def company_totals_from(headers: DataFrame, accounts: DataFrame, per_order: DataFrame) -> DataFrame:
    """Per company name: last order date, distinct orders and exact net spend.

    Two-level aggregation: first per (company, order), then per company, so
    the distinct count needs no expand and a hot account is combined
    map-side.
    """
    per_company_order = company_order_rows(headers, accounts, per_order).groupBy("company_name", "order_id").agg(
        F.max("order_date").alias("last_order"),
        F.sum("revenue").alias("revenue"),
    )
    return per_company_order.groupBy("company_name").agg(
        F.max("last_order").alias("last_order"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("monetary"),
    )


def company_totals(t: SalesTables) -> DataFrame:
    """``company_totals_from`` over the stored tables."""
    return company_totals_from(header_copies(t.orders), t.accounts, order_revenue(t.lines).select("order_id", "revenue"))


def product_revenue(t: SalesTables) -> DataFrame:
    """Exact net revenue per product name, over lines whose product is in the catalog.

    Lines are summed per ``product_id`` first (map-side, so a hot product is
    one partial row per task), then joined to the catalog and regrouped by
    name; ids sharing a name merge.
    """
    per_product = t.lines.groupBy("product_id").agg(F.sum(net_revenue()).alias("revenue"))
    named = per_product.join(product_names(t.products), "product_id")
    return named.groupBy("product_name").agg(F.sum("revenue").cast(REVENUE_TYPE).alias("total_revenue"))


def top_by(df: DataFrame, value: str, name: str, n: int) -> DataFrame:
    """The ``n`` rows with the largest ``value`` (NULL last), ties by ``name`` (NULL first)."""
    return df.orderBy(F.col(value).desc_nulls_last(), F.col(name).asc_nulls_first()).limit(n)


def top_products(t: SalesTables, n: int = 10) -> DataFrame:
    """The ``n`` product names with the most net revenue."""
    return top_by(product_revenue(t), "total_revenue", "product_name", n)


def top_customers(t: SalesTables, n: int = 10) -> DataFrame:
    """The ``n`` companies with the most net spend, with their distinct order counts."""
    totals = company_totals(t).select(
        "company_name",
        F.col("frequency").alias("total_orders"),
        F.col("monetary").alias("total_spent"),
    )
    return top_by(totals, "total_spent", "company_name", n)


def weighted_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Order lines with the columns of the header they join.

    ``headers`` holds distinct headers with their ``copies``. ``quantity`` and
    ``revenue`` are weighted by them, as if every stored header row had joined
    every line.
    """
    measured = lines.select("order_id", "product_id", "quantity", net_revenue().alias("revenue"))
    carried = [c for c in headers.columns if c not in ("order_id", "copies")]
    return measured.join(headers, "order_id").select(
        *carried,
        "product_id",
        (F.col("quantity") * F.col("copies")).alias("quantity"),
        (F.col("revenue") * F.col("copies")).alias("revenue"),
    )


def company_product_lines(t: SalesTables, accounts: DataFrame) -> DataFrame:
    """Order lines of a few chosen ``accounts``, with the accounts' columns and the product name."""
    # Only the chosen accounts' headers are grouped and shuffled.
    chosen = t.orders.select("order_id", "customer_id").join(bounded_broadcast(accounts, ACCOUNT_BROADCAST_ROWS), "customer_id")
    headers = header_copies(chosen, ("order_id", *accounts.columns))
    return weighted_lines(t.lines, headers).join(product_names(t.products), "product_id").drop("customer_id", "product_id")


def customer_top_products(t: SalesTables, company: str, n: int = 5) -> DataFrame:
    """For one company name (all its account ids), its ``n`` products with the most spend."""
    accounts = t.accounts.where(F.col("company_name") == F.lit(company)).select("customer_id", "company_name")
    grouped = company_product_lines(t, accounts).groupBy("product_name").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity_bought"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("total_spent_on_product"),
    )
    return top_by(grouped, "total_spent_on_product", "product_name", n)


def company_product_spend(t: SalesTables) -> DataFrame:
    """Per (company name, product name): units bought and exact spend.

    Lines are summed per customer and product before the accounts are joined.
    A customer with a large share of all orders then brings one row per
    product to that join, not all its orders to one task. The number of tasks
    follows the number of rows, so a task needs no more memory on larger tables.
    """
    rows = t.orders.count() + t.lines.count()
    tasks = max(t.lines.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))
    headers = header_copies(t.orders.select("order_id", "customer_id").repartition(tasks, "order_id"), ("order_id", "customer_id"))
    bought = weighted_lines(t.lines.repartition(tasks, "order_id"), headers)
    per_customer = bought.repartition(tasks, "customer_id", "product_id").groupBy("customer_id", "product_id").agg(
        F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue")
    )
    named = (
        per_customer.join(product_names(t.products), "product_id")
        .repartition(tasks, "customer_id")
        .join(account_names(t.accounts), "customer_id")
    )
    return named.repartition(tasks, "company_name").groupBy("company_name", "product_name").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("total_spent"),
    )


def top_products_per_company(t: SalesTables, n: int = 5) -> DataFrame:
    """For every company, its ``n`` products with the most spend, ranked 1..n.

    The window is partitioned by company over already aggregated rows, so a
    partition holds at most one row per product name however many orders
    the company placed.
    """
    w = Window.partitionBy("company_name").orderBy(
        F.col("total_spent").desc_nulls_last(), F.col("product_name").asc_nulls_first()
    )
    ranked = company_product_spend(t).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select(
        "company_name", "rank", "product_name", "total_quantity", "total_spent"
    )


# DuckDB statements stating what the revenue queries return, over the stored tables.
LINE_REVENUE_SQL = """
SELECT order_id, product_id, unit_price, quantity, discount, loaded_at,
       CAST(unit_price * quantity * (1 - discount) AS DECIMAL(38,4)) AS revenue
FROM order_lines
"""

PRODUCT_REVENUE_SQL = """
SELECT p.product_name,
       CAST(SUM(l.unit_price * l.quantity * (1 - l.discount)) AS DECIMAL(38,4)) AS total_revenue
FROM order_lines l JOIN products p ON l.product_id = p.product_id
GROUP BY p.product_name
"""

TOP_PRODUCTS_SQL = f"""
SELECT * FROM ({PRODUCT_REVENUE_SQL}) r
ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS FIRST
LIMIT 10
"""

COMPANY_LINES_SQL = """
SELECT a.company_name, h.order_id, h.order_date, l.product_id, l.quantity,
       l.unit_price * l.quantity * (1 - l.discount) AS revenue
FROM accounts a
JOIN order_headers h ON a.customer_id = h.customer_id
JOIN order_lines l ON l.order_id = h.order_id
"""

TOP_CUSTOMERS_SQL = f"""
SELECT company_name, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(SUM(revenue) AS DECIMAL(38,4)) AS total_spent
FROM ({COMPANY_LINES_SQL}) j
GROUP BY company_name
ORDER BY total_spent DESC NULLS LAST, company_name ASC NULLS FIRST
LIMIT 10
"""

CUSTOMER_TOP_PRODUCTS_SQL = f"""
SELECT p.product_name, CAST(SUM(j.quantity) AS BIGINT) AS total_quantity_bought,
       CAST(SUM(j.revenue) AS DECIMAL(38,4)) AS total_spent_on_product
FROM ({COMPANY_LINES_SQL}) j JOIN products p ON j.product_id = p.product_id
WHERE j.company_name = 'Brandvik Großhandel AG'
GROUP BY p.product_name
ORDER BY total_spent_on_product DESC NULLS LAST, p.product_name ASC NULLS FIRST
LIMIT 5
"""

COMPANY_PRODUCT_SPEND_SQL = f"""
SELECT j.company_name, p.product_name, CAST(SUM(j.quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(j.revenue) AS DECIMAL(38,4)) AS total_spent
FROM ({COMPANY_LINES_SQL}) j JOIN products p ON j.product_id = p.product_id
GROUP BY j.company_name, p.product_name
"""

CUSTOMER_TOP_PRODUCTS_ALL_SQL = f"""
SELECT company_name, rank, product_name, total_quantity, total_spent FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY company_name
         ORDER BY total_spent DESC NULLS LAST, product_name ASC NULLS FIRST) AS INTEGER) AS rank
  FROM ({COMPANY_PRODUCT_SPEND_SQL}) s) r
WHERE rank <= 5
"""


def monthly_revenue(t: SalesTables) -> DataFrame:
    """Per calendar month of the order date: distinct orders and exact net revenue of their lines.

    An order counts once in a month, however often its header row is stored.
    Orders without an order date form the NULL month.
    """
    headers = t.orders.select("order_id", F.trunc("order_date", "month").alias("month")).distinct()
    per_order = headers.join(order_revenue(t.lines).select("order_id", "revenue"), "order_id")
    return per_order.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
    )


MONTHLY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', h.order_date) AS DATE) AS month, CAST(COUNT(DISTINCT h.order_id) AS BIGINT) AS orders,
       CAST(SUM(l.unit_price * l.quantity * (1 - l.discount)) AS DECIMAL(38,4)) AS revenue
FROM (SELECT DISTINCT order_id, date_trunc('month', order_date) AS order_date FROM order_headers) h
JOIN order_lines l ON l.order_id = h.order_id
GROUP BY 1
"""
