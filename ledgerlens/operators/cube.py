"""Revenue, orders and companies at every level of quarter, destination and category."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import REVENUE_TYPE
from ledgerlens.model import SalesTables
from ledgerlens.operators.facts import SALES_FACT_SQL, sales_fact
from ledgerlens.session import bounded_broadcast

DIMENSIONS = ("quarter", "ship_country", "category_id")
# The dimensions of each subtotal and the others, in orders of which three sorts serve all seven.
_SUBTOTALS = [
    (order[:size], order[size:])
    for order in (DIMENSIONS[i:] + DIMENSIONS[:i] for i in range(3))
    for size in ((0, 1, 2) if order == DIMENSIONS else (1, 2))
]


def _companies(kept: tuple[str, ...]) -> str:
    """Name of the column that counts companies once in each group of the dimensions ``kept``."""
    return "_".join(("companies", *kept))


def revenue_cube(t: SalesTables) -> DataFrame:
    """``grouped_by``, the three dimensions, ``revenue, orders, companies`` for each of the eight groupings.

    ``grouped_by`` names the dimensions of a row; the others are NULL in it. An
    order or company found in several groups counts once in their subtotal.

    An order has one quarter and one destination but may hold several categories.
    So lines are first reduced to one row per order and category, of which one is
    marked to stand for the whole order. Likewise one of a company's cells is marked
    in each group of a subtotal. Orders and companies are then counted by sums, and
    only one row per combination of the dimensions goes through the eight groupings.
    """
    categories = t.products.groupBy("product_id").agg(F.min("category_id").alias("category_id"))
    lines = sales_fact(t).join(bounded_broadcast(categories), "product_id", "left")
    per_order = lines.groupBy(
        "order_id", F.trunc("order_date", "quarter").alias("quarter"), "ship_country", "company_name", "category_id"
    ).agg(F.sum("revenue").alias("revenue"))
    in_order = Window.partitionBy("order_id").orderBy("category_id")
    cells = (
        per_order.withColumn("stands_for_order", (F.row_number().over(in_order) == 1).cast("int"))
        .groupBy(*DIMENSIONS, "company_name")
        .agg(F.sum("revenue").alias("revenue"), F.count("order_id").alias("in_category"), F.sum("stands_for_order").alias("orders"))
    )
    # A company's cells are at most all combinations of the dimensions.
    marked = cells.repartition("company_name").withColumns({
        _companies(kept): (F.col("company_name").isNotNull() & (F.row_number().over(Window.partitionBy("company_name", *kept).orderBy(*rest)) == 1)).cast("int")
        for kept, rest in _SUBTOTALS
    })
    counted = [_companies(kept) for kept, _ in _SUBTOTALS]
    groups = marked.groupBy(*DIMENSIONS).agg(
        *[F.sum(c).alias(c) for c in ("revenue", "in_category", "orders", *counted)], F.count("company_name").alias(_companies(DIMENSIONS))
    )
    names = [F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS]
    within = lambda kept: reduce(lambda a, b: a & b, [F.grouping(d) == int(d not in kept) for d in DIMENSIONS])
    return (
        groups.cube(*DIMENSIONS)
        .agg(
            F.concat_ws(",", *names).alias("grouped_by"), F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
            F.when(F.grouping("category_id") == 0, F.sum("in_category")).otherwise(F.sum("orders")).alias("orders"),
            F.coalesce(*[F.when(within(kept), F.sum(_companies(kept))) for kept in (DIMENSIONS, *[k for k, _ in _SUBTOTALS])]).alias("companies"),
        )
        .select("grouped_by", *DIMENSIONS, "revenue", "orders", "companies")
    )


REVENUE_CUBE_SQL = f"""
WITH f AS (
  SELECT s.*, date_trunc('quarter', order_date)::DATE AS quarter, c.category_id FROM ({SALES_FACT_SQL}) s
  LEFT JOIN (SELECT product_id, MIN(category_id) AS category_id FROM products GROUP BY product_id) c ON c.product_id = s.product_id)
SELECT concat_ws(',', CASE WHEN GROUPING(quarter) = 0 THEN 'quarter' END, CASE WHEN GROUPING(ship_country) = 0 THEN 'ship_country' END,
                 CASE WHEN GROUPING(category_id) = 0 THEN 'category_id' END) AS grouped_by,
       quarter, ship_country, category_id, CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue,
       COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT company_name) AS companies
FROM f GROUP BY CUBE (quarter, ship_country, category_id)
"""
