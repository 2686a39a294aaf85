"""Revenue concentration risk: shares, Herfindahl-Hirschman index and whales.

Shares are percentages of an exact decimal total, computed in double. The
total is an uncorrelated scalar subquery, evaluated once and shipped to
every task, so no join is needed to attach it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import REVENUE_TYPE, SPEND_TYPE
from ledgerlens.model import SalesTables
from ledgerlens.operators import shipping
from ledgerlens.operators.revenue import account_names, company_product_lines
from ledgerlens.session import bounded_broadcast

HIGH_BAND = "HIGH CONCENTRATION"
MODERATE_BAND = "MODERATE CONCENTRATION"
HEALTHY_BAND = "HEALTHY DIVERSIFICATION"


def share_of_total(value: Column, total: Column, scale: int = 0) -> Column:
    """``100 * value / total`` as DOUBLE; NULL for a NULL value or a zero or NULL total.

    Both are turned into whole units of a decimal with ``scale`` places first.
    Whole numbers are exact in double, so a share of exactly 10% comes out as 10.0.
    """
    units = lambda amount: F.round(amount.cast("double") * float(10**scale))
    return F.try_divide(F.lit(100.0) * units(value), F.nullif(units(total), F.lit(0.0)))


def revenue_share(df: DataFrame, value_col: str) -> DataFrame:
    """``df`` with ``revenue_share``: each row's percentage of the column total."""
    total = df.agg(F.sum(value_col)).scalar()
    scale = getattr(df.schema[value_col].dataType, "scale", 0)
    return df.withColumn("revenue_share", share_of_total(F.col(value_col), total, scale))


def band_of(hhi: Column, moderate: float = 1500.0, high: float = 2500.0) -> Column:
    """Concentration band; both bounds exclusive."""
    return (
        F.when(hhi > F.lit(high), F.lit(HIGH_BAND))
        .when(hhi > F.lit(moderate), F.lit(MODERATE_BAND))
        .otherwise(F.lit(HEALTHY_BAND))
    )


def hhi_value(shares: DataFrame, share_col: str = "revenue_share") -> Column:
    """Sum of squared non-NULL shares as a scalar subquery; 0 with no shares."""
    s = F.col(share_col)
    return shares.agg(F.coalesce(F.sum(s * s), F.lit(0.0)).cast("double")).scalar()


def hhi(shares: DataFrame, share_col: str = "revenue_share", moderate: float = 1500.0, high: float = 2500.0) -> DataFrame:
    """One row: ``hhi`` (0..10,000) and its ``band``."""
    s = F.col(share_col)
    agg = shares.agg(F.coalesce(F.sum(s * s), F.lit(0.0)).cast("double").alias("hhi"))
    return agg.withColumn("band", band_of(F.col("hhi"), moderate, high))


def whales(shares: DataFrame, threshold: float = 10.0, share_col: str = "revenue_share") -> DataFrame:
    """Rows whose share reaches ``threshold`` percent (inclusive), largest first."""
    return shares.where(F.col(share_col) >= F.lit(threshold)).orderBy(F.col(share_col).desc())


def customer_revenue_share(segments: DataFrame) -> DataFrame:
    """Each company's share of all company spend (rounded spend)."""
    return revenue_share(segments.select("company_name", "monetary"), "monetary")


def product_revenue_share(product_revenue: DataFrame) -> DataFrame:
    """Each product name's share of all product revenue (unrounded)."""
    return revenue_share(product_revenue.select("product_name", "total_revenue"), "total_revenue")


def segment_revenue_share(segments: DataFrame) -> DataFrame:
    """Per segment: companies, summed rounded spend and its share of all spend."""
    per_segment = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("companies"),
        F.coalesce(F.sum("monetary"), F.lit(0)).cast(SPEND_TYPE).alias("segment_spend"),
    )
    return revenue_share(per_segment, "segment_spend")


def concentration(shares: DataFrame, threshold: float, share_col: str = "revenue_share") -> Column:
    """Scalar struct of ``hhi`` and ``whales`` (shares at or over ``threshold``), from one aggregate."""
    s = F.col(share_col)
    return shares.agg(
        F.struct(
            F.coalesce(F.sum(s * s), F.lit(0.0)).cast("double").alias("hhi"),
            F.count_if(s >= F.lit(threshold)).cast("bigint").alias("whales"),
        )
    ).scalar()


def risk_indicators(
    spark: SparkSession,
    customer_shares: DataFrame,
    product_shares: DataFrame,
    rates: DataFrame,
    whale_threshold: float = 10.0,
    hotspot_threshold: float = 15.0,
) -> DataFrame:
    """The headline risk figures in one row: one aggregate per input, each a scalar subquery."""
    c = concentration(customer_shares, whale_threshold)
    p = concentration(product_shares, whale_threshold)
    n_hot = rates.agg(F.count_if(F.col("late_rate") >= F.lit(hotspot_threshold)).cast("bigint")).scalar()
    return spark.range(1).select(
        c.getField("hhi").alias("customer_hhi"),
        band_of(c.getField("hhi")).alias("customer_band"),
        p.getField("hhi").alias("product_hhi"),
        band_of(p.getField("hhi")).alias("product_band"),
        c.getField("whales").alias("customer_whales"),
        p.getField("whales").alias("product_whales"),
        n_hot.alias("hotspots"),
    )


def whale_top_products(t: SalesTables, customer_shares: DataFrame, threshold: float = 10.0, n: int = 5) -> DataFrame:
    """For each company holding at least ``threshold`` percent of spend, its top ``n`` products.

    Whales are few unless much of the spend is negative, so their names are
    broadcast after a size check, and only their accounts' orders and lines
    enter the join.
    """
    whale_rows = whales(customer_shares, threshold).select(F.col("company_name").alias("_whale"), "revenue_share")
    whale_rows = bounded_broadcast(whale_rows)
    accounts = account_names(t.accounts)
    whale_accounts = accounts.join(whale_rows, accounts["company_name"].eqNullSafe(whale_rows["_whale"])).select(
        "customer_id", "company_name", "revenue_share"
    )
    grouped = company_product_lines(t, whale_accounts).groupBy("company_name", "revenue_share", "product_name").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("total_spent"),
    )
    w = Window.partitionBy("company_name").orderBy(
        F.col("total_spent").desc_nulls_last(), F.col("product_name").asc_nulls_first()
    )
    ranked = grouped.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select(
        "company_name", "revenue_share", "rank", "product_name", "total_quantity", "total_spent"
    )


# DuckDB statement fragments stating what the risk queries return.
def customer_share_sql(segments_sql: str) -> str:
    return f"""
SELECT company_name, monetary,
       CASE WHEN SUM(monetary) OVER () <> 0 THEN 100.0::DOUBLE * CAST(monetary AS DOUBLE) / CAST(SUM(monetary) OVER () AS DOUBLE) END AS revenue_share
FROM ({segments_sql}) g
"""


def product_share_sql(product_revenue_sql: str) -> str:
    return f"""
SELECT product_name, total_revenue,
       CASE WHEN SUM(total_revenue) OVER () <> 0 THEN 100.0::DOUBLE * CAST(total_revenue AS DOUBLE) / CAST(SUM(total_revenue) OVER () AS DOUBLE) END AS revenue_share
FROM ({product_revenue_sql}) p
"""


def hhi_sql(shares_sql: str) -> str:
    return f"""
SELECT hhi, CASE WHEN hhi > 2500 THEN 'HIGH CONCENTRATION' WHEN hhi > 1500 THEN 'MODERATE CONCENTRATION'
                 ELSE 'HEALTHY DIVERSIFICATION' END AS band
FROM (SELECT CAST(COALESCE(SUM(revenue_share * revenue_share), 0) AS DOUBLE) AS hhi FROM ({shares_sql}) s) h
"""


def segment_revenue_share_sql(segments_sql: str) -> str:
    return f"""
SELECT segment, companies, segment_spend,
       CASE WHEN SUM(segment_spend) OVER () <> 0 THEN 100.0::DOUBLE * CAST(segment_spend AS DOUBLE) / CAST(SUM(segment_spend) OVER () AS DOUBLE) END AS revenue_share
FROM (SELECT segment, CAST(COUNT(*) AS BIGINT) AS companies,
             CAST(COALESCE(SUM(monetary), 0) AS DECIMAL(38,2)) AS segment_spend
      FROM ({segments_sql}) g GROUP BY segment) s
"""


def whale_top_products_sql(customer_shares_sql: str, top_products_all_sql: str) -> str:
    return f"""
SELECT w.company_name, w.revenue_share, r.rank, r.product_name, r.total_quantity, r.total_spent
FROM (SELECT * FROM ({customer_shares_sql}) s WHERE revenue_share >= 10.0) w
JOIN ({top_products_all_sql}) r ON w.company_name IS NOT DISTINCT FROM r.company_name
"""


def risk_indicators_sql(customer_shares_sql: str, product_shares_sql: str, hotspots_sql: str) -> str:
    c, p = hhi_sql(customer_shares_sql), hhi_sql(product_shares_sql)
    return f"""
SELECT c.hhi AS customer_hhi, c.band AS customer_band, p.hhi AS product_hhi, p.band AS product_band,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM ({customer_shares_sql}) s WHERE revenue_share >= 10.0) AS customer_whales,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM ({product_shares_sql}) s WHERE revenue_share >= 10.0) AS product_whales,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM ({hotspots_sql}) h) AS hotspots
FROM ({c}) c, ({p}) p
"""
