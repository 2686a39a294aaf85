"""Shipping delays, late rates and late-delivery hotspots.

Only shipped orders (non-NULL ``shipped_date``) count, each stored header
row once. Countries are grouped exactly as typed. Late means shipped
strictly after a non-NULL required date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import rounded_mean
from ledgerlens.model import SalesTables
from ledgerlens.session import bounded_broadcast, ensure_checkpoint_dir

# Countries (as typed) up to this many are broadcast as a hotspot list.
HOTSPOT_BROADCAST_ROWS = 100_000


def is_late() -> Column:
    """Shipped strictly after the required date; NULL required date is never late."""
    return F.coalesce(F.col("shipped_date") > F.col("required_date"), F.lit(False))


def days_to_ship() -> Column:
    return F.datediff(F.col("shipped_date"), F.col("order_date"))


def shipped_orders(orders: DataFrame) -> DataFrame:
    """Header rows that have shipped."""
    return orders.where(F.col("shipped_date").isNotNull())


def delays_by(orders: DataFrame, column: str) -> DataFrame:
    """Per value of ``column``: shipped orders, mean days to ship (2 places) and late shipments."""
    agg = shipped_orders(orders).groupBy(column).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(days_to_ship()).alias("_days"),
        F.count(days_to_ship()).alias("_dated"),
        F.count_if(is_late()).alias("late_shipments"),
    )
    return agg.select(
        column,
        "total_orders",
        rounded_mean(F.col("_days"), F.col("_dated")).alias("avg_days_to_ship"),
        "late_shipments",
    )


def shipping_delays(orders: DataFrame) -> DataFrame:
    """Shipping delays per destination."""
    return delays_by(orders, "ship_country")


def slowest_countries(delays: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` destinations with the highest rounded mean days to ship."""
    return delays.orderBy(
        F.col("avg_days_to_ship").desc_nulls_last(), F.col("ship_country").asc_nulls_first()
    ).limit(n)


def late_rates(orders: DataFrame) -> DataFrame:
    """Late shipments as a percentage of shipped orders, per destination."""
    agg = shipped_orders(orders).groupBy("ship_country").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(is_late()).alias("late_orders"),
    )
    return agg.withColumn(
        "late_rate", F.lit(100.0) * F.col("late_orders").cast("double") / F.col("total_orders")
    )


def late_rates_from_delays(delays: DataFrame) -> DataFrame:
    """``late_rates`` derived from ``shipping_delays`` rows, which already hold both counts."""
    return delays.select(
        "ship_country",
        "total_orders",
        F.col("late_shipments").alias("late_orders"),
        (F.lit(100.0) * F.col("late_shipments").cast("double") / F.col("total_orders")).alias("late_rate"),
    )


def late_hotspots(rates: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Destinations whose late rate reaches ``threshold`` percent (inclusive), worst first."""
    return rates.where(F.col("late_rate") >= F.lit(threshold)).orderBy(
        F.col("late_rate").desc(), F.col("ship_country").asc_nulls_first()
    )


def hotspot_late_orders(orders: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Late shipped header rows bound for hotspot countries, with days late."""
    # The short list is stored, so the size check and the join don't each compute the rates.
    ensure_checkpoint_dir(orders.sparkSession)
    hot = late_hotspots(late_rates(orders), threshold).select(F.col("ship_country").alias("_hot")).checkpoint()
    hot = bounded_broadcast(hot, HOTSPOT_BROADCAST_ROWS)
    late = shipped_orders(orders).where(is_late())
    joined = late.join(hot, late["ship_country"].eqNullSafe(hot["_hot"]))
    return joined.select(
        "order_id", "customer_id", "ship_country", "order_date", "required_date", "shipped_date",
        F.datediff(F.col("shipped_date"), F.col("required_date")).cast("int").alias("days_late"),
    )


def segment_late_rates(t: SalesTables, segments: DataFrame) -> DataFrame:
    """Late-shipment rate of the orders placed by each customer segment.

    Shipped rows are counted per ``customer_id`` first, so the hot account is
    one partial row per task; the joins to accounts and segments then run at
    account scale.
    """
    per_customer = shipped_orders(t.orders).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("shipped"),
        F.count_if(is_late()).alias("late"),
    )
    named = per_customer.join(t.accounts.select("customer_id", "company_name"), "customer_id")
    seg = segments.select(F.col("company_name").alias("_name"), "segment")
    with_seg = named.join(seg, named["company_name"].eqNullSafe(seg["_name"]))
    agg = with_seg.groupBy("segment").agg(
        F.sum("shipped").cast("bigint").alias("shipped_orders"),
        F.sum("late").cast("bigint").alias("late_orders"),
    )
    return agg.withColumn(
        "late_rate", F.lit(100.0) * F.col("late_orders").cast("double") / F.col("shipped_orders")
    )


def delay_quantiles_approx(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of days to ship, per destination.

    ``percentile_approx`` keeps a mergeable quantile summary per group, built
    map-side, so a hot country costs no single task. Its rank error is at
    most ``n / accuracy``.
    """
    dated = shipped_orders(orders).where(F.col("order_date").isNotNull())
    agg = dated.groupBy("ship_country").agg(
        F.count(F.lit(1)).alias("shipped_orders"),
        F.percentile_approx(days_to_ship(), [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "ship_country",
        "shipped_orders",
        F.col("_q")[0].cast("int").alias("median_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
    )


# DuckDB statements stating what the shipping queries return, over the stored tables.
SHIPPING_DELAYS_SQL = """
SELECT ship_country, total_orders,
       CASE WHEN dated > 0 THEN CAST(CAST(SIGN(days) * ((200 * ABS(days) + dated) // (2 * dated)) AS DECIMAL(38,0)) / 100 AS DECIMAL(12,2)) END AS avg_days_to_ship,
       late_shipments
FROM (
  SELECT ship_country, CAST(COUNT(*) AS BIGINT) AS total_orders,
         CAST(SUM(shipped_date - order_date) AS BIGINT) AS days,
         CAST(COUNT(shipped_date - order_date) AS BIGINT) AS dated,
         CAST(COUNT(*) FILTER (WHERE shipped_date > required_date) AS BIGINT) AS late_shipments
  FROM order_headers WHERE shipped_date IS NOT NULL GROUP BY ship_country) s
"""

SLOWEST_COUNTRIES_SQL = f"""
SELECT * FROM ({SHIPPING_DELAYS_SQL}) d
ORDER BY avg_days_to_ship DESC NULLS LAST, ship_country ASC NULLS FIRST LIMIT 10
"""

LATE_RATES_SQL = """
SELECT ship_country, CAST(COUNT(*) AS BIGINT) AS total_orders,
       CAST(COUNT(*) FILTER (WHERE shipped_date > required_date) AS BIGINT) AS late_orders,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE shipped_date > required_date) / COUNT(*) AS late_rate
FROM order_headers WHERE shipped_date IS NOT NULL GROUP BY ship_country
"""

LATE_HOTSPOTS_SQL = f"""
SELECT * FROM ({LATE_RATES_SQL}) r WHERE late_rate >= 15.0
"""

HOTSPOT_LATE_ORDERS_SQL = f"""
SELECT h.order_id, h.customer_id, h.ship_country, h.order_date, h.required_date, h.shipped_date,
       CAST(h.shipped_date - h.required_date AS INTEGER) AS days_late
FROM order_headers h JOIN ({LATE_HOTSPOTS_SQL}) s ON h.ship_country IS NOT DISTINCT FROM s.ship_country
WHERE h.shipped_date IS NOT NULL AND h.shipped_date > h.required_date
"""


def segment_late_rates_sql(segments_sql: str) -> str:
    return f"""
SELECT g.segment, CAST(COUNT(*) AS BIGINT) AS shipped_orders,
       CAST(COUNT(*) FILTER (WHERE h.shipped_date > h.required_date) AS BIGINT) AS late_orders,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE h.shipped_date > h.required_date) / COUNT(*) AS late_rate
FROM order_headers h
JOIN accounts a ON a.customer_id = h.customer_id
JOIN ({segments_sql}) g ON a.company_name IS NOT DISTINCT FROM g.company_name
WHERE h.shipped_date IS NOT NULL
GROUP BY g.segment
"""


def carrier_delays(orders: DataFrame) -> DataFrame:
    """Per carrier (``ship_via``): shipped orders, mean days to ship, late shipments and late rate."""
    return delays_by(orders, "ship_via").select(
        "*",
        (F.lit(100.0) * F.col("late_shipments").cast("double") / F.col("total_orders")).alias("late_rate"),
    )


CARRIER_DELAYS_SQL = """
SELECT ship_via, total_orders,
       CASE WHEN dated > 0 THEN CAST(CAST(SIGN(days) * ((200 * ABS(days) + dated) // (2 * dated)) AS DECIMAL(38,0)) / 100 AS DECIMAL(12,2)) END AS avg_days_to_ship,
       late_shipments, 100.0::DOUBLE * late_shipments / total_orders AS late_rate
FROM (
  SELECT ship_via, CAST(COUNT(*) AS BIGINT) AS total_orders,
         CAST(SUM(shipped_date - order_date) AS BIGINT) AS days,
         CAST(COUNT(shipped_date - order_date) AS BIGINT) AS dated,
         CAST(COUNT(*) FILTER (WHERE shipped_date > required_date) AS BIGINT) AS late_shipments
  FROM order_headers WHERE shipped_date IS NOT NULL GROUP BY ship_via) s
"""
