"""Customer RFM: recency, frequency and monetary value per company, scores and segments.

Companies are grouped by name exactly as stored, so account ids sharing a
name merge into one row. The anchor date is the latest order date of all
order headers, joined or not, never the current date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import round_cents
from ledgerlens.model import SalesTables
from ledgerlens.operators.ranking import SortKey, assign_tiles, rank_within_groups
from ledgerlens.operators.revenue import company_totals

# Segment labels, in the order their rules are tried.
CHAMPIONS = "Champions"
AT_RISK = "At Risk / Can't Lose"
LOYAL = "Loyal Customers"
NEW = "New Customers"
HIBERNATING = "Hibernating"
SEGMENTS = (CHAMPIONS, AT_RISK, LOYAL, NEW, HIBERNATING)

SEGMENT_COLUMNS = [
    "company_name", "recency", "frequency", "monetary", "r_score", "f_score", "m_score", "segment",
]


def anchor_date(orders: DataFrame) -> Column:
    """The latest order date over all order headers, as a scalar subquery."""
    return orders.agg(F.max("order_date")).scalar()


def base_from_totals(totals: DataFrame, anchor: Column) -> DataFrame:
    """RFM base columns from per-company totals and the anchor date."""
    return totals.select(
        "company_name",
        F.datediff(anchor, F.col("last_order")).cast("int").alias("recency"),
        "frequency",
        "monetary",
    )


def rfm_base(t: SalesTables) -> DataFrame:
    """Per company name: ``recency`` in days, distinct-order ``frequency`` and exact ``monetary``."""
    return base_from_totals(company_totals(t), anchor_date(t.orders))


# The three total orders that scores are tiled by; ties go to the name, the NULL name first.
_NAME = SortKey("company_name")
SCORE_KEYS = {
    "r_score": [SortKey("recency", descending=True), _NAME],
    "f_score": [SortKey("frequency"), _NAME],
    "m_score": [SortKey("monetary", nulls_first=False), _NAME],
}


def rfm_scores(base: DataFrame, tiles: int = 5) -> DataFrame:
    """Scores 1..``tiles`` per metric by equal-count tiles over all companies.

    5 is most recent, most frequent and highest spend. Spend is ranked
    unrounded and then rounded half away from zero to cents.
    """
    return assign_tiles(base, list(SCORE_KEYS.items()), tiles).select(
        "company_name", "recency", "frequency", round_cents("monetary").alias("monetary"),
        "r_score", "f_score", "m_score",
    )


def segment_of(r: Column, f: Column, m: Column) -> Column:
    """Segment label of a score triple; the first matching rule wins."""
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), F.lit(CHAMPIONS))
        .when((r <= 2) & ((f >= 4) | (m >= 4)), F.lit(AT_RISK))
        .when((f >= 3) & (m >= 3), F.lit(LOYAL))
        .when((r >= 4) & (f <= 2), F.lit(NEW))
        .otherwise(F.lit(HIBERNATING))
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Scored companies with their ``segment`` label."""
    return scores.withColumn("segment", segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score")))


def customer_segments(t: SalesTables) -> DataFrame:
    """Base, scores and segments in one call."""
    return rfm_segments(rfm_scores(rfm_base(t)))


def rfm_top_spenders(segments: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` companies with the highest rounded spend, ties by name."""
    return segments.orderBy(
        F.col("monetary").desc_nulls_last(), F.col("company_name").asc_nulls_first()
    ).limit(n)


def segment_counts(segments: DataFrame) -> DataFrame:
    """Companies per segment."""
    return segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))


def segment_profile(segments: DataFrame) -> DataFrame:
    """Mean recency, frequency and rounded spend per segment, each company weighing once.

    Spend is summed exactly and divided once in double, so the mean is not
    first rounded to a decimal scale.
    """
    return segments.groupBy("segment").agg(
        F.avg("recency").cast("double").alias("avg_recency"),
        F.avg("frequency").cast("double").alias("avg_frequency"),
        F.try_divide(F.sum("monetary").cast("double"), F.count("monetary")).alias("avg_monetary"),
    )


def segment_roster(segments: DataFrame) -> DataFrame:
    """Each company with its segment's size and its position by descending spend.

    Sizes come from a grouped count of at most five rows joined back.
    Positions come from ``rank_within_groups``, which stays parallel even
    when one segment holds most companies.
    """
    sizes = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("segment_size"))
    order = [F.col("monetary").desc_nulls_last(), F.col("company_name").asc_nulls_first()]
    ranked = rank_within_groups(segments, "segment", order)
    # One row per segment label, and there are five labels.
    return ranked.join(F.broadcast(sizes), "segment").select(
        "company_name", "monetary", "r_score", "f_score", "m_score", "segment", "segment_size", "position"
    )


def rfm_map_points(segments: DataFrame, highlight: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Data for the spend-against-recency map, with named accounts flagged."""
    m = F.col("monetary")
    return segments.select(
        "company_name",
        "recency",
        "monetary",
        F.when(m > 0, F.log10(m.cast("double"))).alias("log_monetary"),
        "segment",
        F.coalesce(F.col("company_name").isin(list(highlight)), F.lit(False)).alias("highlighted"),
    )


def rfm_score_grid(segments: DataFrame) -> DataFrame:
    """Companies per (r, f, m) score triple, with the triple's segment."""
    return segments.groupBy("r_score", "f_score", "m_score").agg(
        F.count(F.lit(1)).alias("companies"),
        F.first("segment").alias("segment"),
    )


# DuckDB statements stating what the RFM queries return, over the stored tables.
RFM_BASE_SQL = """
SELECT a.company_name,
       CAST((SELECT MAX(order_date) FROM order_headers) - MAX(h.order_date) AS INTEGER) AS recency,
       CAST(COUNT(DISTINCT h.order_id) AS BIGINT) AS frequency,
       CAST(SUM(l.unit_price * l.quantity * (1 - l.discount)) AS DECIMAL(38,4)) AS monetary
FROM accounts a
JOIN order_headers h ON a.customer_id = h.customer_id
JOIN order_lines l ON l.order_id = h.order_id
GROUP BY a.company_name
"""

RFM_SCORES_SQL = f"""
SELECT company_name, recency, frequency,
       CAST(ROUND(monetary, 2) AS DECIMAL(38,2)) AS monetary,
       CAST(NTILE(5) OVER (ORDER BY recency DESC NULLS FIRST, company_name ASC NULLS FIRST) AS INTEGER) AS r_score,
       CAST(NTILE(5) OVER (ORDER BY frequency ASC, company_name ASC NULLS FIRST) AS INTEGER) AS f_score,
       CAST(NTILE(5) OVER (ORDER BY monetary ASC NULLS LAST, company_name ASC NULLS FIRST) AS INTEGER) AS m_score
FROM ({RFM_BASE_SQL}) b
"""

SEGMENT_CASE_SQL = """
CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
     WHEN r_score <= 2 AND (f_score >= 4 OR m_score >= 4) THEN 'At Risk / Can''t Lose'
     WHEN f_score >= 3 AND m_score >= 3 THEN 'Loyal Customers'
     WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customers'
     ELSE 'Hibernating' END
"""

RFM_SEGMENTS_SQL = f"""
SELECT *, {SEGMENT_CASE_SQL} AS segment FROM ({RFM_SCORES_SQL}) s
"""

RFM_TOP_SPENDERS_SQL = f"""
SELECT * FROM ({RFM_SEGMENTS_SQL}) g
ORDER BY monetary DESC NULLS LAST, company_name ASC NULLS FIRST LIMIT 10
"""

SEGMENT_COUNTS_SQL = f"""
SELECT segment, CAST(COUNT(*) AS BIGINT) AS customers FROM ({RFM_SEGMENTS_SQL}) g GROUP BY segment
"""

SEGMENT_PROFILE_SQL = f"""
SELECT segment, CAST(AVG(recency) AS DOUBLE) AS avg_recency,
       CAST(AVG(frequency) AS DOUBLE) AS avg_frequency,
       CAST(AVG(monetary) AS DOUBLE) AS avg_monetary
FROM ({RFM_SEGMENTS_SQL}) g GROUP BY segment
"""

SEGMENT_ROSTER_SQL = f"""
SELECT company_name, monetary, r_score, f_score, m_score, segment,
       CAST(COUNT(*) OVER (PARTITION BY segment) AS BIGINT) AS segment_size,
       CAST(ROW_NUMBER() OVER (PARTITION BY segment
            ORDER BY monetary DESC NULLS LAST, company_name ASC NULLS FIRST) AS INTEGER) AS position
FROM ({RFM_SEGMENTS_SQL}) g
"""

RFM_MAP_POINTS_SQL = f"""
SELECT company_name, recency, monetary,
       CASE WHEN monetary > 0 THEN LOG10(CAST(monetary AS DOUBLE)) END AS log_monetary,
       segment,
       COALESCE(company_name IN ('Brandvik Großhandel AG'), FALSE) AS highlighted
FROM ({RFM_SEGMENTS_SQL}) g
"""

RFM_SCORE_GRID_SQL = f"""
SELECT r_score, f_score, m_score, CAST(COUNT(*) AS BIGINT) AS companies, MIN(segment) AS segment
FROM ({RFM_SEGMENTS_SQL}) g GROUP BY r_score, f_score, m_score
"""
