"""Approximate RFM for very many companies.

``rfm_scores_approx`` replaces the global sort behind exact tiles with four
cut points per score, read off a bounded random sample sorted in the same
total order (value, then name). Each company's score is one plus the number
of cut points it sorts after, a plain column expression. With ``s`` sampled
rows a cut lands within about ``n / sqrt(s)`` positions of the exact tile
boundary; the default 200,000-row sample keeps that well under 1% of ``n``,
and when the sample covers every company the cut points, and so the scores,
are exact.

``company_frequency_approx`` counts distinct orders per company with
HyperLogLog++ (``approx_count_distinct``), mergeable per task. The default
relative standard error of 2% (4,096 registers, about 3 KB per company in
the aggregation buffer) keeps 99% of estimates within 5% of the exact count
while costing a quarter of the memory of 1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import round_cents
from ledgerlens.model import SalesTables
from ledgerlens.operators import rfm
from ledgerlens.operators.ranking import SortKey, tile_bounds, tile_of
from ledgerlens.operators.revenue import account_names
from ledgerlens.session import ensure_checkpoint_dir

# Companies sampled to place the cut points.
SAMPLE_ROWS = 200_000


def cut_points(df: DataFrame, keys: list[SortKey], n: int, tiles: int, sample_rows: int, seed: int) -> list[list]:
    """Key values at the tile boundaries, read off a sample of at most about ``sample_rows`` rows."""
    fraction = min(1.0, sample_rows / max(n, 1))
    sample = df if fraction >= 1.0 else df.sample(fraction=fraction, seed=seed)
    cols = [k.column for k in keys]
    # The sample is bounded by sample_rows, so numbering it in one task is cheap.
    numbered = sample.select(*cols).withColumn("_pos", F.row_number().over(Window.orderBy(*[k.order() for k in keys])))
    s = numbered.count() if fraction < 1.0 else n
    wanted = sorted({max(1, min(s, round(b * s / n))) for b in tile_bounds(n, tiles) if b > 0}) if s else []
    if not wanted:
        return []
    picked = {r["_pos"]: [r[c] for c in cols] for r in numbered.where(F.col("_pos").isin(wanted)).collect()}
    cuts = []
    for b in tile_bounds(n, tiles):
        if b <= 0:
            continue
        pos = max(1, min(s, round(b * s / n)))
        cuts.append(picked[pos])
    return cuts


def approx_scores(base: DataFrame, tiles: int = 5, sample_rows: int = SAMPLE_ROWS, seed: int = 17) -> DataFrame:
    """Scores 1..``tiles`` per metric from sampled cut points (see module notes)."""
    ensure_checkpoint_dir(base.sparkSession)
    stored = base.checkpoint(eager=True)
    n = stored.count()
    out = stored
    for i, (name, keys) in enumerate(rfm.SCORE_KEYS.items()):
        cuts = cut_points(stored, keys, n, tiles, sample_rows, seed + i)
        out = out.withColumn(name, tile_of(keys, cuts))
    return out.select(
        "company_name", "recency", "frequency", round_cents("monetary").alias("monetary"),
        "r_score", "f_score", "m_score",
    )


def rfm_scores_approx(t: SalesTables, tiles: int = 5, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Segments with approximate scores: exact recency, frequency and rounded spend."""
    return rfm.rfm_segments(approx_scores(rfm.rfm_base(t), tiles, sample_rows))


def company_frequency_approx(t: SalesTables, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct orders per company name (HyperLogLog++, relative error ``rsd``)."""
    # Distinct order ids, deduplicated map-side, so the join shuffles orders, not lines.
    with_lines = t.lines.select("order_id").distinct()
    headers = t.orders.select("order_id", "customer_id").distinct().join(with_lines, "order_id", "left_semi")
    named = headers.join(account_names(t.accounts), "customer_id")
    return named.groupBy("company_name").agg(
        F.approx_count_distinct("order_id", rsd).cast("bigint").alias("approx_orders")
    )
