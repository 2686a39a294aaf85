"""How likely each company is to order again, learned from the half-year before."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.model import SalesTables
from ledgerlens.operators.facts import sales_fact
from ledgerlens.session import ensure_checkpoint_dir

# Order days are counted over these many days back from the day of the forecast.
LOOK_BACK = (90, 180, 365, 730, 36_500)


def reorder_likelihood(t: SalesTables, first_day: date, days: int = 180) -> DataFrame:
    """``company_name, reordered, reorder_probability`` for every company that ordered before ``first_day``.

    A logistic regression learns who ordered in the ``days`` days before
    ``first_day`` from what was known when they began: the days since a company's
    last order, and on how many days it ordered. It then looks ahead from
    ``first_day``. Later orders change no probability. If earlier orders don't
    show both outcomes, every probability is 0.5.

    Lines are reduced to one row per company and day first, so a company with very
    many orders has no more rows than the calendar.
    """
    ensure_checkpoint_dir(t.lines.sparkSession)
    order_days = sales_fact(t).where("order_date is not null and company_name is not null").select("company_name", "order_date").distinct().checkpoint()

    def companies_at(start: date) -> DataFrame:
        ago = F.datediff(F.lit(start), "order_date")
        counts = [F.log1p(F.count_if(ago.between(1, back)).cast("double")) for back in LOOK_BACK]
        since = F.log1p(F.min(F.when(ago > 0, ago)).cast("double"))
        return order_days.groupBy("company_name").agg(
            F.count_if(ago > 0).alias("earlier"), (F.count_if(ago.between(1 - days, 0)) > 0).alias("reordered"), F.array(since, *counts).alias("known")
        ).where("earlier > 0").select("company_name", "reordered", array_to_vector("known").alias("features"))

    past = companies_at(first_day - timedelta(days=days)).select(F.col("reordered").cast("double").alias("label"), "features")
    now = companies_at(first_day)
    if past.select("label").distinct().count() < 2:
        return now.select("company_name", "reordered", F.lit(0.5).alias("reorder_probability"))
    scored = LogisticRegression(regParam=1e-4).fit(past).transform(now)
    return scored.select("company_name", "reordered", vector_to_array("probability")[1].alias("reorder_probability"))
