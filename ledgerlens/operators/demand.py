"""Units that each product will sell in the coming quarter, learned from past quarters."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.model import SalesTables
from ledgerlens.operators.facts import LINE_COLUMNS
from ledgerlens.operators.timeline import latest_headers
from ledgerlens.session import ensure_checkpoint_dir

# Past periods that a forecast looks at (a year), and past periods that it learns to forecast.
SEEN_PERIODS = 4
LEARNED_PERIODS = 12


def demand_forecast(t: SalesTables, first_day: date, days: int = 92) -> DataFrame:
    """``product_id, forecast_units, units_sold`` of every catalog product for ``days`` days from ``first_day``.

    Past sales are cut into periods of the same length. A linear regression learns
    how a period's units follow from the four periods before it, over all products
    and the last three years, as far as orders go back. Without enough history a
    forecast is the mean of the last four periods. Later orders change no forecast.

    Sales are summed per product before anything is learned, so the regression runs
    over some rows per product however many lines there are. The sums are kept, as
    learning reads them several times.
    """
    ensure_checkpoint_dir(t.lines.sparkSession)
    lines = t.lines.select(*LINE_COLUMNS).distinct().join(latest_headers(t.orders, "order_date"), "order_id")
    # Period -1 is the one to forecast, 0 the one before it.
    period = F.floor((F.datediff(F.lit(first_day), "order_date") - 1) / days)
    history = SEEN_PERIODS + LEARNED_PERIODS
    sold = (
        lines.where("order_date is not null").withColumn("period", period).where(F.col("period").between(-1, history - 1))
        .groupBy("product_id", "period").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
        .checkpoint()
    )
    units_in = lambda p: F.coalesce(F.sum(F.when(F.col("period") == p, F.col("units"))), F.lit(0)).cast("bigint")
    per_product = sold.groupBy("product_id").agg(
        units_in(-1).alias("units_sold"), F.array(*[units_in(p).cast("double") for p in range(history)]).alias("past")
    )
    none = F.array(*[F.lit(0.0)] * history)
    known = t.products.select("product_id").join(per_product, "product_id", "left").select(
        "product_id", F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"), F.coalesce("past", none).alias("past")
    )
    oldest = sold.agg(F.max("period")).first()[0]
    # The oldest period may have begun before the first order.
    learned = min(LEARNED_PERIODS, (oldest or 0) - SEEN_PERIODS)
    seen = lambda start: F.slice("past", start + 1, SEEN_PERIODS)
    recent = known.withColumn("features", array_to_vector(seen(0)))
    if learned > 0:
        examples = known.select(F.explode(F.array(*[
            F.struct(F.get("past", F.lit(p)).alias("label"), seen(p + 1).alias("seen")) for p in range(learned)
        ])).alias("e")).select("e.label", array_to_vector("e.seen").alias("features"))
        recent = LinearRegression(regParam=1e-3).fit(examples).transform(recent)
    else:
        recent = recent.withColumn("prediction", F.aggregate(seen(0), F.lit(0.0), lambda total, units: total + units) / SEEN_PERIODS)
    return recent.select("product_id", F.greatest("prediction", F.lit(0.0)).alias("forecast_units"), "units_sold")
