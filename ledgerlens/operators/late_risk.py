"""How likely an order ships late, learned from past orders."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.timeline import latest_headers

FEATURES = ("country", "carrier", "allowed_days", "month")
HASHED_FEATURES = 1 << 12


def late_order_risk(orders: DataFrame, first_day: date) -> DataFrame:
    """``order_id, shipped_late, late_probability`` for every order placed on ``first_day`` or later.

    A logistic regression learns from the shipped orders placed before that day.
    It sees what is known when an order is placed: destination, carrier, days
    allowed and month. An order without a required date is never late. Without
    past orders every probability is 0.5.

    Past orders are first counted per combination of features, so the regression
    runs over some thousand weighted rows however many orders there are.
    """
    late = F.coalesce(F.col("shipped_date") > F.col("required_date"), F.lit(False))
    known = latest_headers(orders, "order_date", "required_date", "shipped_date", "ship_country", "ship_via").select(
        "order_id", "order_date", "required_date", "shipped_date", F.when(F.col("shipped_date").isNotNull(), late).alias("shipped_late"),
        F.upper(F.trim("ship_country")).alias("country"), F.col("ship_via").cast("string").alias("carrier"),
        F.datediff("required_date", "order_date").cast("string").alias("allowed_days"), F.month("order_date").cast("string").alias("month"),
    )
    scored = known.where(F.col("order_date") >= F.lit(first_day))
    past = known.where((F.col("order_date") < F.lit(first_day)) & F.col("shipped_late").isNotNull() & F.col("required_date").isNotNull())
    counted = past.groupBy(*FEATURES, F.col("shipped_late").cast("double").alias("label")).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    hasher = FeatureHasher(numFeatures=HASHED_FEATURES, inputCols=list(FEATURES), outputCol="features")
    examples = hasher.transform(counted).select("features", "label", "weight").persist()
    try:
        if examples.isEmpty():
            probability = F.lit(0.5)
        else:
            model = LogisticRegression(weightCol="weight", regParam=1e-4, standardization=False).fit(examples)
            scored = model.transform(hasher.transform(scored))
            probability = vector_to_array("probability")[1]
    finally:
        examples.unpersist()
    return scored.select(
        "order_id", "shipped_late", F.when(F.col("required_date").isNull(), 0.0).otherwise(probability).alias("late_probability")
    )
