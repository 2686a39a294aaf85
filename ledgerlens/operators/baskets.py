"""Products that are ordered together, and how much more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.model import SalesTables
from ledgerlens.session import bounded_broadcast, ensure_checkpoint_dir

# Stands for the order itself in its own basket, so that one count covers pairs, products and orders.
_ORDER = -1


def products_bought_together(t: SalesTables) -> DataFrame:
    """``product_a, product_b, orders_together, lift`` per pair of product names that some order holds.

    The first name sorts before the second, a NULL name before all. ``lift`` is
    the number of common orders over the number expected by chance. An order
    counts once per pair, however many lines name its products.

    Each order's products are gathered as short codes, at most one per catalog
    name, and their pairs are counted in the task before anything is shuffled, so
    a very common product costs one partial count per pair and task.
    """
    ensure_checkpoint_dir(t.lines.sparkSession)
    # The checkpoint keeps every name's code the same if a task runs again.
    codes = t.products.select("product_name").distinct().withColumn("code", F.monotonically_increasing_id()).checkpoint()
    names = t.products.select("product_id", "product_name").distinct()
    of_id = names.join(bounded_broadcast(codes), names["product_name"].eqNullSafe(codes["product_name"])).select("product_id", "code")
    baskets = (
        t.lines.select("order_id", "product_id").join(bounded_broadcast(of_id), "product_id")
        .groupBy("order_id").agg(F.sort_array(F.collect_set("code")).alias("held"))
        .select(F.concat(F.array(F.lit(_ORDER).cast("bigint")), "held").alias("held"))
    )
    pairs = baskets.select("held", F.posexplode("held").alias("place", "a")).select(
        "a", F.explode(F.slice("held", F.col("place") + 1, F.size("held"))).alias("b")
    )
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders")).checkpoint()

    orders = counts.where((F.col("a") == _ORDER) & (F.col("b") == _ORDER)).select(F.col("orders").cast("double")).scalar()
    held = codes.join(counts.where((F.col("a") == _ORDER) & (F.col("b") != _ORDER)).select(F.col("b").alias("code"), "orders"), "code")
    side = lambda s: bounded_broadcast(held.select(
        F.col("code").alias(s), F.col("product_name").alias(f"name_{s}"), F.col("orders").cast("double").alias(f"orders_{s}")
    ))
    found = counts.where((F.col("a") != _ORDER) & (F.col("a") != F.col("b"))).join(side("a"), "a").join(side("b"), "b")
    in_order = F.col("name_a").isNull() | (F.col("name_b").isNotNull() & (F.col("name_a") < F.col("name_b")))
    return found.select(
        F.when(in_order, F.col("name_a")).otherwise(F.col("name_b")).alias("product_a"),
        F.when(in_order, F.col("name_b")).otherwise(F.col("name_a")).alias("product_b"),
        F.col("orders").alias("orders_together"),
        (orders * F.col("orders") / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT l.order_id, p.product_name AS name FROM order_lines l JOIN products p USING (product_id)),
n AS (SELECT name, COUNT(*) AS orders FROM held GROUP BY name)
SELECT a.name AS product_a, b.name AS product_b, COUNT(*) AS orders_together,
       CAST((SELECT COUNT(DISTINCT order_id) FROM held) AS DOUBLE) * COUNT(*) / (ANY_VALUE(na.orders) * ANY_VALUE(nb.orders)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND (a.name < b.name OR a.name IS NULL AND b.name IS NOT NULL)
JOIN n na ON na.name IS NOT DISTINCT FROM a.name JOIN n nb ON nb.name IS NOT DISTINCT FROM b.name
GROUP BY a.name, b.name
"""
