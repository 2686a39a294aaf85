"""Analyses along the calendar: the last price before an order, and the backlog of every day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.model import SalesTables
from ledgerlens.operators.facts import LINE_COLUMNS
from ledgerlens.session import bounded_broadcast, ensure_checkpoint_dir
from ledgerlens.sources.merge import latest_by_key


def latest_headers(orders: DataFrame, *columns: str) -> DataFrame:
    """order_id and ``columns`` of each order's latest header row."""
    return latest_by_key(orders.select("order_id", *columns, "loaded_at"), "order_id", [F.col("loaded_at")]).drop("loaded_at")


def price_before_order(t: SalesTables) -> DataFrame:
    """Every distinct order line with the price its product last had on an earlier day, and that day.

    Of several prices on one day, that of the greatest order_id counts, and within
    an order the highest. Both columns are NULL without an earlier priced line or
    without an order date.

    Lines are first reduced to one price per product and day. Only these few rows
    are put in order, and a line finds its own by product and day, so the lines of
    a very common product spread over its days.
    """
    ensure_checkpoint_dir(t.lines.sparkSession)
    lines = t.lines.select(*LINE_COLUMNS).distinct().join(latest_headers(t.orders, "order_date"), "order_id", "left")
    priced = F.when(F.col("unit_price").isNotNull(), F.struct("order_id", "unit_price"))
    days = lines.where("order_date is not null").groupBy("product_id", "order_date").agg(F.max(priced)["unit_price"].alias("price"))
    earlier = Window.partitionBy("product_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    priced_day = F.when(F.col("price").isNotNull(), F.struct("order_date", "price"))
    before = days.select("product_id", "order_date", F.last(priced_day, ignorenulls=True).over(earlier).alias("previous"))
    before = before.where("previous is not null").checkpoint()
    return lines.join(bounded_broadcast(before), ["product_id", "order_date"], "left").select(
        *LINE_COLUMNS, "order_date", F.col("previous.order_date").alias("previous_date"), F.col("previous.price").alias("previous_price")
    )


def open_orders_by_day(orders: DataFrame) -> DataFrame:
    """``day, new_orders, open_orders, overdue_orders`` for every calendar day from the first order to the last.

    An order is open from its order date until the day before it ships, and
    overdue from its required date on. Each order adds at most five changes to the
    counts; they are summed per day before running totals are taken over the days.
    """
    dated = latest_headers(orders, "order_date", "required_date", "shipped_date").where("order_date is not null")
    ordered, shipped, due = F.col("order_date"), F.col("shipped_date"), F.greatest("order_date", "required_date")
    change = lambda day, new, opened, overdue: F.struct(
        day.alias("day"), F.lit(new).alias("new"), F.lit(opened).alias("opened"), F.lit(overdue).alias("overdue")
    )
    opens = shipped.isNull() | (shipped > ordered)
    falls_due = F.col("required_date").isNotNull() & (shipped.isNull() | (shipped > due))
    changes = F.array(
        change(ordered, 1, 0, 0), F.when(opens, change(ordered, 0, 1, 0)), F.when(opens, change(shipped, 0, -1, 0)),
        F.when(falls_due, change(due, 0, 0, 1)), F.when(falls_due, change(shipped, 0, 0, -1)),
    )
    days = dated.select(F.inline(F.filter(changes, lambda c: c["day"].isNotNull()))).groupBy("day").agg(
        F.sum("new").alias("new"), F.sum("opened").alias("opened"), F.sum("overdue").alias("overdue")
    )
    calendar = dated.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("day")
    )
    # One row per calendar day, so this window stays small.
    so_far = Window.orderBy("day")
    total = lambda column: F.sum(F.coalesce(column, F.lit(0))).over(so_far)
    return calendar.join(days, "day", "left").select(
        "day", F.coalesce("new", F.lit(0).cast("bigint")).alias("new_orders"), total("opened").alias("open_orders"), total("overdue").alias("overdue_orders")
    )


PRICE_BEFORE_ORDER_SQL = """
WITH h AS (SELECT order_id, max(loaded_at) AS latest FROM order_headers GROUP BY order_id),
d AS (SELECT DISTINCT h.order_id, o.order_date FROM h JOIN order_headers o ON o.order_id = h.order_id AND o.loaded_at = h.latest),
l AS (SELECT x.*, d.order_date FROM (SELECT DISTINCT * FROM order_lines) x LEFT JOIN d USING (order_id)),
p AS (SELECT product_id, order_date, max(unit_price) AS price, order_id FROM l
      WHERE unit_price IS NOT NULL AND order_date IS NOT NULL GROUP BY product_id, order_date, order_id
      QUALIFY row_number() OVER (PARTITION BY product_id, order_date ORDER BY order_id DESC) = 1)
SELECT l.*, p.order_date AS previous_date, p.price AS previous_price
FROM l ASOF LEFT JOIN p ON l.product_id = p.product_id AND l.order_date > p.order_date
"""

OPEN_ORDERS_BY_DAY_SQL = """
WITH o AS (SELECT DISTINCT order_date, required_date, shipped_date, order_id FROM order_headers
           QUALIFY rank() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1),
days AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM o)
SELECT day, COUNT(*) FILTER (WHERE order_date = day) AS new_orders,
       COUNT(*) FILTER (WHERE shipped_date IS NULL OR shipped_date > day) AS open_orders,
       COUNT(*) FILTER (WHERE (shipped_date IS NULL OR shipped_date > day) AND required_date <= day) AS overdue_orders
FROM days LEFT JOIN o ON order_date <= day GROUP BY day
"""
