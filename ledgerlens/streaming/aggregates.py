"""Continuously updated result tables from streaming aggregations.

Aggregations run in update mode; each micro-batch's changed rows are merged
into a versioned result table by key inside ``foreachBatch``. The merge is
idempotent (a replayed batch writes the same values again), so a restart
from the checkpoint neither loses nor double counts rows. No watermark is
used: rows arriving long after their dates still count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.money import REVENUE_TYPE, net_revenue, rounded_mean
from ledgerlens.operators import rfm
from ledgerlens.operators.revenue import company_totals_from, product_names
from ledgerlens.operators.shipping import days_to_ship, is_late
from ledgerlens.sources.merge import LatestTable, VersionedTable, merge_latest
from ledgerlens.streaming.sources import use_rocksdb_state

# Column with the number of the micro-batch that wrote a row.
BATCH = "_batch_id"


def start_updates(
    updates: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool,
    output_mode: str = "update",
) -> StreamingQuery:
    """Run ``on_batch`` on every micro-batch of ``updates``."""
    use_rocksdb_state(updates.sparkSession)
    writer = updates.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def upsert_stream(
    updates: DataFrame,
    table_root: str,
    key: list[str],
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge every micro-batch of an update-mode aggregation into a result table by ``key``.

    The table starts as an empty snapshot, so it can be read before the
    first micro-batch.
    """
    spark = updates.sparkSession
    start_empty(VersionedTable(spark, table_root), updates.withColumn(BATCH, F.lit(0).cast("bigint")))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        table = VersionedTable(spark, table_root)
        rows = batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        table.commit(merge_latest(table.current(), rows, key, BATCH))

    return start_updates(updates, on_batch, checkpoint, available_now)


def start_empty(table: VersionedTable, like: DataFrame) -> None:
    """Commit an empty first snapshot with ``like``'s columns when the table has none."""
    if not table.versions():
        table.commit(table.spark.createDataFrame([], like.schema))


def read_result(spark: SparkSession, table_root: str) -> DataFrame:
    """The current result table, without bookkeeping columns."""
    return VersionedTable(spark, table_root).current().drop(BATCH)


def shipping_counts(orders: DataFrame) -> DataFrame:
    """Per destination over shipped rows: rows, summed and counted days to ship, late rows."""
    shipped = orders.where(F.col("shipped_date").isNotNull())
    return shipped.groupBy("ship_country").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(days_to_ship()).alias("days"),
        F.count(days_to_ship()).alias("dated"),
        F.count_if(is_late()).alias("late_orders"),
    )


def shipping_delays_view(counts: DataFrame) -> DataFrame:
    """Shipping delays from the running counts."""
    return counts.select(
        "ship_country",
        "total_orders",
        rounded_mean(F.col("days"), F.col("dated")).alias("avg_days_to_ship"),
        F.col("late_orders").alias("late_shipments"),
    )


def late_hotspots_view(counts: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Current hotspot set from the running counts."""
    rates = counts.select(
        "ship_country",
        "total_orders",
        "late_orders",
        (F.lit(100.0) * F.col("late_orders").cast("double") / F.col("total_orders")).alias("late_rate"),
    )
    return rates.where(F.col("late_rate") >= F.lit(threshold))


def maintain_shipping_counts(orders_stream: DataFrame, table_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-destination shipping counts current as header rows arrive."""
    return upsert_stream(shipping_counts(orders_stream), table_root, ["ship_country"], checkpoint, available_now)


def maintain_product_revenue(
    lines_stream: DataFrame,
    products: DataFrame,
    table_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep net revenue per product name current as order lines arrive (catalog fixed)."""
    joined = lines_stream.join(product_names(products), "product_id")
    agg = joined.groupBy("product_name").agg(F.sum(net_revenue()).cast(REVENUE_TYPE).alias("total_revenue"))
    return upsert_stream(agg, table_root, ["product_name"], checkpoint, available_now)


def order_events(headers_stream: DataFrame, lines_stream: DataFrame) -> DataFrame:
    """Header rows and lines as one stream; headers carry their customer and date."""
    h = headers_stream.select(
        "order_id",
        F.lit(0).alias("is_line"),
        "customer_id",
        "order_date",
        F.lit(None).cast(REVENUE_TYPE).alias("revenue"),
    )
    ln = lines_stream.select(
        "order_id",
        F.lit(1).alias("is_line"),
        F.lit(None).cast("string").alias("customer_id"),
        F.lit(None).cast("date").alias("order_date"),
        net_revenue().alias("revenue"),
    )
    return h.unionByName(ln)


ORDER_STATE_KEY = ["order_id", "is_line", "customer_id", "order_date"]


def order_state(events: DataFrame) -> DataFrame:
    """Running counts per order: one row per distinct header (with its copies) and one for its lines.

    A line and its header may arrive in any order and months apart. Copies of
    a header are counted, never collected, so a huge group of copies is one
    state row.
    """
    return events.groupBy(*ORDER_STATE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
    )


def rfm_base_from_orders(orders_table: DataFrame, accounts: DataFrame) -> DataFrame:
    """RFM base from the per-order state table, equal to the batch RFM base."""
    headers = orders_table.where(F.col("is_line") == 0).select("order_id", "customer_id", "order_date", "copies")
    with_lines = orders_table.where(F.col("is_line") == 1).select("order_id", "revenue")
    totals = company_totals_from(headers, accounts, with_lines)
    return rfm.base_from_totals(totals, headers.agg(F.max("order_date")).scalar())


def maintain_rfm(
    headers_stream: DataFrame,
    lines_stream: DataFrame,
    accounts: DataFrame,
    orders_root: str,
    result_root: str,
    checkpoint: str,
    refresh: Callable[[DataFrame, DataFrame], DataFrame],
    available_now: bool = True,
) -> StreamingQuery:
    """Keep an RFM result table current as headers and lines arrive.

    Each micro-batch appends the changed orders to the per-order table and
    then refreshes the result with ``refresh(orders_table, accounts)``; RFM
    scores are relative to all companies, so the result is recomputed
    rather than patched.
    """
    spark = headers_stream.sparkSession
    updates = order_state(order_events(headers_stream, lines_stream))
    empty_orders = spark.createDataFrame([], updates.schema)
    state_schema = empty_orders.withColumn(BATCH, F.lit(0).cast("bigint")).schema
    orders = LatestTable(spark, orders_root, state_schema, ORDER_STATE_KEY, BATCH)
    start_empty(VersionedTable(spark, result_root), refresh(empty_orders, accounts))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        orders.merge(batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")))
        VersionedTable(spark, result_root).commit(refresh(orders.current().drop(BATCH), accounts))

    return start_updates(updates, on_batch, checkpoint, available_now)


def rfm_segments_from_orders(orders_table: DataFrame, accounts: DataFrame) -> DataFrame:
    """Segments from the per-order state table, equal to the batch segmentation."""
    base = rfm_base_from_orders(orders_table, accounts)
    return rfm.rfm_segments(rfm.rfm_scores(base))
