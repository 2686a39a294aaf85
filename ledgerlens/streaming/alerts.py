"""Alerts kept while orders stream in: lines whose order never came, and customers gone silent.

Both write their progress inside ``foreachBatch`` so that a batch run twice, as
after a stop, gives the same tables as a batch run once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.session import path_exists
from ledgerlens.sources.merge import LatestTable, VersionedTable
from ledgerlens.streaming.aggregates import BATCH, start_empty, start_updates

HOUR = 3_600_000_000


def _append(rows: DataFrame, path: str) -> None:
    rows.write.mode("append").parquet(path)


def _table(spark: SparkSession, like: DataFrame, path: str) -> DataFrame:
    """The Parquet table at ``path``, made empty with the columns of ``like`` if it isn't there."""
    if not path_exists(spark, path):
        _append(spark.createDataFrame([], like.schema), path)
    return spark.read.schema(like.schema).parquet(path)


def report_unmatched_lines(
    lines_stream: DataFrame,
    headers_stream: DataFrame,
    root: str,
    checkpoint: str,
    wait_hours: int = 720,
    available_now: bool = True,
) -> StreamingQuery:
    """Append every distinct line to ``<root>/unmatched`` whose order's header didn't arrive in time.

    Arrival is ``loaded_at``. A header is in time up to ``wait_hours`` after the
    line, or any time before it. A line is decided once both tables have rows that
    arrived after its deadline, and is reported once, copies of it included. A
    header read in a later batch than that can't take a report back.

    Each batch stores its arrivals and then looks only at the lines that fell due
    since the batch before. A repeated batch reports only what isn't there yet.
    """
    spark = lines_stream.sparkSession
    wait = wait_hours * HOUR
    columns = lines_stream.columns
    line = F.struct(*columns)
    arrivals = lines_stream.select("order_id", "loaded_at", line.alias("line")).unionByName(
        headers_stream.select("order_id", "loaded_at", F.lit(None).cast(lines_stream.select(line).schema[0].dataType).alias("line"))
    )
    stored_as = arrivals.select("*", F.lit(0).cast("bigint").alias(BATCH))
    lines_like, headers_like = stored_as.select("line.*", BATCH), stored_as.select("order_id", "loaded_at", BATCH)
    _table(spark, lines_stream, f"{root}/unmatched")

    def clock(lines: DataFrame, headers: DataFrame, seen: Column) -> int | None:
        """Microseconds up to which both tables have arrived."""
        latest = spark.range(1).select(*[t.where(seen).agg(F.unix_micros(F.max("loaded_at"))).scalar() for t in (lines, headers)]).first()
        return None if None in tuple(latest) else min(latest)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        _table(spark, lines_like, f"{root}/lines")
        _table(spark, headers_like, f"{root}/headers")
        _append(rows.where("line is not null").select("line.*", BATCH), f"{root}/lines")
        _append(rows.where("line is null").select("order_id", "loaded_at", BATCH), f"{root}/headers")
        lines, headers = _table(spark, lines_like, f"{root}/lines"), _table(spark, headers_like, f"{root}/headers")
        now = clock(lines, headers, F.col(BATCH) <= batch_id)
        if now is None:
            return
        before = clock(lines, headers, F.col(BATCH) < batch_id)
        at = lambda micros: F.timestamp_micros(F.lit(micros - wait))
        undecided = F.lit(True) if before is None else (F.col("loaded_at") >= at(before)) | (F.col(BATCH) == batch_id)
        due = lines.where((F.col("loaded_at") < at(now)) & undecided).select(*columns).distinct()
        first = headers.groupBy(F.col("order_id").alias("_order")).agg(F.min("loaded_at").alias("_first"))
        in_time = (F.col("order_id") == F.col("_order")) & (F.unix_micros("_first") - F.unix_micros("loaded_at") <= wait)
        reported = _table(spark, lines_stream, f"{root}/unmatched")
        _append(due.join(first, in_time, "left_anti").subtract(reported), f"{root}/unmatched")

    return start_updates(arrivals, on_batch, checkpoint, available_now, "append")


def customer_dates(orders: DataFrame) -> DataFrame:
    """Per customer the distinct dates of its orders; orders without a customer are the NULL row."""
    return orders.where("order_date is not null").groupBy("customer_id").agg(F.collect_set("order_date").alias("dates"))


def silences(dates: DataFrame, days: int = 180) -> DataFrame:
    """``customer_id, last_order_date, returned_on`` for every silence of more than ``days`` days.

    ``dates`` is as ``customer_dates`` gives it. A silence that goes on is measured
    to the last order of any customer and has no ``returned_on``.
    """
    today = dates.agg(F.max(F.array_max("dates"))).scalar()
    each = dates.where("customer_id is not null").select("customer_id", F.array_sort("dates").alias("dates"))
    pairs = F.transform("dates", lambda d, i: F.struct(d.alias("last_order_date"), F.get("dates", i + 1).alias("returned_on")))
    return each.select("customer_id", F.inline(pairs)).where(
        F.datediff(F.coalesce("returned_on", today), F.col("last_order_date")) > days
    )


def maintain_silences(
    orders_stream: DataFrame, root: str, checkpoint: str, days: int = 180, available_now: bool = True
) -> StreamingQuery:
    """Keep the silences of all customers current in the versioned table ``<root>/silences``.

    A late order may end, shorten or split a silence reported before. The state of
    a customer is the set of its order dates, so it is never longer than the
    calendar, however many orders there are.
    """
    spark = orders_stream.sparkSession
    updates = customer_dates(orders_stream)
    empty = spark.createDataFrame([], updates.schema)
    schema = empty.withColumn(BATCH, F.lit(0).cast("bigint")).schema
    table = LatestTable(spark, f"{root}/dates", schema, "customer_id", BATCH)
    start_empty(VersionedTable(spark, f"{root}/silences"), silences(empty, days))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")))
        VersionedTable(spark, f"{root}/silences").commit(silences(table.current(), days))

    return start_updates(updates, on_batch, checkpoint, available_now)


UNMATCHED_LINES_SQL = """
SELECT DISTINCT l.* FROM order_lines l
WHERE l.loaded_at + INTERVAL 720 HOUR < LEAST((SELECT MAX(loaded_at) FROM order_headers), (SELECT MAX(loaded_at) FROM order_lines))
  AND NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = l.order_id AND h.loaded_at <= l.loaded_at + INTERVAL 720 HOUR)
"""

DORMANT_CUSTOMERS_SQL = """
WITH d AS (SELECT DISTINCT customer_id, order_date FROM order_headers WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
s AS (SELECT customer_id, order_date AS last_order_date, LEAD(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS returned_on FROM d)
SELECT * FROM s WHERE COALESCE(returned_on, (SELECT MAX(order_date) FROM order_headers)) - last_order_date > 180
"""
