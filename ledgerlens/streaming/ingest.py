"""Exactly-once stream ingestion into Parquet tables.

Repeats are dropped by streaming deduplication with no watermark, because a
repeat may arrive arbitrarily late; the dedupe state therefore holds every
key seen and is kept in RocksDB. The Parquet file sink records each
committed micro-batch in its log, so after a stop the query resumes from
its checkpoint and readers never see a batch twice or half written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.streaming.sources import use_rocksdb_state


def append_distinct(
    stream: DataFrame,
    key_cols: list[str],
    target: str,
    checkpoint: str,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append each row of ``stream`` whose ``key_cols`` were never seen before to ``target``."""
    use_rocksdb_state(stream.sparkSession)
    writer = (
        stream.dropDuplicates(key_cols)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(target)


ORDER_KEY = ["order_id", "loaded_at"]


def ingest_orders(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Order headers into ``target``, each distinct row once (copies share order_id and loaded_at)."""
    return append_distinct(stream, ORDER_KEY, target, checkpoint, available_now)


def valid_line() -> Column:
    """An order line with price, a positive quantity and a discount in [0, 1)."""
    return F.coalesce(
        F.col("unit_price").isNotNull()
        & (F.col("quantity") > 0)
        & (F.col("discount") >= 0)
        & (F.col("discount") < 1),
        F.lit(False),
    )


def ingest_order_lines(
    stream: DataFrame,
    target: str,
    quarantine: str,
    checkpoint_root: str,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Valid distinct lines into ``target``, invalid distinct lines into ``quarantine``.

    Two queries over the same source, each with its own checkpoint, so each
    output is exactly-once on its own. Lines have no key: a row is a repeat
    only when every column is equal.
    """
    cols = stream.columns
    root = checkpoint_root.rstrip("/")
    good = append_distinct(stream.where(valid_line()), cols, target, f"{root}/valid", available_now)
    bad = append_distinct(stream.where(~valid_line()), cols, quarantine, f"{root}/quarantine", available_now)
    return good, bad


# DuckDB statement stating what the line ingestion keeps: distinct valid lines.
VALID_DISTINCT_LINES_SQL = """
SELECT DISTINCT * FROM order_lines
WHERE unit_price IS NOT NULL AND quantity > 0 AND discount >= 0 AND discount < 1
"""
