"""Storing order headers and lines bucketed by order id, for repeated analyses.

Most analyses join headers to lines on ``order_id`` and aggregate lines per
order. Stored once as catalog tables bucketed and sorted by ``order_id``
(same bucket count for both), those joins and per-order aggregates read
co-partitioned data and need no shuffle, in every analysis that follows.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerlens.model import SalesTables

ORDER_TABLES = (("order_headers", "orders"), ("order_lines", "lines"))


def store_bucketed(
    spark: SparkSession,
    t: SalesTables,
    root: str,
    database: str = "ledgerlens_sales",
    buckets: int = 64,
) -> SalesTables:
    """Write ``t``'s headers and lines bucketed by ``order_id`` below ``root``; return a bundle over them.

    Tables are registered in ``database`` (created at ``root`` if missing)
    and replaced when they exist. Accounts and products are kept as given.
    """
    root = root.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/{database}.db'")
    stored = {}
    for table, attr in ORDER_TABLES:
        name = f"{database}.{table}"
        (
            getattr(t, attr)
            .write.mode("overwrite")
            .bucketBy(buckets, "order_id")
            .sortBy("order_id")
            .option("path", f"{root}/{table}")
            .saveAsTable(name)
        )
        stored[attr] = spark.table(name)
    return SalesTables(accounts=t.accounts, products=t.products, orders=stored["orders"], lines=stored["lines"])
