"""Writing tables and loading deliveries into them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlens.functions.literals import literal_rows
from ledgerlens.sources.landing import LAYOUTS, classify_lines, files_of_kind, is_of_kind, parse_kept

logger = logging.getLogger(__name__)


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


def replace_table(df: DataFrame, target: str) -> None:
    """Write ``df`` to ``target``, replacing its rows and its schema.

    ``target`` is a storage path (written as Parquet) or a catalog table name.
    Writing the same input again leaves the same table.
    """
    writer = df.write.mode("overwrite")
    if _is_path(target):
        writer.parquet(target)
    else:
        writer.option("overwriteSchema", "true").saveAsTable(target)


def read_replaced(spark: SparkSession, target: str) -> DataFrame:
    """Read back a table written by ``replace_table``."""
    return spark.read.parquet(target) if _is_path(target) else spark.table(target)


LOAD_REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("status", StringType()),
        StructField("rows_loaded", LongType()),
        StructField("rows_skipped", LongType()),
    ]
)


def delivery_counts(lines: DataFrame, kinds: tuple[str, ...]) -> dict[str, tuple[int, int]]:
    """Kept and skipped data lines per file kind, in one pass over all delivered lines."""
    known = [LAYOUTS[k] for k in kinds if k in LAYOUTS]
    if not known:
        return {}
    kind = F.lit(None).cast("string")
    for layout in reversed(known):
        kind = F.when(is_of_kind(layout), F.lit(layout.kind)).otherwise(kind)
    classified = classify_lines(lines.withColumn("_kind", kind).where(F.col("_kind").isNotNull()))
    rows = classified.groupBy("_kind").agg(
        F.count_if(F.col("status") == "kept").alias("kept"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
    ).collect()  # one row per file kind
    return {r["_kind"]: (int(r["kept"]), int(r["skipped"])) for r in rows}


def load_tables(
    spark: SparkSession,
    lines: DataFrame,
    target_root: str,
    kinds: tuple[str, ...] = ("customers", "products", "orders", "order_details"),
) -> DataFrame:
    """Load each delivered file kind into ``<target_root>/<kind>``; report per table.

    Each kind is parsed leniently and written with ``replace_table``. A failure
    in one kind is recorded as ``failed`` and the others still load. The
    report counts kept data lines and skipped over-long lines (blank lines
    count in neither); the counts for all kinds come from one aggregate.
    """
    try:
        counts = delivery_counts(lines, kinds)
    except Exception:  # counting again per kind below keeps kinds independent
        counts = {}
    report = []
    for kind in kinds:
        try:
            layout = LAYOUTS[kind]
            classified = classify_lines(files_of_kind(lines, layout))
            replace_table(parse_kept(classified, layout, keep_source=False), f"{target_root.rstrip('/')}/{kind}")
            if kind not in counts:
                counts.update(delivery_counts(files_of_kind(lines, layout), (kind,)) or {kind: (0, 0)})
            kept, skipped = counts[kind]
            report.append((kind, "loaded", kept, skipped))
        except Exception:  # one failing kind must not stop the others
            logger.exception("loading %s failed", kind)
            report.append((kind, "failed", None, None))
    return literal_rows(spark, LOAD_REPORT_SCHEMA, report)
