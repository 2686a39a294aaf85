"""Keyed merges: latest-row-wins upserts into versioned tables.

A merge keeps, per key, the row with the greatest ordering value. That is
associative, so merging many arrival batches at once equals merging them
one by one, and re-merging a batch changes nothing. Large keyed tables append
their arrivals (``LatestTable``); small result tables are rewritten.

A versioned table is a folder of full snapshots ``v=000001``, ``v=000002``,
... each finished by a ``_COMMITTED`` marker. Readers take the newest
committed snapshot, so a merge stopped half way leaves the table as it was,
and a rerun simply writes the next snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from ledgerlens.session import list_dirs, path_exists, write_marker

_MARKER = "_COMMITTED"


def latest_by_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """One row per ``key``: the row whose ``order`` struct is greatest.

    Uses ``max_by`` in a grouped aggregate, so rows are combined map-side
    before the shuffle and a hot key costs one partial row per task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in df.columns if not c.startswith("_merge_")]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias("_row")
    )
    return picked.select(*[F.col("_row").getField(c).alias(c) for c in cols])


def merge_latest(
    current: DataFrame | None,
    updates: DataFrame,
    key: str | list[str],
    order_col: str,
) -> DataFrame:
    """Upsert ``updates`` into ``current``: a later ``order_col`` replaces, equal or earlier keeps."""
    upd = updates.withColumn("_merge_rank", F.lit(0))
    if current is None:
        both = upd
    else:
        both = current.select(*updates.columns).withColumn("_merge_rank", F.lit(1)).unionByName(upd)
    return latest_by_key(both, key, [F.col(order_col), F.col("_merge_rank")])


class VersionedTable:
    """A Parquet table kept as committed full snapshots under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        found = []
        for name in list_dirs(self.spark, self.root):
            if name.startswith("v=") and path_exists(self.spark, f"{self.root}/{name}/{_MARKER}"):
                found.append(int(name[2:]))
        return sorted(found)

    def _path(self, version: int) -> str:
        return f"{self.root}/v={version:06d}"

    def current(self) -> DataFrame | None:
        versions = self.versions()
        if not versions:
            return None
        return self.spark.read.parquet(self._path(versions[-1]))

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next snapshot and mark it committed."""
        taken = [int(n[2:]) for n in list_dirs(self.spark, self.root) if n.startswith("v=")]
        version = max(taken, default=0) + 1
        path = self._path(version)
        df.write.mode("errorifexists").parquet(path)
        write_marker(self.spark, f"{path}/{_MARKER}")
        return version


class LatestTable:
    """A keyed table to which arrivals are only ever appended; the latest row per key is its content.

    A merge writes the new rows and nothing else, so its cost follows the batch and
    not the table. Rows with a time of arrival are sorted by day; numbered batches
    are written as they are divided among tasks. Reading takes the row with
    the greatest ``order_col`` per key. Merging rows again changes nothing, and a
    run that stopped is simply repeated. ``compact`` drops outdated rows by
    writing the current ones to a new folder.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str | list[str], order_col: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.order_col = order_col
        if not path_exists(spark, self.root):
            spark.createDataFrame([], schema).write.parquet(self.root)

    def merge(self, rows: DataFrame) -> None:
        """Insert new keys and replace rows that arrived earlier."""
        ordered = rows.select(*self.schema.fieldNames())
        if isinstance(self.schema[self.order_col].dataType, TimestampType):
            # Most rows may have arrived on one day, so the key divides them further.
            day, keys = F.to_date(self.order_col), [self.key] if isinstance(self.key, str) else self.key
            ordered = ordered.repartitionByRange(day, *keys).sortWithinPartitions(day)
        ordered.write.mode("append").parquet(self.root)

    def current(self) -> DataFrame:
        """One row per key: the latest."""
        return latest_by_key(self.spark.read.schema(self.schema).parquet(self.root), self.key, [F.col(self.order_col)])

    def compact(self, root: str) -> LatestTable:
        """A new table below ``root`` with the current rows only."""
        compacted = LatestTable(self.spark, root, self.schema, self.key, self.order_col)
        compacted.merge(self.current())
        return compacted


def merge_by_priority(current: DataFrame, delivered: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Rows of ``current`` overridden per ``key`` by the greatest ``order`` row of ``delivered``."""
    cols = current.columns
    no_order = [F.lit(None).cast(delivered.schema[o].dataType).alias(f"_merge_{o}") for o in order]
    cur = current.select(*cols, F.lit(0).alias("_merge_src"), *no_order)
    new = delivered.select(*cols, F.lit(1).alias("_merge_src"), *[F.col(o).alias(f"_merge_{o}") for o in order])
    ranking = [F.col("_merge_src"), *[F.col(f"_merge_{o}") for o in order]]
    return latest_by_key(cur.unionByName(new), key, ranking)

# DuckDB statement stating the current-orders table after every arrival is merged.
ORDERS_UPSERT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM order_headers) r
WHERE rn = 1
"""
