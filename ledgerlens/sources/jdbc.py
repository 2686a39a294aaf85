"""Reading tables and query results over JDBC, split into parallel ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_sql(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` or the result of ``query`` from the database at ``url``.

    With ``partition_column`` (numeric), the read is split into
    ``num_partitions`` range queries between the column's minimum and
    maximum. Spark adds ``IS NULL`` to the first range, so rows whose split
    column is NULL are read exactly once.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    source = table if table is not None else f"({query}) ledgerlens_src"
    opts = {"url": url, "dbtable": source, **(properties or {})}
    reader = spark.read.format("jdbc").options(**opts)
    if partition_column is None:
        return reader.load()
    bounds_query = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {source}) ledgerlens_bounds"
    bounds = spark.read.format("jdbc").options(**{**opts, "dbtable": bounds_query}).load().first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return reader.load()
    return (
        reader.option("partitionColumn", partition_column)
        .option("lowerBound", str(lo))
        .option("upperBound", str(int(hi) + 1))
        .option("numPartitions", str(num_partitions))
        .load()
    )
