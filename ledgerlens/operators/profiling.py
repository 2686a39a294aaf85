"""Table profiling: schemas, previews, row counts and per-column statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ledgerlens.functions.literals import literal_rows

COLUMNS_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("ordinal_position", IntegerType()),
        StructField("column_name", StringType()),
        StructField("data_type", StringType()),
    ]
)


def table_columns(spark: SparkSession, tables: dict[str, DataFrame], names: list[str] | None = None) -> DataFrame:
    """Every column of each table in position order with its short lower-case type name.

    ``names`` keeps only those tables. Built from the schemas alone; no data
    is read.
    """
    rows = [
        (name, i + 1, field.name, field.dataType.simpleString())
        for name, df in tables.items()
        if names is None or name in names
        for i, field in enumerate(df.schema.fields)
    ]
    return literal_rows(spark, COLUMNS_SCHEMA, rows)


def preview(df: DataFrame, columns: list[str] | None = None, n: int = 5, order_by: list[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows of the chosen columns in the stated order (a top-n, not a full sort)."""
    out = df.select(*columns) if columns else df
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows per table, repeats and NULL rows included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def shipped_orders_preview(orders: DataFrame, n: int = 5) -> DataFrame:
    """Id, destination and the three dates of the ``n`` shipped header rows with the smallest ids."""
    cols = ["order_id", "ship_country", "order_date", "shipped_date", "required_date"]
    shipped = orders.where(F.col("shipped_date").isNotNull()).select(*cols)
    return shipped.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def column_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Per column of one table: rows, NULLs and exact distinct non-NULL values.

    One aggregate computes every statistic; Spark evaluates the distinct
    counts together, each column deduplicated map-side.
    """
    cols = df.columns
    stats = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        stats.append(F.count(F.col(f"`{c}`")).alias(f"_nn{i}"))
        stats.append(F.count_distinct(F.col(f"`{c}`")).alias(f"_d{i}"))
    one = df.agg(*stats)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_nn{i}").alias("non_null"),
                F.col(f"_d{i}").alias("distinct_count"),
            )
            for i, c in enumerate(cols)
        ]
    )
    exploded = one.select("_rows", F.explode(entries).alias("e"))
    return exploded.select(
        F.lit(table_name).alias("table_name"),
        F.col("e.column_name").alias("column_name"),
        F.col("_rows").alias("row_count"),
        (F.col("_rows") - F.col("e.non_null")).alias("null_count"),
        F.col("e.distinct_count").cast("bigint").alias("distinct_count"),
    )


def column_null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``column_profile`` of every table, in one DataFrame."""
    return reduce(DataFrame.unionByName, [column_profile(n, df) for n, df in tables.items()])


# DuckDB statements stating what the profiling queries return.
TABLE_PREVIEW_SQL = "SELECT product_id, product_name FROM products ORDER BY product_id LIMIT 5"

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {t}"
    for t in ("accounts", "products", "order_headers", "order_lines", "landing_lines")
)

SHIPPED_ORDERS_PREVIEW_SQL = """
SELECT order_id, ship_country, order_date, shipped_date, required_date FROM order_headers
WHERE shipped_date IS NOT NULL
ORDER BY order_id, ship_country NULLS FIRST, order_date NULLS FIRST, shipped_date NULLS FIRST, required_date NULLS FIRST
LIMIT 5
"""

TABLE_COLUMNS_SQL = """
SELECT table_name, CAST(ordinal_position AS INTEGER) AS ordinal_position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
            ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('accounts', 'products', 'order_headers', 'order_lines', 'landing_lines')
"""


def column_null_counts_sql(columns: dict[str, list[str]]) -> str:
    """Per-column profile statement for the given table columns."""
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, "
        f"CAST(COUNT(*) - COUNT(\"{c}\") AS BIGINT) AS null_count, CAST(COUNT(DISTINCT \"{c}\") AS BIGINT) AS distinct_count FROM {t}"
        for t, cols in columns.items()
        for c in cols
    )
