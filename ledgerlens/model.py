"""The sales data model: four tables and how they bind.

``SalesTables`` bundles the account, product, order header and order line
tables. Operators take the bundle (or single DataFrames) and never read
storage themselves, so any source Spark can read binds the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ACCOUNTS_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("company_name", StringType()),
        StructField("contact_title", StringType()),
        StructField("city", StringType()),
        StructField("country", StringType()),
        StructField("phone", StringType()),
    ]
)

PRODUCTS_SCHEMA = StructType(
    [
        StructField("product_id", LongType()),
        StructField("product_name", StringType()),
        StructField("supplier_id", LongType()),
        StructField("category_id", LongType()),
        StructField("quantity_per_unit", StringType()),
        StructField("unit_price", DecimalType(12, 2)),
        StructField("units_in_stock", IntegerType()),
        StructField("discontinued", BooleanType()),
    ]
)

ORDERS_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("customer_id", StringType()),
        StructField("employee_id", LongType()),
        StructField("order_date", DateType()),
        StructField("required_date", DateType()),
        StructField("shipped_date", DateType()),
        StructField("ship_via", LongType()),
        StructField("freight", DecimalType(12, 2)),
        StructField("ship_name", StringType()),
        StructField("ship_city", StringType()),
        StructField("ship_country", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)

ORDER_LINES_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("product_id", LongType()),
        StructField("unit_price", DecimalType(12, 2)),
        StructField("quantity", IntegerType()),
        StructField("discount", DecimalType(3, 2)),
        StructField("loaded_at", TimestampType()),
    ]
)

LANDING_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

# Stored table names of the sales model, in load order.
TABLE_NAMES = ("accounts", "products", "order_headers", "order_lines")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class SalesTables:
    """The four sales tables an analysis runs over."""

    accounts: DataFrame
    products: DataFrame
    orders: DataFrame
    lines: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SalesTables":
        """Bind the tables stored as ``<folder>/<name>.parquet``."""
        return cls(
            accounts=read_table(spark, folder, "accounts"),
            products=read_table(spark, folder, "products"),
            orders=read_table(spark, folder, "order_headers"),
            lines=read_table(spark, folder, "order_lines"),
        )
