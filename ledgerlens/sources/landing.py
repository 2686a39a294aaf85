"""Lenient reading of delivered CSV files.

Deliveries arrive as raw lines: ``file_name``, 1-based ``line_no`` and the
line's text. Line 1 of each file is its header. A data line with more
fields than its header is skipped and reported; a shorter one is padded
with NULL; blank lines are ignored. Empty fields and the NULL tokens read as
NULL, and a value that does not convert exactly to its column type is NULL.

Every step is a column expression or an equi-join with the per-file header
counts, so parsing scales with the number of lines and files.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from ledgerlens.functions.csvtext import exact_value, field_text, null_tokens, raw_fields
from ledgerlens.session import bounded_broadcast
from ledgerlens.sources.records import read_csv_records


@dataclass(frozen=True)
class CsvLayout:
    """A delivered file kind: its header names and the typed columns they bind to."""

    kind: str
    file_prefix: str
    columns: tuple[tuple[str, str, DataType], ...]  # (header name, column name, type)

    @property
    def header_names(self) -> list[str]:
        return [h for h, _, _ in self.columns]

    @property
    def header_line(self) -> str:
        return ",".join(self.header_names)


_S, _L, _I, _B, _D = StringType(), LongType(), IntegerType(), BooleanType(), DateType()
_PRICE, _DISCOUNT = DecimalType(12, 2), DecimalType(3, 2)

# The four delivered file kinds: header field, our column, type.
CUSTOMERS = CsvLayout(
    "customers",
    "customers-",
    (
        ("customerID", "customer_id", _S),
        ("companyName", "company_name", _S),
        ("contactTitle", "contact_title", _S),
        ("city", "city", _S),
        ("country", "country", _S),
        ("phone", "phone", _S),
    ),
)
PRODUCTS = CsvLayout(
    "products",
    "products",
    (
        ("productID", "product_id", _L),
        ("productName", "product_name", _S),
        ("supplierID", "supplier_id", _L),
        ("categoryID", "category_id", _L),
        ("quantityPerUnit", "quantity_per_unit", _S),
        ("unitPrice", "unit_price", _PRICE),
        ("unitsInStock", "units_in_stock", _I),
        ("discontinued", "discontinued", _B),
    ),
)
ORDERS = CsvLayout(
    "orders",
    "orders-",
    (
        ("orderID", "order_id", _L),
        ("customerID", "customer_id", _S),
        ("employeeID", "employee_id", _L),
        ("orderDate", "order_date", _D),
        ("requiredDate", "required_date", _D),
        ("shippedDate", "shipped_date", _D),
        ("shipVia", "ship_via", _L),
        ("freight", "freight", _PRICE),
        ("shipName", "ship_name", _S),
        ("shipCity", "ship_city", _S),
        ("shipCountry", "ship_country", _S),
    ),
)
ORDER_DETAILS = CsvLayout(
    "order_details",
    "order_details-",
    (
        ("orderID", "order_id", _L),
        ("productID", "product_id", _L),
        ("unitPrice", "unit_price", _PRICE),
        ("quantity", "quantity", _I),
        ("discount", "discount", _DISCOUNT),
    ),
)

LAYOUTS = {layout.kind: layout for layout in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_DETAILS)}


def is_of_kind(layout: CsvLayout) -> Column:
    """Whether a line's file is of one kind, by the prefix of its name without folders."""
    return F.substring_index("file_name", "/", -1).startswith(layout.file_prefix)


def files_of_kind(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """The delivered lines of one file kind."""
    return lines.where(is_of_kind(layout))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its ``fields``, ``field_count``, its file's header and ``status``.

    ``status`` is ``kept``, ``skipped`` (more fields than the header) or
    ``blank`` (nothing but white space). Lines of files without a header line are
    dropped. There is one header per file, broadcast after a size check, so the
    lines themselves are not shuffled.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", F.transform(raw_fields(F.col("line")), field_text).alias("header")
    )
    body = lines.where(F.col("line_no") > 1).withColumn("fields", raw_fields(F.col("line")))
    joined = body.join(bounded_broadcast(headers), "file_name").withColumns(
        {"field_count": F.size("fields"), "expected_count": F.size("header")}
    )
    status = (
        F.when(F.trim("line") == "", F.lit("blank"))
        .when(F.col("field_count") > F.col("expected_count"), F.lit("skipped"))
        .otherwise(F.lit("kept"))
    )
    return joined.withColumn("status", status)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines a lenient load skips for having more fields than their file's header."""
    return (
        classify_lines(lines)
        .where(F.col("status") == "skipped")
        .select("file_name", "line_no", "line", "field_count", "expected_count")
    )


def parse_kept(classified: DataFrame, layout: CsvLayout, keep_source: bool = True) -> DataFrame:
    """Typed rows of the kept lines of ``classified`` (see ``classify_lines``).

    Columns are found by their name in the file's header, whatever their order;
    one that a file lacks is NULL.
    """
    kept = classified.where(F.col("status") == "kept")
    named = kept.select("file_name", "line_no", *[
        field_text(F.get("fields", F.array_position("header", h).cast("int") - 1)).alias(f"_{col}") for h, col, _ in layout.columns
    ])
    typed = [exact_value(null_tokens(F.col(f"_{col}")), dtype).alias(col) for _, col, dtype in layout.columns]
    source = [F.col("file_name"), F.col("line_no")] if keep_source else []
    return named.select(*source, *typed)


def parse_delivered(lines: DataFrame, layout: CsvLayout, keep_source: bool = True) -> DataFrame:
    """Typed rows of every delivered file of one kind, read leniently."""
    return parse_kept(classify_lines(files_of_kind(lines, layout)), layout, keep_source)


def infer_layout(lines: DataFrame, kind: str = "inferred", file_prefix: str = "") -> CsvLayout:
    """A layout for delivered lines whose types are not declared.

    Column names come from the first file's header line (one line read on
    the driver). Each column gets the first of BIGINT, DOUBLE and STRING
    that every non-NULL field converts to, decided for all columns in one
    aggregate over the kept lines.
    """
    header = lines.where(F.col("line_no") == 1).orderBy("file_name").select("line").first()
    if header is None:
        raise ValueError("no header line to infer columns from")
    names = next(csv.reader([header["line"]]))
    text_layout = CsvLayout(kind, file_prefix, tuple((n, f"_c{i}", _S) for i, n in enumerate(names)))
    parsed = parse_kept(classify_lines(lines), text_layout, keep_source=False)
    checks = []
    for i in range(len(names)):
        c = F.col(f"_c{i}")
        checks += [
            F.count(c).alias(f"n{i}"),
            F.count(c.try_cast(LongType())).alias(f"l{i}"),
            F.count(c.try_cast(DoubleType())).alias(f"d{i}"),
        ]
    counts = parsed.agg(*checks).first()
    columns = []
    for i, name in enumerate(names):
        n = counts[f"n{i}"]
        dtype = _S
        if n and counts[f"l{i}"] == n:
            dtype = _L
        elif n and counts[f"d{i}"] == n:
            dtype = DoubleType()
        columns.append((name, name, dtype))
    return CsvLayout(kind, file_prefix, tuple(columns))


def read_csv_lenient(spark: SparkSession, path: str, layout: CsvLayout | None = None) -> DataFrame:
    """Read CSV files at ``path`` leniently into the typed columns of ``layout``.

    Quoted fields may hold line breaks, and a large file is read by several tasks.

    Without a layout, column names and types are inferred (``infer_layout``).
    """
    lines = read_csv_records(spark, path)
    if layout is None:
        layout = infer_layout(lines)
    return parse_kept(classify_lines(lines), layout, keep_source=False)


# DuckDB statements stating what the delivered-file queries return.
_FIELD_COUNT_SQL = "CAST(len(string_split(regexp_replace(line, '\"[^\"]*(?:\"\"[^\"]*)*\"', '', 'g'), ',')) AS INTEGER)"

_CLASSIFIED_SQL = f"""
WITH l AS (SELECT file_name, line_no, line, {_FIELD_COUNT_SQL} AS field_count FROM landing_lines),
h AS (SELECT file_name, field_count AS expected_count FROM l WHERE line_no = 1)
SELECT l.*, h.expected_count FROM l JOIN h USING (file_name) WHERE l.line_no > 1
"""

CSV_REJECTS_SQL = f"""
SELECT file_name, line_no, line, field_count, expected_count FROM ({_CLASSIFIED_SQL}) c
WHERE line <> '' AND field_count > expected_count
"""

LOAD_TABLES_SQL = f"""
SELECT k.table_name, 'loaded' AS status,
       CAST(COUNT(*) FILTER (WHERE c.line <> '' AND c.field_count <= c.expected_count) AS BIGINT) AS rows_loaded,
       CAST(COUNT(*) FILTER (WHERE c.line <> '' AND c.field_count > c.expected_count) AS BIGINT) AS rows_skipped
FROM (VALUES ('customers', 'customers-'), ('products', 'products'), ('orders', 'orders-'), ('order_details', 'order_details-')) k(table_name, prefix)
LEFT JOIN ({_CLASSIFIED_SQL}) c ON starts_with(c.file_name, k.prefix)
GROUP BY k.table_name
"""

TEXT_EXPORT_SQL = "SELECT line_no AS position, line FROM landing_lines WHERE file_name = 'products.csv'"


def _typed_field_sql(field: str, dtype: DataType) -> str:
    if isinstance(dtype, StringType):
        return field
    if isinstance(dtype, (LongType, IntegerType)):
        target = "BIGINT" if isinstance(dtype, LongType) else "INTEGER"
        return f"CASE WHEN regexp_full_match({field}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({field}) AS {target}) END"
    if isinstance(dtype, DecimalType):
        narrow = f"TRY_CAST({field} AS DECIMAL({dtype.precision},{dtype.scale}))"
        return f"CASE WHEN {narrow} = TRY_CAST({field} AS DECIMAL(38,18)) THEN {narrow} END"
    if isinstance(dtype, DateType):
        return (f"CASE WHEN regexp_full_match({field}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( 00:00:00(\\.0+)?)?') "
                f"THEN TRY_CAST(substr({field}, 1, 10) AS DATE) END")
    raise ValueError(f"no statement for {dtype}")


def delivered_rows_sql(layout: CsvLayout) -> str:
    """DuckDB statement for ``parse_delivered(landing_lines, layout)``."""
    unquote = ("CASE WHEN len(x) >= 2 AND starts_with(x, '\"') AND ends_with(x, '\"') "
               "THEN replace(substr(x, 2, len(x) - 2), '\"\"', '\"') ELSE x END")
    typed = ",\n       ".join(
        f"{_typed_field_sql(f'f[{i + 1}]', dtype)} AS {col}" for i, (_, col, dtype) in enumerate(layout.columns)
    )
    return f"""
WITH l AS (
  SELECT file_name, line_no, line,
         regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw
  FROM landing_lines WHERE starts_with(file_name, '{layout.file_prefix}')),
h AS (SELECT file_name, len(raw) AS expected FROM l WHERE line_no = 1),
k AS (
  SELECT l.file_name, l.line_no,
         list_transform(l.raw, lambda x: CASE WHEN ({unquote}) IN ('', 'NULL', 'NA', 'NaN', 'None') THEN NULL ELSE ({unquote}) END) AS f
  FROM l JOIN h USING (file_name)
  WHERE l.line_no > 1 AND l.line <> '' AND len(l.raw) <= h.expected)
SELECT file_name, line_no,
       {typed}
FROM k
"""


CSV_INGEST_SQL = delivered_rows_sql(ORDER_DETAILS)

ACCOUNTS_MERGE_SQL = f"""
WITH d AS ({delivered_rows_sql(CUSTOMERS)}),
latest AS (
  SELECT * EXCLUDE (file_name, line_no, rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY file_name DESC, line_no DESC) AS rn
    FROM d WHERE customer_id IS NOT NULL) r
  WHERE rn = 1)
SELECT * FROM latest
UNION ALL
SELECT a.* FROM accounts a WHERE NOT EXISTS (SELECT 1 FROM latest WHERE latest.customer_id = a.customer_id)
"""
