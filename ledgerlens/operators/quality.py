"""Data-quality reports: broken links, repeated rows, invalid lines and odd dates.

Row-level checks are column expressions. Lookups against parent tables are
joins with the parents' distinct keys, and the child side is aggregated to
its distinct references first, so a hot reference (one product on a tenth
of all lines) is a single partial row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.money import REVENUE_TYPE, net_revenue
from ledgerlens.model import SalesTables
from ledgerlens.operators.revenue import header_copies
from ledgerlens.session import bounded_broadcast


def _failed_checks(checks: list[tuple[str, Column]]) -> Column:
    """Sorted names of the checks whose condition is true."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.array_sort(F.array_compact(flagged))


def link_report(link: str, child: DataFrame, ref: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose ``ref`` is NULL or matches no parent ``key``, for one link."""
    per_ref = child.groupBy(F.col(ref).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    joined = per_ref.join(keys, per_ref["_ref"] == keys["_key"], "left")
    orphan = F.col("_ref").isNotNull() & F.col("_key").isNull()
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_ref").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_refs"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(orphan).cast("bigint").alias("orphan_keys"),
    ).select(F.lit(link).alias("link"), "*")


def referential_integrity(t: SalesTables) -> DataFrame:
    """NULL and dangling references for each link between the sales tables."""
    return reduce(
        DataFrame.unionByName,
        [
            link_report("order_headers.customer_id->accounts", t.orders, "customer_id", t.accounts, "customer_id"),
            link_report("order_lines.order_id->order_headers", t.lines, "order_id", t.orders, "order_id"),
            link_report("order_lines.product_id->products", t.lines, "product_id", t.products, "product_id"),
        ],
    )


def duplicate_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Stored rows, distinct rows, extra copies and first-column keys held by several distinct rows."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy(F.col(f"`{df.columns[0]}`")).agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_k"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("_k"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.col("_rows") - F.col("_k")), F.lit(0)).cast("bigint").alias("extra_copies"),
        F.count_if(F.col("_k") > 1).cast("bigint").alias("repeated_keys"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """``duplicate_profile`` of every table, in one DataFrame."""
    return reduce(DataFrame.unionByName, [duplicate_profile(n, df) for n, df in tables.items()])


LINE_COLUMNS = ["order_id", "product_id", "unit_price", "quantity", "discount", "loaded_at"]


def check_order_lines(t: SalesTables) -> DataFrame:
    """Distinct order lines with ``copies`` and ``reasons`` (failed checks, sorted; empty when clean)."""
    distinct_lines = t.lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    orders = t.orders.select(F.col("order_id").alias("_oid")).distinct().withColumn("_has_order", F.lit(True))
    products = bounded_broadcast(
        t.products.select(F.col("product_id").alias("_pid")).distinct().withColumn("_has_product", F.lit(True))
    )
    flagged = distinct_lines.join(orders, distinct_lines["order_id"] == orders["_oid"], "left").join(
        products, F.col("product_id") == products["_pid"], "left"
    )
    reasons = _failed_checks(
        [
            ("bad_discount", (F.col("discount") < 0) | (F.col("discount") >= 1)),
            ("bad_quantity", F.col("quantity").isNull() | (F.col("quantity") <= 0)),
            ("null_discount", F.col("discount").isNull()),
            ("null_price", F.col("unit_price").isNull()),
            ("unknown_order", F.col("_has_order").isNull()),
            ("unknown_product", F.col("_has_product").isNull()),
        ]
    )
    return flagged.select(*LINE_COLUMNS, F.col("copies").cast("bigint").alias("copies"), reasons.alias("reasons"))


SPLIT_SCHEMA = (
    "order_id bigint, product_id bigint, unit_price decimal(12,2), quantity int, discount decimal(3,2), "
    "loaded_at timestamp, copies bigint, reasons array<string>"
)


def split_order_lines(t: SalesTables) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: distinct lines passing every check, and those failing any."""
    checked = check_order_lines(t)
    clean = checked.where(F.size("reasons") == 0).drop("reasons")
    quarantine = checked.where(F.size("reasons") > 0)
    return clean, quarantine


def write_split_order_lines(t: SalesTables, root: str) -> tuple[str, str]:
    """Write clean and quarantined lines in one pass; return their two table paths.

    The checks run once and the output is partitioned by ``split``, so the
    clean table is ``<root>/split=clean`` and the quarantine
    ``<root>/split=quarantine``; each reads as a table on its own. Clean
    lines carry an empty ``reasons`` list.
    """
    checked = check_order_lines(t)
    split = F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    root = root.rstrip("/")
    checked.withColumn("split", split).write.partitionBy("split").parquet(root)
    return f"{root}/split=clean", f"{root}/split=quarantine"


def read_split_order_lines(spark: SparkSession, root: str, split: str) -> DataFrame:
    """The ``clean`` or ``quarantine`` lines written below ``root``; empty when no line fell there."""
    rows = spark.read.schema(f"{SPLIT_SCHEMA}, split string").parquet(root)
    return rows.where(F.col("split") == split).drop("split")


def order_date_anomalies(orders: DataFrame) -> DataFrame:
    """Header rows whose dates are missing or contradictory, with the problems found."""
    problems = _failed_checks(
        [
            ("no_order_date", F.col("order_date").isNull()),
            ("no_required_date", F.col("required_date").isNull()),
            ("required_before_order", F.coalesce(F.col("required_date") < F.col("order_date"), F.lit(False))),
            ("shipped_before_order", F.coalesce(F.col("shipped_date") < F.col("order_date"), F.lit(False))),
        ]
    )
    checked = orders.select("order_id", "loaded_at", "order_date", "required_date", "shipped_date", problems.alias("problems"))
    return checked.where(F.size("problems") > 0)


def shared_company_names(accounts: DataFrame) -> DataFrame:
    """Company names held by two or more account ids, with those ids sorted."""
    named = accounts.where(F.col("company_name").isNotNull())
    grouped = named.groupBy("company_name").agg(
        F.count_distinct("customer_id").alias("account_count"),
        F.array_sort(F.collect_set("customer_id")).alias("customer_ids"),
    )
    return grouped.where(F.col("account_count") >= 2)


def revenue_reconciliation(t: SalesTables) -> DataFrame:
    """Line revenue split by which joins it survives, explaining the spend and revenue gap.

    Lines are summed per order and per product first; the joins then run on
    order and product scale. A line counts once per matching header row in
    the company total, as in the company spend join.
    """
    rev = net_revenue()
    per_order = t.lines.groupBy("order_id").agg(F.sum(rev).alias("rev"))
    per_product = t.lines.groupBy("product_id").agg(F.sum(rev).alias("rev"))

    accounts = t.accounts.select("customer_id").withColumn("_acct", F.lit(1))
    header_stats = (
        header_copies(t.orders, ("order_id", "customer_id"))
        .join(accounts, "customer_id", "left")
        .groupBy("order_id")
        .agg(
            F.sum("copies").alias("_headers"),
            F.coalesce(F.sum(F.when(F.col("_acct").isNotNull(), F.col("copies"))), F.lit(0)).alias("_with_account"),
        )
    )
    by_order = per_order.join(header_stats, "order_id", "left")
    zero = F.lit(0).cast(REVENUE_TYPE)

    def total(expr: Column) -> Column:
        return F.coalesce(F.sum(expr), zero).cast(REVENUE_TYPE)

    order_side = by_order.agg(
        total(F.col("rev")).alias("all_lines"),
        total(F.col("rev") * F.col("_with_account")).alias("company_total"),
        total(F.when(F.col("_headers").isNull(), F.col("rev"))).alias("no_order"),
        total(F.when(F.col("_with_account") == 0, F.col("rev") * F.col("_headers"))).alias("no_account"),
    )
    catalog = bounded_broadcast(t.products.select(F.col("product_id").alias("_pid")).withColumn("_n", F.lit(1)))
    by_product = per_product.join(catalog, per_product["product_id"] == catalog["_pid"], "left").groupBy(
        "product_id", "rev"
    ).agg(F.count("_n").alias("_matches"))
    product_side = by_product.agg(
        total(F.col("rev") * F.col("_matches")).alias("product_total"),
        total(F.when(F.col("_matches") == 0, F.col("rev"))).alias("no_product"),
    )
    p_total = product_side.select("product_total").scalar()
    p_none = product_side.select("no_product").scalar()
    return order_side.select(
        "all_lines",
        p_total.alias("product_total"),
        "company_total",
        p_none.alias("no_product"),
        "no_order",
        "no_account",
    )


# DuckDB statements stating what the quality queries return.
REFERENTIAL_INTEGRITY_SQL = " UNION ALL ".join(
    f"""
SELECT '{link}' AS link, CAST(COUNT(*) AS BIGINT) AS child_rows,
       CAST(COUNT(*) FILTER (WHERE c.{ref} IS NULL) AS BIGINT) AS null_refs,
       CAST(COUNT(*) FILTER (WHERE c.{ref} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{ref})) AS BIGINT) AS orphan_rows,
       CAST(COUNT(DISTINCT CASE WHEN c.{ref} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{ref}) THEN c.{ref} END) AS BIGINT) AS orphan_keys
FROM {child} c"""
    for link, child, ref, parent, key in [
        ("order_headers.customer_id->accounts", "order_headers", "customer_id", "accounts", "customer_id"),
        ("order_lines.order_id->order_headers", "order_lines", "order_id", "order_headers", "order_id"),
        ("order_lines.product_id->products", "order_lines", "product_id", "products", "product_id"),
    ]
)

ORDER_DATE_ANOMALIES_SQL = """
SELECT order_id, loaded_at, order_date, required_date, shipped_date, problems FROM (
  SELECT *, list_sort(list_filter([
      CASE WHEN order_date IS NULL THEN 'no_order_date' END,
      CASE WHEN required_date IS NULL THEN 'no_required_date' END,
      CASE WHEN required_date < order_date THEN 'required_before_order' END,
      CASE WHEN shipped_date < order_date THEN 'shipped_before_order' END], lambda x: x IS NOT NULL)) AS problems
  FROM order_headers) s
WHERE len(problems) > 0
"""

SHARED_COMPANY_NAMES_SQL = """
SELECT company_name, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS account_count,
       list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM accounts WHERE company_name IS NOT NULL
GROUP BY company_name HAVING COUNT(DISTINCT customer_id) >= 2
"""

ORDER_LINES_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT l.order_id, l.product_id, l.unit_price, l.quantity, l.discount, l.loaded_at,
         CAST(COUNT(*) AS BIGINT) AS copies,
         list_sort(list_filter([
           CASE WHEN l.discount < 0 OR l.discount >= 1 THEN 'bad_discount' END,
           CASE WHEN l.quantity IS NULL OR l.quantity <= 0 THEN 'bad_quantity' END,
           CASE WHEN l.discount IS NULL THEN 'null_discount' END,
           CASE WHEN l.unit_price IS NULL THEN 'null_price' END,
           CASE WHEN NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = l.order_id) THEN 'unknown_order' END,
           CASE WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id) THEN 'unknown_product' END
         ], lambda x: x IS NOT NULL)) AS reasons
  FROM order_lines l
  GROUP BY ALL) q
WHERE len(reasons) > 0
"""

REVENUE_RECONCILIATION_SQL = """
WITH l AS (SELECT order_id, product_id, unit_price * quantity * (1 - discount) AS rev FROM order_lines),
hs AS (SELECT h.order_id, COUNT(*) AS headers, COUNT(a.customer_id) AS with_account
       FROM order_headers h LEFT JOIN accounts a ON a.customer_id = h.customer_id GROUP BY h.order_id)
SELECT
  CAST(COALESCE((SELECT SUM(rev) FROM l), 0) AS DECIMAL(38,4)) AS all_lines,
  CAST(COALESCE((SELECT SUM(l.rev) FROM l JOIN products p ON l.product_id = p.product_id), 0) AS DECIMAL(38,4)) AS product_total,
  CAST(COALESCE((SELECT SUM(l.rev) FROM accounts a JOIN order_headers h ON a.customer_id = h.customer_id JOIN l ON l.order_id = h.order_id), 0) AS DECIMAL(38,4)) AS company_total,
  CAST(COALESCE((SELECT SUM(rev) FROM l WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)), 0) AS DECIMAL(38,4)) AS no_product,
  CAST(COALESCE((SELECT SUM(rev) FROM l WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = l.order_id)), 0) AS DECIMAL(38,4)) AS no_order,
  CAST(COALESCE((SELECT SUM(l.rev * hs.headers) FROM l JOIN hs ON l.order_id = hs.order_id WHERE hs.with_account = 0), 0) AS DECIMAL(38,4)) AS no_account
"""


def duplicate_rows_sql(tables: dict[str, str]) -> str:
    """Duplicate profile statement; ``tables`` maps table name to its first column."""
    return " UNION ALL ".join(
        f"""SELECT '{t}' AS table_name, CAST(SUM(c) AS BIGINT) AS row_count, CAST(COUNT(*) AS BIGINT) AS distinct_rows,
       CAST(SUM(c) - COUNT(*) AS BIGINT) AS extra_copies,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT "{k}" FROM (SELECT DISTINCT * FROM {t}) d GROUP BY "{k}" HAVING COUNT(*) > 1) r) AS repeated_keys
FROM (SELECT *, COUNT(*) AS c FROM {t} GROUP BY ALL) g"""
        for t, k in tables.items()
    )
