"""Markdown reports as datasets of ordered lines.

A report is a DataFrame of ``section, position, line``: sorting by the first
two gives the document. Headings and table headers come from small grouped
rows (a handful of segments, a bounded number of whales); table rows are
plain projections of the data, so no task ever holds a whole report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ledgerlens.functions.literals import literal_rows
from ledgerlens.functions.money import money_text, percent_text
from ledgerlens.operators.risk import band_of, hhi_value
from ledgerlens.session import ensure_checkpoint_dir

LINE_SCHEMA = StructType(
    [
        StructField("section", IntegerType()),
        StructField("position", IntegerType()),
        StructField("line", StringType()),
    ]
)

ROSTER_TITLE = "Active Customer Roster Report"
RISK_TITLE = "Revenue Concentration and Delivery Risk Briefing"


def _fixed(spark: SparkSession, rows: list[tuple[int, int, str]]) -> DataFrame:
    return literal_rows(spark, LINE_SCHEMA, rows)


def _lines(df: DataFrame, section: Column, position: Column, line: Column) -> DataFrame:
    return df.select(
        section.cast("int").alias("section"), position.cast("int").alias("position"), line.alias("line")
    )


def _text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def roster_report(roster: DataFrame, title: str = ROSTER_TITLE) -> DataFrame:
    """Customer roster: per segment a heading with its size, then a row per company.

    ``roster`` is the output of ``segment_roster``. Sections are numbered by
    ascending segment label; companies follow their roster position.
    """
    spark = roster.sparkSession
    sizes = roster.groupBy("segment").agg(F.max("segment_size").alias("size"))
    # At most one row per segment label, so a single-partition window is tiny.
    sections = F.broadcast(sizes.withColumn("section", F.row_number().over(Window.orderBy("segment"))))
    head = sections.select(
        "section",
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("p"), F.concat(F.lit("## Segment: "), F.upper("segment"), F.lit(" ("),
                                                       F.col("size").cast("string"), F.lit(" Companies)")).alias("l")),
                F.struct(F.lit(2).alias("p"), F.lit("| Company Name | Lifetime Spend | RFM Score |").alias("l")),
                F.struct(F.lit(3).alias("p"), F.lit("| :--- | :--- | :--- |").alias("l")),
                F.struct((F.col("size") + 4).cast("int").alias("p"), F.lit("").alias("l")),
            )
        ).alias("e"),
    )
    head = _lines(head, F.col("section"), F.col("e.p"), F.col("e.l"))
    rows = roster.join(sections.select("segment", "section"), "segment")
    row_line = F.concat(
        F.lit("| "), _text("company_name"), F.lit(" | "), money_text("monetary"),
        F.lit(" | R:"), _text("r_score"), F.lit(" F:"), _text("f_score"), F.lit(" M:"), _text("m_score"), F.lit(" |"),
    )
    body = _lines(rows, F.col("section"), F.col("position") + 3, row_line)
    top = _fixed(spark, [(0, 1, f"# {title}"), (0, 2, "")])
    return reduce(DataFrame.unionByName, [top, head, body])


TABLE_META_SCHEMA = StructType(
    [
        StructField("section", IntegerType()),
        StructField("heading", StringType()),
        StructField("header", StringType()),
        StructField("separator", StringType()),
        StructField("empty", StringType()),
    ]
)


def _table_sections(spark: SparkSession, items: DataFrame, tables: list[tuple[int, str, str, str]]) -> DataFrame:
    """Markdown table sections for small ``items`` (``section, _key, _name, line``).

    Each section in ``tables`` (section, heading, header, empty sentence)
    gets its heading, then its rows by ``_key`` descending (ties by name),
    or the sentence when it has none, then a blank line. One window numbers
    every table's rows and one grouped count decides header or sentence.
    """
    w = Window.partitionBy("section").orderBy(F.col("_key").desc(), F.col("_name").asc_nulls_first())
    rows = _lines(items, F.col("section"), F.row_number().over(w) + 3, F.col("line"))
    meta = literal_rows(
        spark,
        TABLE_META_SCHEMA,
        [(sec, heading, header, "| " + " | ".join([":---"] * (header.count("|") - 1)) + " |", empty)
         for sec, heading, header, empty in tables],
    )
    counts = items.groupBy("section").agg(F.count(F.lit(1)).alias("n"))
    n = F.coalesce(F.col("n"), F.lit(0))
    has = n > 0
    entries = F.array(
        F.struct(F.lit(1).alias("p"), F.col("heading").alias("l")),
        F.struct(F.lit(2).alias("p"), F.when(has, F.col("header")).otherwise(F.col("empty")).alias("l")),
        F.struct(F.when(has, F.lit(3)).alias("p"), F.col("separator").alias("l")),
        F.struct(F.when(has, n + 4).otherwise(F.lit(3)).cast("int").alias("p"), F.lit("").alias("l")),
    )
    fixed = meta.join(counts, "section", "left").select("section", F.explode(entries).alias("e"))
    fixed = fixed.where(F.col("e.p").isNotNull())
    return rows.unionByName(_lines(fixed, F.col("section"), F.col("e.p"), F.col("e.l")))


def risk_report(
    customer_shares: DataFrame,
    product_shares: DataFrame,
    hotspots: DataFrame,
    customer_whales: DataFrame,
    product_whales: DataFrame,
    whale_threshold: float = 10.0,
    hotspot_threshold: float = 15.0,
    title: str = RISK_TITLE,
) -> DataFrame:
    """Risk briefing: both concentration indices with bands, whale tables and hotspots.

    Each empty table is replaced by one sentence saying nothing crossed its
    threshold.
    """
    spark = customer_shares.sparkSession
    ensure_checkpoint_dir(spark)
    # The tables and figures are small (whales are at most 100 / threshold rows, hotspots one row
    # per destination); they are materialized once so no line branch recomputes them.
    figures = spark.range(1, numPartitions=1).select(
        hhi_value(customer_shares).alias("c_hhi"), hhi_value(product_shares).alias("p_hhi")
    ).checkpoint(eager=True)
    c_hhi, p_hhi = F.col("c_hhi"), F.col("p_hhi")
    index_lines = figures.select(
        F.explode(
            F.array(
                F.struct(F.lit(4).alias("p"), F.concat(F.lit("- Customer concentration (HHI): "),
                         F.format_string("%.2f", c_hhi), F.lit(" — "), band_of(c_hhi)).alias("l")),
                F.struct(F.lit(5).alias("p"), F.concat(F.lit("- Product concentration (HHI): "),
                         F.format_string("%.2f", p_hhi), F.lit(" — "), band_of(p_hhi)).alias("l")),
            )
        ).alias("e")
    )
    intro = reduce(
        DataFrame.unionByName,
        [
            _fixed(spark, [(0, 1, f"# {title}"), (0, 2, "")]),
            _fixed(spark, [
                (1, 1, "## 1. Revenue concentration"),
                (1, 2, "Herfindahl-Hirschman index of revenue shares (0 to 10,000): above 1,500 is moderate, above 2,500 high concentration."),
                (1, 3, ""),
                (1, 6, ""),
            ]),
            _lines(index_lines, F.lit(1), F.col("e.p"), F.col("e.l")),
            _fixed(spark, [
                (2, 1, "## 2. Single points of failure"),
                (2, 2, f"Accounts and product lines holding {whale_threshold:g}% or more of revenue."),
                (2, 3, ""),
            ]),
        ],
    )
    whale_line = F.concat(F.lit("| "), _text("company_name"), F.lit(" | "), money_text("monetary"),
                          F.lit(" | "), percent_text("revenue_share"), F.lit(" |"))
    product_line = F.concat(F.lit("| "), _text("product_name"), F.lit(" | "), money_text("total_revenue"),
                            F.lit(" | "), percent_text("revenue_share"), F.lit(" |"))
    hot_line = F.concat(F.lit("| "), _text("ship_country"), F.lit(" | "), _text("total_orders"), F.lit(" | "),
                        _text("late_orders"), F.lit(" | "), percent_text("late_rate"), F.lit(" |"))

    def item(df: DataFrame, section: int, key: str, name: str, line: Column) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"), F.col(key).cast("double").alias("_key"),
            F.col(name).alias("_name"), line.alias("line"),
        )

    items = reduce(
        DataFrame.unionByName,
        [
            item(customer_whales, 3, "revenue_share", "company_name", whale_line),
            item(product_whales, 4, "revenue_share", "product_name", product_line),
            item(hotspots, 5, "late_rate", "ship_country", hot_line),
        ],
    ).checkpoint(eager=True)
    tables = _table_sections(spark, items, [
        (3, "### Accounts", "| Account | Lifetime Spend | Share of Spend |",
         f"No account reaches {whale_threshold:g}% of company spend."),
        (4, "### Product lines", "| Product | Revenue | Share of Revenue |",
         f"No product line reaches {whale_threshold:g}% of product revenue."),
        (5, f"## 3. Late-shipment hotspots (late rate {hotspot_threshold:g}% or more)",
         "| Destination | Shipped Orders | Late Orders | Late Rate |",
         f"No destination has a late rate of {hotspot_threshold:g}% or more."),
    ])
    # Every part is bounded (fixed lines, whales, one row per destination): one partition holds it.
    return intro.unionByName(tables).coalesce(1)


def roster_report_sql(roster_sql: str, title: str = ROSTER_TITLE) -> str:
    """DuckDB statement for the roster lines over a segment roster statement."""
    return f"""
WITH r AS ({roster_sql}),
s AS (SELECT segment, MAX(segment_size) AS size, CAST(ROW_NUMBER() OVER (ORDER BY segment) AS INTEGER) AS section FROM r GROUP BY segment)
SELECT 0 AS section, 1 AS position, '# {title}' AS line
UNION ALL SELECT 0, 2, ''
UNION ALL SELECT section, 1, '## Segment: ' || upper(segment) || ' (' || CAST(size AS VARCHAR) || ' Companies)' FROM s
UNION ALL SELECT section, 2, '| Company Name | Lifetime Spend | RFM Score |' FROM s
UNION ALL SELECT section, 3, '| :--- | :--- | :--- |' FROM s
UNION ALL SELECT section, CAST(size + 4 AS INTEGER), '' FROM s
UNION ALL SELECT s.section, CAST(r.position + 3 AS INTEGER),
       '| ' || COALESCE(r.company_name, '') || ' | $' || COALESCE(format('{{:,.2f}}', CAST(r.monetary AS DOUBLE)), 'nan')
       || ' | R:' || CAST(r.r_score AS VARCHAR) || ' F:' || CAST(r.f_score AS VARCHAR) || ' M:' || CAST(r.m_score AS VARCHAR) || ' |'
FROM r JOIN s USING (segment)
"""
