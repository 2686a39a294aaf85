"""Semantic rules of the analytics, checked on small hand-built tables."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import rounded_mean
from ledgerlens.operators import quality, revenue, rfm, risk, shipping
from ledgerlens.operators import ranking
from tests.builders import account, day, line, order, product, tables


def _companies(spark, n, freq=lambda i: 1):
    accounts, orders, lines = [], [], []
    oid = 0
    for i in range(n):
        accounts.append(account(f"C{i:04d}", f"Company {i:04d}"))
        for _ in range(freq(i)):
            oid += 1
            orders.append(order(oid, f"C{i:04d}", day(i)))
            lines.append(line(oid, 1, price=f"{i + 1}.00"))
    return tables(spark, accounts, [product(1, "P")], orders, lines)


@pytest.mark.parametrize("n,sizes", [(3, [1, 1, 1]), (7, [2, 2, 1, 1, 1]), (67, [14, 14, 13, 13, 13])])
def test_tile_sizes_follow_ntile(spark, n, sizes):
    scores = rfm.rfm_scores(rfm.rfm_base(_companies(spark, n))).collect()
    counts = Counter(r.m_score for r in scores)
    assert [counts[k] for k in sorted(counts)] == sizes


def test_equal_values_split_by_name(spark):
    scores = rfm.rfm_scores(rfm.rfm_base(_companies(spark, 5))).orderBy("company_name").collect()
    assert [r.f_score for r in scores] == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("pivots", [40, 300, 20_000])
def test_tiles_equal_ntile_however_few_pivots_are_drawn(spark, monkeypatch, pivots):
    monkeypatch.setattr(ranking, "PIVOT_ROWS", pivots)
    df = spark.range(0, 2503).select(
        F.when(F.col("id") % 3 > 0, F.col("id") % 37).alias("v"), F.format_string("n%05d", (F.col("id") * 7919) % 2503).alias("name")
    ).repartition(7)
    specs = [("t", [ranking.SortKey("v", descending=True), ranking.SortKey("name")]), ("u", [ranking.SortKey("v", nulls_first=False), ranking.SortKey("name")])]
    got = {r.name: (r.t, r.u) for r in ranking.assign_tiles(df, specs, 5).collect()}
    plain = df.select(
        "name", F.ntile(5).over(Window.orderBy(F.col("v").desc_nulls_first(), "name")).alias("t"),
        F.ntile(5).over(Window.orderBy(F.col("v").asc_nulls_last(), "name")).alias("u"),
    )
    assert got == {r.name: (r.t, r.u) for r in plain.collect()}


def test_boundary_rows_among_equal_keys(spark, monkeypatch):
    monkeypatch.setattr(ranking, "PIVOT_ROWS", 50)
    df = spark.range(1000).select((F.col("id") >= 600).cast("int").alias("v"))
    assert ranking.rows_at(df, [ranking.SortKey("v")], [1, 600, 601, 1000], 1000) == {1: (0,), 600: (0,), 601: (1,), 1000: (1,)}


def test_segment_rules_over_all_triples(spark):
    triples = spark.createDataFrame(
        [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)], "r_score int, f_score int, m_score int"
    )
    labels = Counter(r.segment for r in rfm.rfm_segments(triples).collect())
    assert labels == {
        "Champions": 8, "At Risk / Can't Lose": 32, "Loyal Customers": 21, "New Customers": 20, "Hibernating": 44,
    }
    assert rfm.rfm_segments(spark.createDataFrame([(5, 3, 2)], "r_score int, f_score int, m_score int")).first().segment == "Hibernating"


def test_base_merges_names_and_uses_global_anchor(spark):
    t = tables(
        spark,
        accounts=[account("A1", "Same"), account("A2", "Same"), account("B1", "Other")],
        products=[product(1, "P")],
        orders=[
            order(1, "A1", day(0)), order(2, "A2", day(5)), order(3, "B1", day(2)),
            order(4, "NOPE", day(30)),  # latest order, no account and no lines: still the anchor
            order(5, "a1", day(9)),  # differs by case: no account
        ],
        lines=[line(1, 1), line(1, 1), line(1, 1), line(2, 1, price="0.25", qty=1, disc="0.50"), line(3, 1), line(5, 1)],
    )
    base = {r.company_name: r for r in rfm.rfm_base(t).collect()}
    assert set(base) == {"Same", "Other"}
    assert base["Same"].frequency == 2
    assert base["Same"].recency == 25
    assert base["Same"].monetary == Decimal("3.1250")
    scores = {r.company_name: r for r in rfm.rfm_scores(rfm.rfm_base(t)).collect()}
    assert scores["Same"].monetary == Decimal("3.13")


def test_null_recency_sorts_first(spark):
    t = tables(
        spark,
        accounts=[account("A", "Alpha"), account("B", "Beta")],
        products=[product(1, "P")],
        orders=[order(1, "A", None), order(2, "B", day(3))],
        lines=[line(1, 1), line(2, 1)],
    )
    scores = {r.company_name: r for r in rfm.rfm_scores(rfm.rfm_base(t)).collect()}
    assert scores["Alpha"].recency is None and scores["Alpha"].r_score == 1


@pytest.mark.parametrize("total,count,expected", [(1, 8, "0.13"), (-1, 8, "-0.13"), (2, 3, "0.67"), (5, 2, "2.50"), (0, 3, "0.00")])
def test_rounded_mean_is_half_away_from_zero(spark, total, count, expected):
    df = spark.createDataFrame([(total, count)], "s bigint, n bigint")
    assert df.select(rounded_mean(F.col("s"), F.col("n")).alias("m")).first().m == Decimal(expected)


def test_late_rules(spark):
    t = tables(
        spark,
        orders=[
            order(1, "A", day(0), rd=day(5), sd=day(5), country="C"),  # on the required date: not late
            order(2, "A", day(0), rd=None, sd=day(9), country="C"),  # no required date: counted, not late
            order(3, "A", day(0), rd=day(5), sd=None, country="C"),  # unshipped: not counted
            order(4, "A", day(3), rd=day(5), sd=day(6), country="C"),  # late
            order(5, "A", day(3), rd=day(5), sd=day(1), country=None),  # negative delay kept
        ],
    )
    delays = {r.ship_country: r for r in shipping.shipping_delays(t.orders).collect()}
    assert delays["C"].total_orders == 3 and delays["C"].late_shipments == 1
    assert delays["C"].avg_days_to_ship == Decimal("5.67")  # (5 + 9 + 3) / 3
    assert delays[None].avg_days_to_ship == Decimal("-2.00")


def test_three_late_of_twenty_is_a_hotspot(spark):
    rows = [order(i, "A", day(0), rd=day(1), sd=day(2 if i < 3 else 1), country="Z") for i in range(20)]
    hot = shipping.late_hotspots(shipping.late_rates(tables(spark, orders=rows).orders), 15.0).collect()
    assert [(r.ship_country, r.late_orders, r.total_orders) for r in hot] == [("Z", 3, 20)]


@pytest.mark.parametrize(
    "values,hhi,band",
    [
        ([1] * 10, 1000.0, "HEALTHY DIVERSIFICATION"),
        ([20, 20, 20, 10, 10, 5, 5, 5, 5], 1500.0, "HEALTHY DIVERSIFICATION"),
        ([1] * 4, 2500.0, "MODERATE CONCENTRATION"),
        ([7], 10000.0, "HIGH CONCENTRATION"),
        ([], 0.0, "HEALTHY DIVERSIFICATION"),
        ([0, 0], 0.0, "HEALTHY DIVERSIFICATION"),
    ],
)
def test_hhi_examples(spark, values, hhi, band):
    df = spark.createDataFrame([(f"c{i}", Decimal(v)) for i, v in enumerate(values)], "company_name string, monetary decimal(38,2)")
    shares = risk.revenue_share(df, "monetary")
    row = risk.hhi(shares).first()
    assert row.hhi == pytest.approx(hhi) and row.band == band


def test_ten_equal_companies_are_all_whales(spark):
    df = spark.createDataFrame([(f"c{i}", Decimal(3)) for i in range(10)], "company_name string, monetary decimal(38,2)")
    assert risk.whales(risk.revenue_share(df, "monetary"), 10.0).count() == 10


def test_line_without_order_counts_for_products_only(spark):
    t = tables(
        spark,
        accounts=[account("A", "Alpha")],
        products=[product(1, "P")],
        orders=[order(1, "A", day(0))],
        lines=[line(1, 1, price="2.00"), line(99, 1, price="5.00"), line(1, 7, price="3.00")],
    )
    assert revenue.product_revenue(t).first().total_revenue == Decimal("7.0000")
    assert rfm.rfm_base(t).first().monetary == Decimal("5.0000")
    rec = quality.revenue_reconciliation(t).first()
    assert (rec.all_lines, rec.product_total, rec.company_total, rec.no_product, rec.no_order, rec.no_account) == (
        Decimal("10"), Decimal("7"), Decimal("5"), Decimal("3"), Decimal("5"), Decimal("0"),
    )


def test_quarantine_reasons(spark):
    t = tables(
        spark,
        products=[product(1, "P")],
        orders=[order(1, "A", day(0))],
        lines=[line(1, 1), line(1, 1), line(1, 1, price=None, qty=0, disc="1.00"), line(2, 9, disc=None)],
    )
    clean, bad = quality.split_order_lines(t)
    assert [(r.copies) for r in clean.collect()] == [2]
    reasons = sorted(tuple(r.reasons) for r in bad.collect())
    assert reasons == [
        ("bad_discount", "bad_quantity", "null_price"),
        ("null_discount", "unknown_order", "unknown_product"),
    ]


def test_rank_within_groups_equals_row_number(spark):
    df = spark.range(0, 3001).select(
        F.when(F.col("id") % 5 == 0, None).otherwise(F.when(F.col("id") % 3 == 0, "big").otherwise("small")).alias("g"),
        (F.col("id") % 17).alias("v"),
        F.format_string("n%05d", F.col("id")).alias("name"),
    ).repartition(6)
    order = [F.col("v").desc_nulls_last(), F.col("name").asc_nulls_first()]
    got = {r.name: r.position for r in ranking.rank_within_groups(df, "g", order).collect()}
    plain = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got == {r.name: r.position for r in plain.collect()} and len(got) == 3001


def test_segment_profile_with_all_spend_null(spark):
    segments = spark.createDataFrame(
        [("a", 3, 1, None, "Hibernating"), ("b", None, 2, None, "Hibernating")],
        "company_name string, recency int, frequency long, monetary decimal(38,2), segment string",
    )
    row = rfm.segment_profile(segments).first()
    assert (row.avg_recency, row.avg_frequency, row.avg_monetary) == (3.0, 1.5, None)


def test_repeated_header_rows_each_count(spark):
    t = tables(
        spark,
        accounts=[account("A", "Alpha")],
        products=[product(1, "P"), product(2, "Q")],
        orders=[order(1, "A", day(0))] * 50 + [order(2, "A", day(3))],
        lines=[line(1, 1, price="2.00", qty=3), line(1, 2, price="1.00"), line(2, 1, price="5.00")],
    )
    base = rfm.rfm_base(t).first()
    assert (base.frequency, base.monetary) == (2, Decimal("355.0000"))
    top = {r.product_name: (r.total_quantity, r.total_spent) for r in revenue.top_products_per_company(t).collect()}
    assert top == {"P": (151, Decimal("305.0000")), "Q": (50, Decimal("50.0000"))}


def test_late_rates_from_delays_equal_late_rates(spark, sf001):
    from ledgerlens.model import read_table
    from tests.conftest import rows_of

    orders = read_table(spark, sf001, "order_headers")
    derived = shipping.late_rates_from_delays(shipping.shipping_delays(orders))
    assert rows_of(derived.collect()) == rows_of(shipping.late_rates(orders).collect())


def test_split_lines_written_in_one_pass(spark):
    import tempfile

    t = tables(
        spark,
        products=[product(1, "P")],
        orders=[order(1, "A", day(0))],
        lines=[line(1, 1), line(1, 1), line(1, 1, price=None)],
    )
    clean_path, bad_path = quality.write_split_order_lines(t, tempfile.mkdtemp(prefix="split-") + "/lines")
    clean = spark.read.parquet(clean_path).collect()
    bad = spark.read.parquet(bad_path).collect()
    assert [(r.copies, list(r.reasons)) for r in clean] == [(2, [])]
    assert [list(r.reasons) for r in bad] == [["null_price"]]
