"""Analyses on small tables whose expected rows are written out by hand."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal as D

from ledgerlens.operators import facts, profiling, quality, revenue, risk, shipping
from ledgerlens.sources import landing, records
from tests.builders import T0, account, day, line, order, product, tables


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_duplicate_rows(spark):
    t = tables(spark, accounts=[account("A", "x"), account("A", "x"), account("A", "y"), account("B", "x"), account(None, "z")])
    assert rows(quality.duplicate_rows({"accounts": t.accounts, "products": t.products})) == [
        ("accounts", 5, 4, 1, 1), ("products", 0, 0, 0, 0),
    ]


def test_referential_integrity(spark):
    t = tables(
        spark, accounts=[account("A", "x")], products=[product(1, "P")],
        orders=[order(1, "A", day(0)), order(2, None, day(0)), order(3, "Z", day(0)), order(4, "Z", day(0))],
        lines=[line(1, 1), line(9, 1), line(9, 7), line(None, 8)],
    )
    assert rows(quality.referential_integrity(t)) == [
        ("order_headers.customer_id->accounts", 4, 1, 2, 1),
        ("order_lines.order_id->order_headers", 4, 1, 2, 1),
        ("order_lines.product_id->products", 4, 0, 2, 2),
    ]


def test_column_null_counts(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, "a"), (None, None)], "n long, s string")
    got = {r.column_name: r.asDict() for r in profiling.column_null_counts({"t": df}).collect()}
    assert [(got[c]["row_count"], got[c]["null_count"], got[c]["distinct_count"]) for c in ("n", "s")] == [(4, 1, 2), (4, 2, 1)]


def test_order_date_anomalies(spark):
    t = tables(spark, orders=[
        order(1, "A", day(5), day(9), day(6)), order(2, "A", None, day(9)), order(3, "A", day(5), day(4), day(3)), order(4, "A", day(5)),
    ])
    assert [(r.order_id, r.problems) for r in quality.order_date_anomalies(t.orders).orderBy("order_id").collect()] == [
        (2, ["no_order_date"]), (3, ["required_before_order", "shipped_before_order"]), (4, ["no_required_date"]),
    ]


def test_shared_company_names(spark):
    t = tables(spark, accounts=[account("B", "x"), account("A", "x"), account("A", "x"), account("C", "X"), account("D", None), account("E", None)])
    assert rows(quality.shared_company_names(t.accounts)) == [("x", 2, ["A", "B"])]


def test_late_orders_of_hotspots_and_segments(spark):
    orders = [order(1, "A", day(0), day(3), day(5), "HOT"), order(2, "B", day(0), day(3), day(3), "HOT"),
              order(3, "B", day(0), day(3), day(9), "COOL")] + [order(10 + i, "B", day(0), day(3), day(1), "COOL") for i in range(9)]
    orders.append(order(30, "A", day(0), day(3), None, "HOT"))
    t = tables(spark, accounts=[account("A", "a"), account("B", "b")], orders=orders)
    assert [(r.order_id, r.days_late) for r in shipping.hotspot_late_orders(t.orders, 15.0).collect()] == [(1, 2)]
    segments = spark.createDataFrame([("a", "One"), ("b", "Two")], "company_name string, segment string")
    assert rows(shipping.segment_late_rates(t, segments)) == [("One", 1, 1, 100.0), ("Two", 11, 1, 100 / 11)]


def test_carrier_delays(spark):
    made = [order(1, "A", day(0), day(3), day(4)), order(2, "A", day(0), None, day(1)), order(3, "A", None, day(3), day(3)), order(4, "A", day(0))]
    assert rows(shipping.carrier_delays(tables(spark, orders=made).orders)) == [(1, 3, D("2.50"), 1, 100 / 3)]


def test_monthly_revenue_counts_an_order_once(spark):
    t = tables(
        spark, orders=[order(1, "A", day(0)), order(1, "A", day(0)), order(2, "A", day(40)), order(3, "A", None), order(4, "A", day(1))],
        lines=[line(1, 1, "2.00"), line(1, 2, "3.00", 2, "0.50"), line(2, 1), line(3, 1)],
    )
    assert rows(revenue.monthly_revenue(t)) == [(None, 1, D("1.0000")), (day(0), 1, D("5.0000")), (day(31), 1, D("1.0000"))]


def test_ten_equal_companies_are_ten_whales(spark):
    spend = spark.createDataFrame([(f"c{i}", D("0.57")) for i in range(10)], "company_name string, monetary decimal(38,2)")
    shares = risk.customer_revenue_share(spend)
    assert {r.revenue_share for r in risk.whales(shares, 10.0).collect()} == {10.0} and risk.whales(shares, 10.0).count() == 10


def test_whales_with_negative_spend_and_indicators(spark):
    names = [f"c{i}" for i in range(12)]
    orders = [order(i, n, day(0), day(1), day(2), "HOT") for i, n in enumerate(names)]
    t = tables(spark, [account(n, n) for n in names], [product(1, "P"), product(2, "Q")], orders,
               [line(i, 1 + i % 2, "10.00", 1 if i < 11 else -10) for i in range(12)])
    spend = spark.createDataFrame([(n, D(10 if i < 11 else -100)) for i, n in enumerate(names)], "company_name string, monetary decimal(38,2)")
    shares = risk.customer_revenue_share(spend)
    top = rows(risk.whale_top_products(t, shares, 10.0).select("company_name", "revenue_share", "rank", "product_name", "total_spent"))
    assert top == sorted([(f"c{i}", 100.0, 1, "PQ"[i % 2], D("10.0000")) for i in range(11)], key=str)
    products = risk.product_revenue_share(revenue.product_revenue(t))
    got = risk.risk_indicators(spark, shares, products, shipping.late_rates(t.orders)).collect()[0]
    assert (got.customer_hhi, got.customer_whales, got.product_whales, got.hotspots) == (11 * 100.0**2 + 1000.0**2, 11, 1, 1)


def test_clean_lines_leave_an_empty_quarantine(spark):
    t = tables(spark, products=[product(1, "P")], orders=[order(1, "A", day(0))], lines=[line(1, 1)])
    root = tempfile.mkdtemp(prefix="split-") + "/lines"
    quality.write_split_order_lines(t, root)
    assert quality.read_split_order_lines(spark, root, "quarantine").collect() == []
    assert rows(quality.read_split_order_lines(spark, root, "clean")) == [(1, 1, D("1.00"), 1, D("0.00"), T0, 1, [])]


def test_csv_columns_are_found_by_name_and_files_read_in_splits(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "order_details-000.csv"), "w") as f:
        f.write("productID,orderID,quantity,unitPrice,discount\n" + "".join(f"{i},{i + 1000},1,2.50,0\n" for i in range(3000)) + "   \n")
    with open(os.path.join(folder, "order_details-001.csv"), "w") as f:
        f.write("orderID,productID,unitPrice\n7,8,\"1.25\"\n9,1\"0,3\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = records.read_csv_records(spark, folder)
        assert lines.rdd.getNumPartitions() > 2
        got = rows(landing.parse_delivered(lines, landing.ORDER_DETAILS, keep_source=True))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 3002
    assert {(r[1], r[3], r[2]) for r in got if r[0].endswith("000.csv")} == {(i + 2, i, i + 1000) for i in range(3000)}
    assert [r[2:] for r in got if r[0].endswith("001.csv")] == [(7, 8, D("1.25"), None, None), (9, None, D("3.00"), None, None)]


def test_segment_changes_between_two_dates(spark):
    names = "abcde"
    # By day 10 company e leads; later orders put a in front and leave e behind.
    orders = [order(i, n, day(i)) for i, n in enumerate(names)] + [order(10 + i, "e", day(9)) for i in range(3)] + [order(20 + i, "a", day(40 + i)) for i in range(9)]
    lines = [line(i, 1, f"{i + 1}.00") for i in range(5)] + [line(10 + i, 1, "9.00") for i in range(3)] + [line(20 + i, 1, "90.00") for i in range(9)]
    t = tables(spark, [account(n, n) for n in names], [product(1, "P")], orders, lines)
    there = {r.company_name: (r.from_segment, r.to_segment) for r in facts.segment_migration(t, day(10), day(60)).collect()}
    back = {r.company_name: (r.to_segment, r.from_segment) for r in facts.segment_migration(t, day(60), day(10)).collect()}
    assert there == back and there["a"] == ("Hibernating", "Champions")
    assert facts.segment_migration(t, day(10), day(10)).count() == 0
