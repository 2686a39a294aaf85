"""The reporting job writes every deliverable, replaces them whole on a rerun, and raises on failure."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerlens.plans.pipeline import delivery_to_reports, run_reports
from ledgerlens.sources.export import read_csv_text, read_lines
from tests.builders import account, day, line, order, product, tables


def _small(spark):
    accounts = [account(f"A{i}", f"Company {i}") for i in range(7)]
    orders = [order(i, f"A{i % 7}", day(i), rd=day(i + 3), sd=day(i + (5 if i % 4 == 0 else 1)), country=f"C{i % 3}")
              for i in range(30)]
    lines = [line(i, 1 + i % 3, price=f"{i + 1}.00", qty=1 + i % 5) for i in range(30)]
    return tables(spark, accounts, [product(1, "P1"), product(2, "P2"), product(3, "P3")], orders, lines)


def test_rerun_replaces_every_deliverable(spark):
    t = _small(spark)
    out = os.path.join(tempfile.mkdtemp(prefix="reports-"), "out")
    first = {r.artifact: r.row_count for r in run_reports(spark, t, out).collect()}
    second = {r.artifact: r.row_count for r in run_reports(spark, t, out).collect()}
    assert first == second
    assert first["rfm_customer_segments.csv"] == 7
    assert read_csv_text(spark, f"{out}/rfm_customer_segments.csv").count() == 7
    assert read_csv_text(spark, f"{out}/top_products_revenue.csv").columns == ["Product Name", "Total Revenue"]
    assert read_csv_text(spark, f"{out}/shipping_delays_by_country.csv").count() == 3
    roster = [r.line for r in read_lines(spark, f"{out}/customer_roster_report.md").orderBy("position").collect()]
    assert roster[0] == "# Active Customer Roster Report"
    assert sum(1 for ln in roster if ln.startswith("| Company ") and not ln.startswith("| Company Name")) == 7
    risk_lines = [r.line for r in read_lines(spark, f"{out}/executive_risk_summary.md").collect()]
    assert any("HHI" in ln for ln in risk_lines)


def test_failure_raises(spark):
    t = _small(spark)
    broken = t.__class__(accounts=t.accounts.drop("company_name"), products=t.products, orders=t.orders, lines=t.lines)
    with pytest.raises(Exception):
        run_reports(spark, broken, os.path.join(tempfile.mkdtemp(prefix="reports-"), "out"))


def test_bucketed_orders_give_the_same_deliverables(spark):
    t = _small(spark)
    base = tempfile.mkdtemp(prefix="reports-")
    plain = {r.artifact: r.row_count for r in run_reports(spark, t, f"{base}/plain").collect()}
    bucketed = {r.artifact: r.row_count for r in run_reports(spark, t, f"{base}/bucketed", order_buckets=4).collect()}
    assert plain == bucketed
    a = sorted(tuple(r) for r in read_csv_text(spark, f"{base}/plain/rfm_customer_segments.csv").collect())
    b = sorted(tuple(r) for r in read_csv_text(spark, f"{base}/bucketed/rfm_customer_segments.csv").collect())
    assert a == b


def test_command_line_report_and_profile(spark, data_root, capsys):
    from ledgerlens.__main__ import main

    tables_dir = os.path.join(data_root, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="cli-report-"), "out")
    main(["report", tables_dir, out, "--order-buckets", "4"])
    printed = capsys.readouterr().out
    assert "rfm_customer_segments.csv" in printed and "executive_risk_summary.md" in printed
    assert read_csv_text(spark, f"{out}/rfm_customer_segments.csv").count() > 0
    main(["profile", tables_dir])
    printed = capsys.readouterr().out
    assert "order_lines" in printed and "distinct_count" in printed


def test_a_delivery_becomes_segments_and_reports(spark, tmp_path):
    # A made-up delivery: columns out of order, an over-long line and a repeated customer row.
    files = {
        "customers-000.csv": ["companyName,customerID", "Anna,A", "Bert,B", "Bert,B"],
        "products.csv": ["productID,productName", "1,Tea"],
        "orders-000.csv": ["orderID,customerID,orderDate", "1,A,2024-01-01 00:00:00.000", "2,B,2024-01-05 00:00:00.000", "3,B,2024-01-02,x,y"],
        "order_details-000.csv": ["orderID,productID,unitPrice,quantity,discount", "1,1,2.00,3,0", "2,1,1.50,2,0"],
    }
    rows = [(name, i, text) for name, lines in files.items() for i, text in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    for _ in range(2):
        segments = delivery_to_reports(spark, lines, str(tmp_path))
        found = {r.company_name: (r.recency, r.frequency, str(r.monetary)) for r in segments.collect()}
        assert found == {"Anna": (4, 1, "6.00"), "Bert": (0, 1, "6.00")}
    report = {r.table_name: (r.rows_loaded, r.rows_skipped) for r in spark.read.parquet(f"{tmp_path}/load_report").collect()}
    assert report == {"customers": (3, 0), "products": (1, 0), "orders": (2, 1), "order_details": (2, 0)}
    assert {p.name for p in (tmp_path / "reports").iterdir()} >= {"customer_roster_report.md", "executive_risk_summary.md", "top_products_revenue.csv"}
