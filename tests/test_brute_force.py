"""Queries without a SQL statement, checked against brute-force Python or their error bounds."""

from __future__ import annotations

import csv
import datetime as dt
import math
import os
import re
from collections import defaultdict
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators import approx, rfm
from ledgerlens.plans import reports

NULLS = {"", "NULL", "NA", "NaN", "None"}


def _convert(text, kind):
    if text is None or text in NULLS:
        return None
    if kind == "str":
        return text
    if kind == "int":
        return int(text) if re.fullmatch(r"\s*[+-]?\d+\s*", text) else None
    if kind.startswith("dec"):
        scale = int(kind[3:])
        try:
            d = Decimal(text.strip())
        except InvalidOperation:
            return None
        return d if d == d.quantize(Decimal(1).scaleb(-scale)) else None
    if kind == "date":
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})( 00:00:00(\.0+)?)?", text)
        return dt.date(int(m[1]), int(m[2]), int(m[3])) if m else None
    raise ValueError(kind)


def _brute_parse(lines, prefix, kinds):
    """Lenient CSV load in plain Python: csv module fields, skip long rows, pad short ones."""
    files = defaultdict(dict)
    for r in lines:
        if r["file_name"].startswith(prefix):
            files[r["file_name"]][r["line_no"]] = r["line"]
    out = {}
    for name, by_no in files.items():
        if 1 not in by_no:
            continue
        expected = len(next(csv.reader([by_no[1]])))
        for no, text in by_no.items():
            if no == 1 or text == "":
                continue
            fields = next(csv.reader([text]))
            if len(fields) > expected:
                continue
            fields += [None] * (len(kinds) - len(fields))
            out[(name, no)] = tuple(_convert(f, k) for f, k in zip(fields, kinds))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _landing(folder):
    return pq.read_table(os.path.join(folder, "landing_lines.parquet")).to_pylist()


def test_csv_ingest_matches_python_csv(spark, tables_dir):
    want = _brute_parse(_landing(tables_dir), "order_details-", ["int", "int", "dec2", "int", "dec2"])
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in jobs.csv_ingest(spark, tables_dir).collect()}
    assert got == want


def test_accounts_merge_matches_python(spark, tables_dir):
    delivered = _brute_parse(_landing(tables_dir), "customers-", ["str"] * 6)
    accounts = {r["customer_id"]: tuple(r.values()) for r in pq.read_table(os.path.join(tables_dir, "accounts.parquet")).to_pylist()}
    for key in sorted(delivered):
        row = delivered[key]
        if row[0] is not None:
            accounts[row[0]] = row
    got = {r.customer_id: tuple(r) for r in jobs.accounts_merge(spark, tables_dir).collect()}
    assert got == accounts


def _orders(sf001):
    return pq.read_table(os.path.join(sf001, "order_headers.parquet")).to_pylist()


def test_delay_quantiles_within_bound(spark, tables_dir):
    groups = defaultdict(list)
    for r in _orders(tables_dir):
        if r["shipped_date"] is not None and r["order_date"] is not None:
            groups[r["ship_country"]].append((r["shipped_date"] - r["order_date"]).days)
    got = {r.ship_country: r for r in jobs.delay_quantiles_approx(spark, tables_dir).collect()}
    assert set(got) == set(groups)
    for country, ds in groups.items():
        ds.sort()
        n = len(ds)
        assert got[country].shipped_orders == n
        slack = math.ceil(0.01 * n)
        for q, value in ((0.5, got[country].median_days), (0.9, got[country].p90_days)):
            target = math.ceil(q * n)
            allowed = {ds[p - 1] for p in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert value in allowed, (country, q)


def test_company_frequency_within_bound(spark, tables_dir):
    exact = {r.company_name: r.frequency for r in jobs.rfm_base(spark, tables_dir).collect()}
    approx_counts = {r.company_name: r.approx_orders for r in jobs.company_frequency_approx(spark, tables_dir).collect()}
    assert set(approx_counts) == set(exact)
    close = sum(abs(approx_counts[k] - f) <= max(1, 0.05 * f) for k, f in exact.items())
    assert close >= 0.99 * len(exact)
    assert all(abs(approx_counts[k] - f) <= 0.2 * f + 1 and approx_counts[k] >= 0 for k, f in exact.items())


def _check_score_bound(exact_rows, approx_rows):
    n = len(exact_rows)
    slack = math.ceil(0.01 * n)
    approx_by = {r.company_name: r for r in approx_rows}
    for score, keys in rfm.SCORE_KEYS.items():
        ordered = sorted(exact_rows, key=lambda r: rfm_sort_key(r, keys))
        tiles = [r[score] for r in ordered]
        for p, r in enumerate(ordered, start=1):
            allowed = set(tiles[max(0, p - 1 - slack): min(n, p + slack)])
            assert approx_by[r.company_name][score] in allowed, (score, r.company_name)


def rfm_sort_key(row, keys):
    parts = []
    for k in keys:
        v = row[k.column]
        null_rank = 0 if (v is None) == k.nulls_first else 1
        if v is None:
            parts.append((null_rank, 0))
        else:
            if isinstance(v, str):
                v = tuple(v.encode("utf-8"))
                parts.append((null_rank, v))
            else:
                parts.append((null_rank, -v if k.descending else v))
    return parts


def test_rfm_scores_approx_exact_when_sample_covers_all(spark, tables_dir):
    exact = sorted((tuple(r) for r in jobs.rfm_segments(spark, tables_dir).collect()), key=repr)
    assert sorted((tuple(r) for r in jobs.rfm_scores_approx(spark, tables_dir).collect()), key=repr) == exact


def test_rfm_scores_approx_within_bound_when_sampled(spark):
    n = 120_000
    base = spark.range(n).select(
        F.format_string("c%06d", (F.col("id") * 7919) % n).alias("company_name"),
        F.when(F.col("id") % 50 == 0, None).otherwise((F.col("id") % 400).cast("int")).alias("recency"),
        (F.col("id") % 7 + 1).alias("frequency"),
        ((F.col("id") % 1000) * 3).cast("decimal(38,4)").alias("monetary"),
    )
    exact = rfm.rfm_scores(base).collect()
    sampled = approx.approx_scores(base, sample_rows=60_000).collect()
    _check_score_bound(exact, sampled)


def test_risk_report_fallback_sentences_when_empty(spark):
    shares = spark.createDataFrame([("a", Decimal("1.00"), 50.0), ("b", Decimal("1.00"), 50.0)],
                                   "company_name string, monetary decimal(38,2), revenue_share double")
    products = spark.createDataFrame([("p", Decimal("1.0000"), 100.0)], "product_name string, total_revenue decimal(38,4), revenue_share double")
    no_rows = spark.createDataFrame([], "ship_country string, total_orders bigint, late_orders bigint, late_rate double")
    no_whales = shares.where("false")
    lines = reports.risk_report(shares, products, no_rows, no_whales, products).orderBy("section", "position").collect()
    text = [r.line for r in lines]
    assert "No account reaches 10% of company spend." in text
    assert "No destination has a late rate of 15% or more." in text
    assert "| p | $1.00 | 100.00% |" in text
    assert any(t.startswith("- Customer concentration (HHI): 5000.00 — HIGH CONCENTRATION") for t in text)
    keys = [(r.section, r.position) for r in lines]
    assert len(keys) == len(set(keys))


def test_risk_report_lists_the_whales_and_hotspots(spark, tables_dir):
    lines = jobs.risk_report(spark, tables_dir).orderBy("section", "position").collect()
    by_section = defaultdict(list)
    for r in lines:
        by_section[r.section].append(r.line)
    table_rows = {s: [ln for ln in v[3:] if ln.startswith("| ")] for s, v in by_section.items()}
    assert len(table_rows[3]) == jobs.customer_whales(spark, tables_dir).count()
    assert len(table_rows[4]) == jobs.product_whales(spark, tables_dir).count()
    hot = jobs.late_hotspots(spark, tables_dir).collect()
    assert len(table_rows[5]) == len(hot)
    assert all(f"| {h.ship_country or ''} | {h.total_orders} | {h.late_orders} |" in " ".join(table_rows[5]) for h in hot)
    keys = [(r.section, r.position) for r in lines]
    assert len(keys) == len(set(keys)) and lines[0].line.startswith("# ")
