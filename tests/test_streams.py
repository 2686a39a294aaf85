"""Streams survive a stop and restart without losing or repeating rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.model import read_table
from ledgerlens.operators import shipping
from ledgerlens.streaming import aggregates, alerts, ingest
from ledgerlens.streaming.sources import stream_table
from tests.builders import T0, day, line, order, tables
from tests.conftest import duckdb_rows, rows_of


def _split_into_arrivals(spark, df, folder, parts):
    """Write ``df`` as ``parts`` arrival folders, in loaded_at order."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("loaded_at")))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"arrival-{p}")
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(src_paths, table_dir, upto):
    """Move the first ``upto`` arrivals' files into the streamed table folder."""
    os.makedirs(table_dir, exist_ok=True)
    for i, src in enumerate(src_paths[:upto]):
        for f in os.listdir(src):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(table_dir, f"{i}-{f}")):
                os.link(os.path.join(src, f), os.path.join(table_dir, f"{i}-{f}"))


def test_ingest_and_aggregate_resume_after_stop(spark, data_root):
    orders = read_table(spark, os.path.join(data_root, "sf0.001"), "order_headers")
    work = tempfile.mkdtemp(prefix="stream-")
    arrivals = _split_into_arrivals(spark, orders, os.path.join(work, "staged"), 3)
    table_dir = os.path.join(work, "tables", "order_headers.parquet")

    def run_once():
        stream = stream_table(spark, os.path.join(work, "tables"), "order_headers", orders.schema)
        ingest.ingest_orders(stream, f"{work}/out", f"{work}/ckpt-ingest").awaitTermination()
        stream = stream_table(spark, os.path.join(work, "tables"), "order_headers", orders.schema)
        aggregates.maintain_shipping_counts(stream, f"{work}/ship", f"{work}/ckpt-ship").awaitTermination()

    _arrive(arrivals, table_dir, 1)
    run_once()
    _arrive(arrivals, table_dir, 2)
    run_once()
    run_once()  # a restart with nothing new changes nothing
    _arrive(arrivals, table_dir, 3)
    run_once()

    assert rows_of(spark.read.parquet(f"{work}/out").collect()) == rows_of(orders.distinct().collect())
    got = aggregates.shipping_delays_view(aggregates.read_result(spark, f"{work}/ship"))
    assert rows_of(got.collect()) == rows_of(shipping.shipping_delays(orders).collect())


def test_line_ingest_quarantines_and_resumes(spark, data_root):
    lines = read_table(spark, os.path.join(data_root, "odd"), "order_lines")
    work = tempfile.mkdtemp(prefix="lines-")
    arrivals = _split_into_arrivals(spark, lines, os.path.join(work, "staged"), 3)
    table_dir = os.path.join(work, "tables", "order_lines.parquet")

    def run_once():
        stream = stream_table(spark, os.path.join(work, "tables"), "order_lines", lines.schema)
        for q in ingest.ingest_order_lines(stream, f"{work}/clean", f"{work}/bad", f"{work}/ckpt"):
            q.awaitTermination()

    for upto in (1, 2, 2, 3):
        _arrive(arrivals, table_dir, upto)
        run_once()
    valid = ingest.valid_line()
    assert rows_of(spark.read.parquet(f"{work}/clean").collect()) == rows_of(lines.where(valid).distinct().collect())
    assert rows_of(spark.read.parquet(f"{work}/bad").collect()) == rows_of(lines.where(~valid).distinct().collect())


def test_rfm_stream_joins_lines_that_arrive_before_their_orders(spark, data_root):
    from ledgerlens import SalesTables
    from ledgerlens.operators import rfm

    folder = os.path.join(data_root, "odd")
    t = SalesTables.load(spark, folder)
    work = tempfile.mkdtemp(prefix="rfm-")
    tables = os.path.join(work, "tables")
    line_arrivals = _split_into_arrivals(spark, t.lines, os.path.join(work, "staged-lines"), 2)
    header_arrivals = _split_into_arrivals(spark, t.orders, os.path.join(work, "staged-headers"), 2)

    def run_once():
        aggregates.maintain_rfm(
            stream_table(spark, tables, "order_headers", t.orders.schema),
            stream_table(spark, tables, "order_lines", t.lines.schema),
            t.accounts, f"{work}/orders", f"{work}/result", f"{work}/ckpt", aggregates.rfm_base_from_orders,
        ).awaitTermination()

    os.makedirs(os.path.join(tables, "order_headers.parquet"))
    _arrive(line_arrivals, os.path.join(tables, "order_lines.parquet"), 2)  # every line before any header
    run_once()
    _arrive(header_arrivals, os.path.join(tables, "order_headers.parquet"), 1)
    run_once()
    _arrive(header_arrivals, os.path.join(tables, "order_headers.parquet"), 2)
    run_once()
    got = aggregates.read_result(spark, f"{work}/result")
    assert rows_of(got.collect()) == rows_of(rfm.rfm_base(t).collect())


def test_product_revenue_stream_resumes_after_stop(spark, data_root):
    from ledgerlens import SalesTables
    from ledgerlens.operators import revenue

    t = SalesTables.load(spark, os.path.join(data_root, "odd"))
    work = tempfile.mkdtemp(prefix="products-")
    arrivals = _split_into_arrivals(spark, t.lines, os.path.join(work, "staged"), 3)
    table_dir = os.path.join(work, "tables", "order_lines.parquet")
    for upto in (1, 2, 2, 3):
        _arrive(arrivals, table_dir, upto)
        stream = stream_table(spark, os.path.join(work, "tables"), "order_lines", t.lines.schema)
        aggregates.maintain_product_revenue(stream, t.products, f"{work}/result", f"{work}/ckpt").awaitTermination()
    got = aggregates.read_result(spark, f"{work}/result")
    assert rows_of(got.collect()) == rows_of(revenue.product_revenue(t).collect())


def test_results_readable_before_any_arrival(spark, data_root):
    from ledgerlens import SalesTables

    t = SalesTables.load(spark, os.path.join(data_root, "odd"))
    work = tempfile.mkdtemp(prefix="empty-")
    tables = os.path.join(work, "tables")
    os.makedirs(os.path.join(tables, "order_headers.parquet"))
    os.makedirs(os.path.join(tables, "order_lines.parquet"))
    headers = stream_table(spark, tables, "order_headers", t.orders.schema)
    aggregates.maintain_shipping_counts(headers, f"{work}/ship", f"{work}/ckpt-ship").awaitTermination()
    delays = aggregates.shipping_delays_view(aggregates.read_result(spark, f"{work}/ship"))
    assert delays.count() == 0 and delays.columns == ["ship_country", "total_orders", "avg_days_to_ship", "late_shipments"]
    aggregates.maintain_rfm(
        stream_table(spark, tables, "order_headers", t.orders.schema),
        stream_table(spark, tables, "order_lines", t.lines.schema),
        t.accounts, f"{work}/orders", f"{work}/rfm", f"{work}/ckpt-rfm", aggregates.rfm_segments_from_orders,
    ).awaitTermination()
    segments = aggregates.read_result(spark, f"{work}/rfm")
    assert segments.count() == 0 and "segment" in segments.columns


def test_unmatched_lines_are_reported_once_after_restarts(spark):
    at = lambda n, seconds=0: T0 + dt.timedelta(days=n, seconds=seconds)
    headers = [order(1, "A", None, loaded=at(0)), order(2, "A", None, loaded=at(40)), order(3, "A", None, loaded=at(40, 1)),
               order(4, "A", None, loaded=at(99)), order(9, "A", None, loaded=at(100))]
    lines = [line(1, 1, loaded=at(90 - 40)), line(2, 1, loaded=at(10)), line(3, 1, loaded=at(10)), line(4, 1, loaded=at(20)),
             line(5, 1, loaded=at(69)), line(6, 1, loaded=at(70)), line(7, 1, loaded=at(100))]
    t = tables(spark, orders=headers, lines=lines + lines[:4])
    work = tempfile.mkdtemp(prefix="unmatched-")
    staged = {n: _split_into_arrivals(spark, df, f"{work}/staged-{n}", 3) for n, df in (("order_headers", t.orders), ("order_lines", t.lines))}
    # A copy of a line that was reported long ago comes last.
    again = t.lines.where("order_id = 4").limit(1)
    again.coalesce(1).write.parquet(f"{work}/again")
    staged["order_lines"].append(f"{work}/again")

    for upto in (1, 2, 2, 3, 4):
        for name, parts in staged.items():
            _arrive(parts, f"{work}/tables/{name}.parquet", upto)
        streams = [stream_table(spark, f"{work}/tables", n, df.schema) for n, df in (("order_lines", t.lines), ("order_headers", t.orders))]
        alerts.report_unmatched_lines(*streams, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    found = spark.read.parquet(f"{work}/out/unmatched").collect()
    assert sorted(r.order_id for r in found) == [3, 4, 5]


def test_silences_follow_late_orders_and_restarts(spark):
    work = tempfile.mkdtemp(prefix="silences-")
    batches = [
        [order(1, "A", day(0)), order(2, "B", day(0)), order(3, "B", day(180)), order(4, None, day(400))],
        [order(5, "A", day(181)), order(5, "A", day(181)), order(6, "C", None)],
        [order(7, "A", day(90)), order(8, "B", day(390))],
    ]
    expected = [
        {("A", day(0), None), ("B", day(180), None)},
        {("A", day(0), day(181)), ("A", day(181), None), ("B", day(180), None)},
        {("A", day(181), None), ("B", day(180), day(390))},
    ]
    table = f"{work}/tables/order_headers.parquet"
    for i, (rows, wanted) in enumerate(zip(batches, expected, strict=True)):
        frame = tables(spark, orders=rows).orders
        frame.coalesce(1).write.mode("append").parquet(table)
        for _ in range(1 + (i == 1)):
            stream = stream_table(spark, f"{work}/tables", "order_headers", frame.schema)
            alerts.maintain_silences(stream, f"{work}/out", f"{work}/checkpoint").awaitTermination()
        assert {tuple(r) for r in aggregates.read_result(spark, f"{work}/out/silences").collect()} == wanted


def test_stored_lines_in_several_batches_match_the_plain_query(spark, sf001):
    work = tempfile.mkdtemp(prefix="unmatched-")
    tables_read = {n: read_table(spark, sf001, n) for n in ("order_lines", "order_headers")}
    staged = {n: _split_into_arrivals(spark, df, f"{work}/staged-{n}", 2) for n, df in tables_read.items()}
    for upto in (1, 2):
        for name, parts in staged.items():
            _arrive(parts, f"{work}/tables/{name}.parquet", upto)
        streams = [stream_table(spark, f"{work}/tables", n, df.schema) for n, df in tables_read.items()]
        alerts.report_unmatched_lines(*streams, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    assert rows_of(spark.read.parquet(f"{work}/out/unmatched").collect()) == rows_of(duckdb_rows(sf001, alerts.UNMATCHED_LINES_SQL))
