"""Command line: run the reporting job, load deliveries, or profile the tables.

    python -m ledgerlens report  <tables_dir> <out_dir>
    python -m ledgerlens load    <landing_dir> <target_dir>
    python -m ledgerlens profile <tables_dir>

``tables_dir`` holds the sales tables as ``<name>.parquet``; ``landing_dir``
holds delivered CSV files. Spark settings come from ``spark-submit`` or the
environment as usual; set ``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ledgerlens.model import SalesTables, read_table
from ledgerlens.operators import profiling
from ledgerlens.plans.pipeline import run_reports
from ledgerlens.sources.records import read_csv_records
from ledgerlens.sources.tables import load_tables

PROFILED = ("accounts", "products", "order_headers", "order_lines")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="write every deliverable into a folder")
    rep.add_argument("tables_dir")
    rep.add_argument("out_dir")
    rep.add_argument("--whale-threshold", type=float, default=10.0)
    rep.add_argument("--hotspot-threshold", type=float, default=15.0)
    rep.add_argument("--order-buckets", type=int, default=None, help="store orders bucketed by order id first")
    load = sub.add_parser("load", help="load delivered CSV files into tables")
    load.add_argument("landing_dir")
    load.add_argument("target_dir")
    prof = sub.add_parser("profile", help="row, NULL and distinct counts of every column")
    prof.add_argument("tables_dir")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ledgerlens-{args.command}").getOrCreate()
    if args.command == "report":
        t = SalesTables.load(spark, args.tables_dir)
        result = run_reports(
            spark, t, args.out_dir,
            whale_threshold=args.whale_threshold, hotspot_threshold=args.hotspot_threshold,
            order_buckets=args.order_buckets,
        )
    elif args.command == "load":
        result = load_tables(spark, read_csv_records(spark, args.landing_dir), args.target_dir)
    else:
        tables = {n: read_table(spark, args.tables_dir, n) for n in PROFILED}
        result = profiling.column_null_counts(tables)
    result.show(n=1000, truncate=False)


if __name__ == "__main__":
    main()
