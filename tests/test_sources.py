"""Delivered CSV, exports, merges and table writes: exact round trips on small inputs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from ledgerlens.model import LANDING_SCHEMA
from ledgerlens.sources import export, landing, merge
from ledgerlens.sources.landing import CsvLayout
from ledgerlens.sources.tables import load_tables, read_replaced, replace_table

# A small delivery with malformed rows: too many fields (rows 2 and 6), too few (row 3),
# quoted commas and quotes, NULL tokens and a blank line.
MALFORMED = [
    "id,name,d",
    "1,ok,1996-07-04 00:00:00.000",
    "2,too,many,1996-07-04",
    "3,short",
    '4,"a,b",NULL',
    "5,NA,",
    "6,extra,1996-07-05,",
    "",
    '7,"say ""hi""",1996-07-06',
]
LAYOUT = CsvLayout("sample", "sample-", (("id", "id", StringType()), ("name", "name", StringType()), ("d", "d", DateType())))


def _lines(spark, file_name, texts):
    return spark.createDataFrame([(file_name, i + 1, t) for i, t in enumerate(texts)], LANDING_SCHEMA)


def test_lenient_csv_keeps_what_pandas_keeps(spark):
    parsed = landing.parse_delivered(_lines(spark, "sample-000.csv", MALFORMED), LAYOUT)
    rows = {r.id: (r.name, r.d) for r in parsed.collect()}
    assert parsed.count() == 5
    assert rows == {
        "1": ("ok", dt.date(1996, 7, 4)),
        "3": ("short", None),
        "4": ("a,b", None),
        "5": (None, None),
        "7": ('say "hi"', dt.date(1996, 7, 6)),
    }
    rejects = landing.rejected_lines(_lines(spark, "sample-000.csv", MALFORMED)).collect()
    assert sorted((r.line_no, r.field_count, r.expected_count) for r in rejects) == [(3, 4, 3), (7, 4, 3)]


def test_values_that_do_not_convert_exactly_are_null(spark):
    texts = ["orderID,productID,unitPrice,quantity,discount", "1,2,29.165,1.5,0.10", "x,3, 4.00 ,7,None"]
    rows = landing.parse_delivered(_lines(spark, "order_details-001.csv", texts), landing.ORDER_DETAILS).orderBy("line_no").collect()
    assert (rows[0].order_id, rows[0].unit_price, rows[0].quantity, rows[0].discount) == (1, None, None, Decimal("0.10"))
    assert (rows[1].order_id, rows[1].product_id, rows[1].discount) == (None, 3, None)


def test_load_tables_isolates_failures_and_counts(spark):
    texts = ["orderID,productID,unitPrice,quantity,discount", "1,2,3.00,4,0", "1,2,3,4,5,6", ""]
    root = tempfile.mkdtemp(prefix="load-")
    report = {r.table_name: r for r in load_tables(spark, _lines(spark, "order_details-000.csv", texts), root, ("order_details", "nope")).collect()}
    assert (report["order_details"].status, report["order_details"].rows_loaded, report["order_details"].rows_skipped) == ("loaded", 1, 1)
    assert report["nope"].status == "failed"
    assert spark.read.parquet(f"{root}/order_details").count() == 1


# Names made up for the test, with the awkward characters real names carry.
ODD_TEXT = [" lead", "trail ", "dou  ble", 'q"uote', "com,ma", "Café NFD", "x" * 400, None]


def test_csv_round_trip_keeps_every_value(spark):
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(ODD_TEXT)], "id string, name string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    export.write_csv(df, path)
    back = {r.id: r.name for r in export.read_csv_text(spark, path).collect()}
    assert back == {str(i): v for i, v in enumerate(ODD_TEXT)}


def test_text_lines_round_trip_in_order(spark):
    texts = [f"line {i:03d}, \"q\" é" if i % 7 else "" for i in range(300)]
    df = spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "n long, line string").repartition(5)
    path = os.path.join(tempfile.mkdtemp(prefix="txt-"), "out")
    export.write_lines(df, path, ["n"])
    back = [(r.position, r.line) for r in export.read_lines(spark, path).orderBy("position").collect()]
    assert back == [(i + 1, t) for i, t in enumerate(texts)]


def test_replace_table_replaces_rows_and_schema(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="rep-"), "t")
    spark.range(5).write.parquet(target)
    new = spark.createDataFrame([("a", " b ")], "x string, y string")
    replace_table(new, target)
    replace_table(new, target)
    back = read_replaced(spark, target)
    assert back.columns == ["x", "y"] and [tuple(r) for r in back.collect()] == [("a", " b ")]


def _orders_table(spark, schema):
    return merge.LatestTable(spark, tempfile.mkdtemp(prefix="ups-") + "/orders", schema, "order_id", "loaded_at")


def test_upsert_latest_wins_and_is_idempotent(spark):
    t1, t2, t3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
    rows = spark.createDataFrame(
        [(1, "a", t1), (1, "b", t2), (2, "c", t1), (1, "z", t1), (3, "d", t3)], "order_id long, v string, loaded_at timestamp"
    )
    table = _orders_table(spark, rows.schema)
    assert table.current().collect() == []
    for part in (rows, rows, rows.where("loaded_at < '2024-01-02'")):
        table.merge(part)
        assert sorted((r.order_id, r.v) for r in table.current().collect()) == [(1, "b"), (2, "c"), (3, "d")]
    compacted = table.compact(tempfile.mkdtemp(prefix="ups-") + "/compacted")
    assert sorted(map(tuple, compacted.current().collect())) == sorted(map(tuple, table.current().collect()))
    assert spark.read.parquet(compacted.root).count() == 3


def test_later_rows_of_a_merged_period_arrive(spark):
    schema = "order_id long, v string, loaded_at timestamp"
    first = spark.createDataFrame([(1, "old", dt.datetime(2024, 1, 1, 9))], schema)
    later = spark.createDataFrame([(1, "new", dt.datetime(2024, 1, 1, 10)), (2, "other", dt.datetime(2024, 1, 1, 8))], schema)
    table = _orders_table(spark, first.schema)
    table.merge(first)
    files = set(os.listdir(table.root))
    table.merge(later)
    assert sorted((r.order_id, r.v) for r in table.current().collect()) == [(1, "new"), (2, "other")]
    assert files <= set(os.listdir(table.root)) | {"._SUCCESS.crc", "_SUCCESS"}


def test_rows_of_one_batch_or_day_are_written_by_several_tasks(spark, request):
    # So few rows would otherwise be put together again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled"))
    rows = spark.range(0, 10_000, 1, 4).selectExpr("id AS order_id", "7L AS batch", "timestamp'2024-01-01 09:00:00' AS loaded_at")
    for order_col in ("batch", "loaded_at"):
        table = merge.LatestTable(spark, tempfile.mkdtemp(prefix="ups-") + "/orders", rows.schema, "order_id", order_col)
        table.merge(rows)
        written = [r["count"] for r in spark.read.parquet(table.root).groupBy(F.input_file_name()).count().collect()]
        assert sum(written) == 10_000 and max(written) <= 5_000


def test_csv_quotes_outer_spaces_and_keeps_an_empty_table(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    export.write_csv(spark.createDataFrame([(" a", None, "b,c", 'd"e', "", "f")], "p string, q string, r string, s string, t string, u string").coalesce(1), path, {"p": "The p"})
    raw = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.startswith("part"))
    assert raw == 'The p,q,r,s,t,u\n" a",,"b,c","d""e","",f\n'
    export.write_csv(spark.createDataFrame([], "p string, q int"), path)
    empty = export.read_csv_text(spark, path)
    assert empty.columns == ["p", "q"] and empty.count() == 0


def test_merge_by_priority_takes_latest_delivery(spark):
    current = spark.createDataFrame([("A", "old"), ("B", "keep")], "customer_id string, name string")
    delivered = spark.createDataFrame(
        [("A", "new1", "f-001", 2), ("A", "new2", "f-002", 1), ("C", "added", "f-001", 3)],
        "customer_id string, name string, file_name string, line_no long",
    )
    merged = merge.merge_by_priority(current, delivered, "customer_id", ["file_name", "line_no"])
    assert sorted(tuple(r) for r in merged.collect()) == [("A", "new2"), ("B", "keep"), ("C", "added")]
    again = merge.merge_by_priority(merged, delivered, "customer_id", ["file_name", "line_no"])
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.collect())


def test_lenient_csv_from_files(spark):
    folder = tempfile.mkdtemp(prefix="files-")
    with open(os.path.join(folder, "sample-000.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(MALFORMED) + "\n")
    with open(os.path.join(folder, "sample-001.csv"), "w", encoding="utf-8") as fh:
        fh.write("id,name,d\r\n8,crlf,NaN\r\n")
    rows = {r.id: (r.name, r.d) for r in landing.read_csv_lenient(spark, folder, LAYOUT).collect()}
    assert set(rows) == {"1", "3", "4", "5", "7", "8"}
    assert rows["8"] == ("crlf", None)


def test_command_line_load(spark, capsys):
    from ledgerlens.__main__ import main

    folder = tempfile.mkdtemp(prefix="cli-")
    landing_dir = os.path.join(folder, "landing")
    os.makedirs(landing_dir)
    with open(os.path.join(landing_dir, "order_details-000.csv"), "w", encoding="utf-8") as fh:
        fh.write("orderID,productID,unitPrice,quantity,discount\n1,2,3.00,4,0\n1,2,3,4,5,6\n")
    main(["load", landing_dir, os.path.join(folder, "out")])
    assert "order_details" in capsys.readouterr().out
    assert spark.read.parquet(os.path.join(folder, "out", "order_details")).count() == 1


def test_lenient_csv_infers_types(spark):
    folder = tempfile.mkdtemp(prefix="infer-")
    with open(os.path.join(folder, "sample-000.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(MALFORMED + ["8,x,NA", "9,y,"]) + "\n")
    with open(os.path.join(folder, "sample-001.csv"), "w", encoding="utf-8") as fh:
        fh.write("id,name,d\n10,z,2.5\n")
    df = landing.read_csv_lenient(spark, folder)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [("id", "bigint"), ("name", "string"), ("d", "string")]
    assert sorted(r.id for r in df.collect()) == [1, 3, 4, 5, 7, 8, 9, 10]
    only_numbers = _lines(spark, "n-000.csv", ["a,b", "1,1.5", "2,NULL", "3,-4e2"])
    layout = landing.infer_layout(only_numbers)
    assert [f[2].simpleString() for f in layout.columns] == ["bigint", "double"]


def test_table_columns_keeps_named_tables(spark):
    from ledgerlens.operators.profiling import table_columns

    a = spark.createDataFrame([(1, "x")], "Id long, Name string")
    b = spark.createDataFrame([(Decimal("1.00"),)], "price decimal(12,2)")
    rows = [tuple(r) for r in table_columns(spark, {"a": a, "b": b}, ["b"]).collect()]
    assert rows == [("b", 1, "price", "decimal(12,2)")]
    assert [r.column_name for r in table_columns(spark, {"a": a}).collect()] == ["Id", "Name"]
