"""CSV records with quoted line breaks against Python's csv module, wherever splits fall."""

from __future__ import annotations

import csv
import io
import random

import pytest

from ledgerlens.functions.csvtext import field_text, raw_fields
from ledgerlens.sources import landing
from ledgerlens.sources.records import read_csv_records
from pyspark.sql import functions as F


def odd_rows(seed: int, n: int) -> list[list[str]]:
    # Made-up fields, full of what a CSV reader can stumble over.
    parts = ["a", "bc", ",", '"', '""', "\n", "\n\n", " ", "id,name\n1,x", "é", "\r"]
    rng = random.Random(seed)
    return [["x" + "".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(3)] for _ in range(n)]


def fields(records):
    return [r.fields for r in records.select("file_name", "line_no", F.transform(raw_fields(F.col("line")), field_text).alias("fields"))
            .orderBy("file_name", "line_no").collect()]


@pytest.fixture
def small_splits(spark):
    names = {"spark.sql.files.maxPartitionBytes": "64b", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_splits_inside_quotes_match_the_csv_module(spark, tmp_path, small_splits, line_end):
    for number in range(2):
        text = io.StringIO()
        csv.writer(text, lineterminator=line_end).writerows(odd_rows(number, 60))
        (tmp_path / f"part-{number}.csv").write_bytes(text.getvalue().encode())
    records = read_csv_records(spark, str(tmp_path))
    expected = []
    for number in range(2):
        with open(tmp_path / f"part-{number}.csv", newline="", encoding="utf-8") as lines:
            expected += list(csv.reader(lines))
    assert fields(records) == expected == odd_rows(0, 60) + odd_rows(1, 60)


def test_quotes_inside_plain_fields_open_nothing(spark, tmp_path, small_splits):
    (tmp_path / "sizes.csv").write_text('size,name\n5" pipe,a\n\n6" pipe,"b\n"\n"never closed,c\nd')
    found = [(r.line_no, r.line) for r in read_csv_records(spark, str(tmp_path)).orderBy("line_no").collect()]
    assert found == [(1, "size,name"), (2, '5" pipe,a'), (3, ""), (4, '6" pipe,"b\n"'), (6, '"never closed,c\nd')]


def test_files_of_one_name_in_different_folders(spark, tmp_path):
    layout = landing.ORDER_DETAILS
    for folder, header, line in (("a", "orderID,productID", "1,2"), ("b", "productID,orderID", "3,4")):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "order_details-1.csv").write_text(f"{header}\n{line}\n")
    found = landing.read_csv_lenient(spark, str(tmp_path / "*"), layout).select("order_id", "product_id").collect()
    assert sorted(tuple(r) for r in found) == [(1, 2), (4, 3)]
