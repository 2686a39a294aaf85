"""CSV records whose quoted fields may hold line breaks, read in parallel from files of any size.

Spark deals a large file to tasks in splits, and a task cannot see whether its
split begins inside a quoted field. So the files are read twice. First, every
split tells how it would end if it began outside quotes, and how if inside; put
in order, these answers give the true state at every split's start. Then each
task builds its records. Only the pieces of records that cross the border of two
splits, at most two per split, are gathered and joined.

What the driver collects is one entry per split that begins inside quotes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import bounded_broadcast, ensure_checkpoint_dir

# The rest of a quoted field up to its closing quote; doubled quotes are text.
_REST_OF_FIELD = re.compile(r'[^"]*(?:""[^"]*)*"(?!")')
_BATCH_ROWS = 10_000


def ends_inside_quotes(line: str, inside: bool) -> bool:
    """Whether a quoted field is still open after ``line``, given whether one was before it.

    Only a quote at the start of a field opens it; others are ordinary text.
    """
    if '"' not in line:
        return inside
    at = 0
    while True:
        if inside or line.startswith('"', at):
            closed = _REST_OF_FIELD.match(line, at if inside else at + 1)
            if not closed:
                return True
            at, inside = closed.end(), False
        at = line.find(",", at) + 1
        if not at:
            return False


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value"
    )


def _by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, list[str]]]:
    """Runs of lines from one split, in order; a split may come in several runs."""
    for batch in batches:
        files, starts, lines = (batch.column(i).to_pylist() for i in range(3))
        first = 0
        for i in range(1, len(lines) + 1):
            if i == len(lines) or starts[i] != starts[first] or files[i] != files[first]:
                yield files[first], starts[first], lines[first:i]
                first = i


def _split_states(lines: DataFrame) -> DataFrame:
    """Per split its number of lines, those before it in its file, and whether it begins and ends inside quotes."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, int], list] = {}
        for file, start, run in _by_split(batches):
            state = found.setdefault((file, start), [0, False, True])
            state[0] += len(run)
            for line in run:
                if '"' in line:
                    state[1], state[2] = ends_inside_quotes(line, state[1]), ends_inside_quotes(line, state[2])
        rows = [{"file": f, "start": s, "n": n, "from_outside": a, "from_inside": b} for (f, s), (n, a, b) in found.items()]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    splits = lines.mapInArrow(summarize, "file string, start long, n long, from_outside boolean, from_inside boolean")
    ordered = Window.partitionBy("file").orderBy("start")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    # A split either ends the same way whatever came before, or it keeps or turns the state. So the state at a split's
    # start is that of the last split that fixed it, turned once per turning split since.
    fixes = F.col("from_outside") == F.col("from_inside")
    turns = F.sum((F.col("from_outside") & ~F.col("from_inside")).cast("int")).over(ordered)
    counted = splits.withColumn("turns", turns).withColumn("fixed", F.when(fixes, F.struct("from_outside", "turns")))
    last = F.last("fixed", ignorenulls=True).over(earlier)
    turned = F.coalesce(F.max("turns").over(earlier), F.lit(0)) - F.coalesce(last["turns"], F.lit(0))
    inside = F.coalesce(last["from_outside"], F.lit(False)) != (turned % 2 == 1)
    return counted.select(
        "file", "start", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), inside.alias("begins_inside"),
        F.when(inside, F.col("from_inside")).otherwise(F.col("from_outside")).alias("ends_inside"),
    )


def _pieces(lines: DataFrame, begin_inside: set[tuple[str, int]]) -> DataFrame:
    """Whole records, and pieces of those that cross a split's border, with the index of their first line in the split.

    ``piece`` is null for a whole record, else whether the record begins here.
    """
    shared = lines.sparkSession.sparkContext.broadcast(begin_inside)
    columns = ["file", "start", "index", "piece", "record"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        key, index, held, inside, begun = None, 0, [], False, True

        def rest() -> list[tuple]:
            return [(*key, index - len(held), begun, "\n".join(held))] if held else []

        for file, start, run in _by_split(batches):
            if (file, start) != key:
                out += rest()
                key, index, held = (file, start), 0, []
                inside = key in shared.value
                begun = not inside
            for line in run:
                held.append(line)
                index += 1
                inside = ends_inside_quotes(line, inside)
                if not inside:
                    # The first record of a split that begins inside quotes is the end of one from before.
                    out.append((*key, index - len(held), None if begun else False, "\n".join(held)))
                    held, begun = [], True
            if len(out) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], schema=schema)
                out = []
        out += rest()
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], schema=schema)

    kinds = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.string()]
    schema = pa.schema(list(zip(columns, kinds, strict=True)))
    return lines.mapInArrow(build, "file string, start long, index long, piece boolean, record string")


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of CSV files as ``file_name, line_no, line``, line breaks inside quotes included.

    ``file_name`` is the full path, ``line_no`` the 1-based number of the line on
    which the record begins, and ``line`` its whole text without the final line
    break. A quote that is never closed makes the rest of its file one record.
    """
    ensure_checkpoint_dir(spark)
    lines = _lines(spark, path)
    splits = _split_states(lines).checkpoint()
    begin_inside = {(r.file, r.start) for r in splits.where("begins_inside").select("file", "start").collect()}
    pieces = _pieces(lines, begin_inside)
    records = pieces.where("piece is null").drop("piece")
    if not splits.where("ends_inside").isEmpty():
        order = Window.partitionBy("file").orderBy("start", "index")
        numbered = pieces.where("piece is not null").withColumn("number", F.sum(F.col("piece").cast("int")).over(order))
        joined = numbered.groupBy("file", "number").agg(F.sort_array(F.collect_list(F.struct("start", "index", "record"))).alias("parts"))
        records = records.unionByName(joined.select(
            "file", F.col("parts")[0]["start"].alias("start"), F.col("parts")[0]["index"].alias("index"),
            F.array_join("parts.record", "\n").alias("record"),
        ))
    offsets = bounded_broadcast(splits.select("file", "start", "before"))
    return records.join(offsets, ["file", "start"]).select(
        F.col("file").alias("file_name"), (F.col("before") + F.col("index") + 1).alias("line_no"),
        F.regexp_replace("record", r"\r\z", "").alias("line"),
    )
