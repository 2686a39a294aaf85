"""CSV and text deliverables, and reading them back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import bounded_broadcast

# Options that make Spark's CSV writer and reader keep every value as is:
# doubled quotes inside quoted fields, no trimming, NULL as an empty field.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _csv_field(value: Column) -> Column:
    """A value as a CSV field: quoted when it holds a comma, quote, line break or outer space, or is empty text."""
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(text.rlike(r'[,"\r\n]|^\s|\s$|^$'), quoted).otherwise(text)


def write_csv(df: DataFrame, path: str, headers: dict[str, str] | None = None) -> None:
    """Write ``df`` as a CSV folder, every file with a header row, replacing ``path``.

    ``headers`` renames columns for display. Fields holding a comma, quote, line
    break or outer space are quoted with quotes doubled; nothing is trimmed. A
    NULL is an empty field without quotes. An empty ``df`` gives a header alone.
    """
    names = [(headers or {}).get(c, c) for c in df.columns]
    header = F.concat_ws(",", *[_csv_field(F.lit(n)) for n in names])
    line = F.concat_ws(",", *[_csv_field(F.col(f"`{c}`")) for c in df.columns])
    # The low 33 bits of this id number the rows of a task, and each task writes one file.
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    lines = df.select(F.when(first, F.concat(header, F.lit("\n"), line)).otherwise(line).alias("value"))
    lines.write.mode("overwrite").text(path)
    if df.sparkSession.read.text(path).isEmpty():
        df.sparkSession.range(1).select(header.alias("value")).coalesce(1).write.mode("overwrite").text(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` with every column as text."""
    return spark.read.options(**_CSV_OPTIONS).option("multiLine", "true").option(
        "inferSchema", "false"
    ).csv(path)


def write_lines(df: DataFrame, path: str, order_by: list[str], line_col: str = "line") -> None:
    """Write ``line_col`` as UTF-8 text, one line per row, ordered by ``order_by``.

    The output is a folder of part files; read in name order they give the
    lines in order. The sort is a distributed range sort, so no task holds
    the whole report.
    """
    df.orderBy(*order_by).select(F.col(line_col).alias("value")).write.mode("overwrite").text(path)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``file_name`` (the full path), ``line_no, position, line``.

    ``line_no`` counts within the file and ``position`` over all files in name
    order, both from 1. Files may be split between tasks: lines are counted per
    split, and only these counts are put in order.
    """
    rows = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"),
    )
    splits = rows.groupBy("file_name", "start").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("file_name", "start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name", "start", "first", F.coalesce(F.sum("n").over(earlier("file_name")), F.lit(0)).alias("in_file"),
        F.coalesce(F.sum("n").over(earlier()), F.lit(0)).alias("in_all"),
    )
    index = F.col("id") - F.col("first") + 1
    return rows.join(bounded_broadcast(offsets), ["file_name", "start"]).select(
        "file_name", (F.col("in_file") + index).alias("line_no"), (F.col("in_all") + index).alias("position"), "line"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text written by ``write_lines`` as ``position, line`` (1-based, in order)."""
    return numbered_lines(spark, path).select("position", "line")
