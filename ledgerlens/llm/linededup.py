"""Removal of repeated runs of lines, found with a suffix array over line ids.

Every line of every document starts a suffix: the sequence of lines from there
to the document's end. Prefix doubling sorts all suffixes in parallel. A first
round ranks them by one line; each further round ranks them by twice as many,
from the pair of ranks at a line and at the line that many further on. Suffixes
of equal rank after round k form the interval of the suffix array whose common
prefix is 2^k lines or longer. A suffix that is alone leaves the process, so
rounds shrink to the text that repeats and end at the longest repeated run.

In each interval the occurrence in the earliest document stays and the others
are later copies. A run of any length between 2^k and 2^(k+1) lines is known by
the ranks of the two stretches of 2^k lines at its start and its end, which
finds the repeated runs of short lines that only together have enough words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.text import word_count

MIN_WORDS = 5

_DOCUMENT = ["doc_id", "text_key"]


def _lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _place() -> Column:
    """Where a line stands; documents without an id come last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "line_no")


def _short_line_runs(repeated: DataFrame, min_words: int) -> DataFrame:
    """Runs that are just long enough for ``min_words`` words: doc_id, text_key, line_no and lines.

    ``repeated`` holds the lines that occur more than once; a run has no other
    lines. From each line one run goes forward and one back. Together they cover
    every longer run. Runs of 1, 2, 4 ... lines are left out, as the suffix array
    has them already.
    """
    in_document = W.partitionBy(*_DOCUMENT).orderBy("line_no")
    neighbours = W.partitionBy(*_DOCUMENT, "block")
    lines = (
        repeated.select(
            *_DOCUMENT, "line_no", "words", (F.col("line_no") - F.dense_rank().over(in_document)).alias("block"),
            F.lag("line_no").over(in_document).alias("previous"),
        )
        # Rows equal in doc_id and text bring each line more than once.
        .where("previous is null or previous < line_no")
        .withColumn("after", F.sum("words").over(neighbours.orderBy("line_no")))
        .withColumn("before", F.col("after") - F.col("words"))
    )
    forward = neighbours.orderBy("before").rangeBetween(0, min_words - 1)
    back = neighbours.orderBy("after").rangeBetween(1 - min_words, 0)
    reached = lines.select(
        *_DOCUMENT, "line_no", "before", "after",
        F.max("line_no").over(forward).alias("last"), F.max("after").over(forward).alias("last_after"),
        F.min("line_no").over(back).alias("first"), F.min("before").over(back).alias("first_before"),
    )
    run = lambda enough, first, last: F.when(enough >= min_words, F.struct(first.alias("line_no"), (last - first + 1).alias("lines")))
    runs = F.array(
        run(F.col("last_after") - F.col("before"), F.col("line_no"), F.col("last")),
        run(F.col("after") - F.col("first_before"), F.col("first"), F.col("line_no")),
    )
    return reached.select(*_DOCUMENT, F.inline(F.filter(runs, lambda r: F.bit_count(r["lines"]) > 1)))


def _later_runs(runs: DataFrame, ranked: DataFrame, length: int) -> DataFrame:
    """Those of ``runs`` that are later copies: doc_id, text_key, line_no and reach.

    All runs have between ``length`` and twice ``length`` lines, and ``ranked`` has
    the rank of every repeated stretch of ``length`` lines.
    """
    ends = runs.distinct().select(*_DOCUMENT, "line_no", "lines", F.explode(F.array("line_no", F.expr(f"line_no + lines - {length}"))).alias("at"))
    ranks = ranked.select(F.col("doc_id").alias("rank_id"), F.col("text_key").alias("rank_key"), F.col("line_no").alias("rank_line"), "rank")
    here = F.col("doc_id").eqNullSafe(F.col("rank_id")) & (F.col("text_key") == F.col("rank_key")) & (F.col("at") == F.col("rank_line"))
    end = F.struct("at", "rank")
    named = stored(
        ends.join(ranks, here).groupBy(*_DOCUMENT, "line_no", "lines").agg(F.min(end).alias("head"), F.max(end).alias("tail"))
        .where("head.at < tail.at").select(*_DOCUMENT, "line_no", "lines", F.col("head.rank").alias("head"), F.col("tail.rank").alias("tail")),
        "named-runs",
    )
    first = named.groupBy("head", "tail", "lines").agg(F.min(_place()).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return named.join(first, ["head", "tail", "lines"]).where(_place() > F.col("first")).select(
        *_DOCUMENT, "line_no", (F.col("line_no") + F.col("lines")).alias("reach")
    )


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The maximal runs of lines that are later copies: doc_id, text_key, first_line and end_line.

    Lines are numbered from 0 and end_line is not part of the run. A run counts
    when it holds ``min_words`` words as a whole, so a short line stays unless its
    neighbours repeat with it. Runs that touch or overlap are returned as one.
    """
    lines = docs.select("doc_id", _text_key(F.col("text")).alias("text_key"), F.posexplode(_lines_of(F.col("text"))).alias("line_no", "line"))
    suffixes = stored(lines.select(
        *_DOCUMENT, "line_no", F.xxhash64("line").alias("head"), F.xxhash64(F.lit("tail"), "line").alias("tail"),
        word_count(F.col("line")).alias("words"),
    ), "lines")
    length, copies, just_enough = 1, [], None
    while True:
        intervals = stored(
            suffixes.groupBy("head", "tail").agg(F.min(_place()).alias("first"), F.max(_place()).alias("last"))
            .where(F.col("first") != F.col("last"))
            .repartitionByRange("head", "tail").sortWithinPartitions("head", "tail")
            .select("head", "tail", "first", F.monotonically_increasing_id().alias("rank")),
            "line-intervals",
        )
        if intervals.isEmpty():
            break
        ranked = stored(
            suffixes.join(intervals, ["head", "tail"])
            .select(*_DOCUMENT, "line_no", "words", "rank", (_place() > F.col("first")).alias("later")),
            "line-suffixes",
        )
        copies.append(ranked.where(F.col("later") & (F.col("words") >= min_words)).select(
            *_DOCUMENT, "line_no", (F.col("line_no") + length).alias("reach")
        ))
        if just_enough is None:
            just_enough = stored(_short_line_runs(ranked, min_words), "short-line-runs")
        between = just_enough.where((F.col("lines") > length) & (F.col("lines") < 2 * length))
        if not between.isEmpty():
            copies.append(_later_runs(between, ranked, length))
        further = W.partitionBy(*_DOCUMENT).orderBy("line_no").rangeBetween(length, length)
        suffixes = ranked.select(
            *_DOCUMENT, "line_no", F.col("rank").alias("head"), F.max("rank").over(further).alias("tail"),
            (F.col("words") + F.max("words").over(further)).alias("words"),
        ).where("tail is not null")
        length *= 2
    if not copies:
        return suffixes.select(*_DOCUMENT, F.col("line_no").alias("first_line"), F.col("line_no").alias("end_line")).limit(0)
    in_order = W.partitionBy(*_DOCUMENT).orderBy("line_no")
    reached = F.max("reach").over(in_order.rowsBetween(W.unboundedPreceding, -1))
    return (
        reduce(DataFrame.unionAll, copies).groupBy(*_DOCUMENT, "line_no").agg(F.max("reach").alias("reach"))
        .withColumn("opens", F.coalesce(F.col("line_no") > reached, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("opens").over(in_order))
        .groupBy(*_DOCUMENT, "run").agg(F.min("line_no").alias("first_line"), F.max("reach").alias("end_line"))
        .drop("run")
    )


def _cleaned(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """``rows`` (with doc_id and text) with the kept lines as ``kept`` and the numbers of lines before and after."""
    runs = runs.groupBy(F.col("doc_id").alias("run_id"), F.col("text_key").alias("run_key")).agg(
        F.collect_list(F.struct("first_line", "end_line")).alias("runs")
    )
    same = F.col("doc_id").eqNullSafe(F.col("run_id")) & (_text_key(F.col("text")) == F.col("run_key"))
    lines = _lines_of(F.col("text"))
    kept = F.filter(lines, lambda _, i: ~F.exists("runs", lambda r: (i >= r["first_line"]) & (i < r["end_line"])))
    removed = F.aggregate("runs", F.lit(0), lambda total, r: total + r["end_line"] - r["first_line"])
    return rows.join(runs, same, "left").select(
        *[F.col(f"`{c}`") for c in rows.columns], F.size(lines).alias("n_lines"),
        F.coalesce(removed, F.lit(0)).alias("n_removed"),
        F.when(F.col("runs").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n")).alias("kept"),
    )


def dedup_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every document without the runs of lines that an earlier document, or an earlier place in it, holds.

    ``docs`` needs doc_id and text; other columns are ignored. Returns doc_id,
    n_lines, n_removed and text once per input row; text is empty for a null text
    or when every line was removed. Documents are in the order of doc_id, null
    last. Rows equal in doc_id and text are one document and keep the same lines.
    An empty table gives an empty result.
    """
    rows = docs.select("doc_id", "text")
    return _cleaned(rows, repeated_runs(docs, min_words)).select("doc_id", "n_lines", "n_removed", F.col("kept").alias("text"))


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated lines cut from ``text`` and without the documents of which no word is left.

    Documents that lost no line stay as they are, empty and null texts included.
    A column n_chars, if there is one, follows the new text.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "text")
    cut = F.col("n_removed") > 0
    done = _cleaned(rows, repeated_runs(docs, min_words)).where(~cut | (F.trim(F.translate("kept", "\n\r\t", "   ")) != ""))
    new = {"text": F.when(cut, F.col("kept")).otherwise(F.col("row.text"))}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        new["n_chars"] = F.when(cut, F.length("kept").cast(kind)).otherwise(F.col("row.n_chars"))
    return done.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
