"""Benchmark passages in training text, found by spaced seeds.

A seed is a hash of six words at fixed offsets; the words between them are
ignored. The three masks below find every stretch of twelve words in which at
most two words were replaced: cut it into four groups of three words, and two
groups are untouched, either next to each other or with one or two groups
between them. Seeds of documents are joined with those of the benchmark, and
each alignment that shares a seed is then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.text import bind, content_key
from ledgerlens.session import bounded_broadcast

MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 2, 6, 7, 8), (0, 1, 2, 9, 10, 11))
WINDOW = 12
MAX_REPLACED = 2
SHORTEST_ITEM = 6


def _tokens(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _seeds(rows: DataFrame, *keys: str) -> DataFrame:
    """Every seed of the ``tokens`` of each row with its position."""
    last = F.size("tokens") - SHORTEST_ITEM
    positions = F.when(last >= 0, F.sequence(F.lit(0), last))
    starts = rows.select(*keys, "tokens", F.explode(positions).alias("position"))

    def seed(mask: tuple[int, ...]) -> Column:
        complete = F.col("position") + mask[-1] < F.size("tokens")
        picked = [F.get("tokens", F.col("position") + offset) for offset in mask]
        return F.when(complete, F.xxhash64(F.lit(mask[-1]), *picked))

    return starts.select(*keys, "position", F.explode(F.array(*[seed(m) for m in MASKS])).alias("seed")).where("seed is not null")


def _is_leak(same: Column) -> Column:
    """Whether an alignment holds a window with few enough replaced words.

    ``same`` has 1 for each equal word, 0 for a replaced one and -12 where the document has ended.
    """
    length = F.least(F.size(same), F.lit(WINDOW))
    needed = F.when(F.size(same) >= WINDOW, WINDOW - MAX_REPLACED).otherwise(length)
    return F.exists(
        F.sequence(F.lit(1), F.size(same) - length + 1),
        lambda start: F.aggregate(F.slice(same, start, length), F.lit(0), lambda total, x: total + x) >= needed,
    )


def _leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark text that it holds, with the document's content key."""
    items = stored(
        benchmark.select("item_id", _tokens(F.col("text")).alias("tokens"))
        .groupBy("tokens").agg(F.min("item_id").alias("item_id"))
        .where(F.size("tokens") >= SHORTEST_ITEM)
        .select(F.xxhash64("tokens").alias("item"), "item_id", F.col("tokens").alias("item_tokens")),
        "benchmark-items",
    )
    item_seeds = _seeds(items.withColumnRenamed("item_tokens", "tokens"), "item").withColumnRenamed("position", "item_position")
    doc_seeds = _seeds(docs.select(*content_key(F.col("text")), _tokens(F.col("text")).alias("tokens")), "key_a", "key_b")
    alignments = stored(
        doc_seeds.join(bounded_broadcast(item_seeds), "seed")
        .select("key_a", "key_b", "item", (F.col("position") - F.col("item_position")).alias("shift")).distinct(),
        "benchmark-alignments",
    )
    texts = docs.select(F.col("doc_id"), F.col("text"), *content_key(F.col("text")))
    compared = texts.join(bounded_broadcast(alignments.join(items, "item")), ["key_a", "key_b"]).withColumn(
        "same",
        bind(_tokens(F.col("text")), lambda tokens: F.transform(
            "item_tokens", lambda word, i: F.coalesce((F.get(tokens, i + F.col("shift")) == word).cast("int"), F.lit(-WINDOW))
        )),
    )
    return compared.where(_is_leak(F.col("same"))).select(
        "doc_id", "key_a", "key_b", "item_id", F.size("item_tokens").alias("item_words"),
        F.size(F.filter("same", lambda x: x == 1)).alias("matched_words"),
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold a passage of a benchmark text.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. A passage is twelve words in a row of which at most two differ,
    or the whole text if it has 6 to 11 words; shorter benchmark texts are too
    common to tell anything and are passed over, as are null ones. Case and
    punctuation don't count. Returns doc_id, item_id (the smallest of equal
    benchmark texts), item_words and matched_words (the words of the benchmark
    text found in place) once per document and benchmark text. Repeated rows give
    one result. Empty tables give an empty result.
    """
    return _leaks(docs, benchmark).groupBy("doc_id", "item_id").agg(
        F.max("item_words").cast("long").alias("item_words"), F.max("matched_words").cast("long").alias("matched_words")
    )


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all columns stay as they are."""
    leaked = stored(_leaks(docs, benchmark).select("key_a", "key_b").distinct(), "leaked-texts")
    leaked = bounded_broadcast(leaked)
    key_a, key_b = content_key(F.col("text"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key_a, key_b)
    return rows.join(leaked, ["key_a", "key_b"], "left_anti").select("row.*")
