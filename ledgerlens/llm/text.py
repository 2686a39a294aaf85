"""Expressions on text that several operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII white space that separates words: space, tab, newline, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text as an array; empty for a text that is null or holds white space only."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; 0 for null."""
    return F.size(words(text)).cast("long")


def content_key(text: Column) -> list[Column]:
    """Two independent 64-bit hashes that stand for a text (null counts as empty)."""
    text = F.coalesce(text, F.lit(""))
    return [F.xxhash64(text).alias("key_a"), F.xxhash64(F.lit("b"), text).alias("key_b")]


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def text_batches(texts: Iterable[str | None], chars: int = 500_000) -> Iterator[list[str | None]]:
    """Consecutive texts in lists of about ``chars`` characters, to bound the memory of a task."""
    batch: list[str | None] = []
    held = 0
    for text in texts:
        batch.append(text)
        held += len(text or "")
        if held >= chars:
            yield batch
            batch, held = [], 0
    if batch:
        yield batch
