"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, crc32 of its id as text modulo ``folds``; null for a null id."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, rows: int) -> DataFrame:
    """Text and label (0 or 1) of at most about ``rows`` labelled documents outside the held-out fold.

    Rows are taken in the order of a hash of the id, so the choice is random but
    repeatable. Null labels and ids are passed over; an id labelled twice gets
    its more frequent label, 1 on a tie.
    """
    usable = labels.where(F.col(label).isin(0, 1) & (fold(F.col("doc_id"), folds) != held_out))
    chosen = (
        usable.groupBy(F.col("doc_id").alias("labelled_id")).agg((F.avg(label) >= 0.5).cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("text", "label")
