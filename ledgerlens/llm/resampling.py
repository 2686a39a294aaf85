"""Draws the documents that look most like a target collection.

Every run of one to three words falls into one of a fixed number of buckets. How
much more often the target uses a bucket than the corpus does is the bucket's
gain, and a document's weight is the sum over its runs. Adding Gumbel noise to
the weights and taking the highest scores draws without replacement in
proportion to the exponentials of the weights.

The scores are ranked by parallel sorting with regular sampling. Each task sorts
its rows; rows at regular places of these runs give splitters; rows between two
splitters form a segment, which is merged in one place; and the sizes of the
segments before it turn a place in a segment into a rank. Segments past the
last rank wanted are never exchanged.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlens.llm.ngramhash import features
from ledgerlens.llm.storage import stored
from ledgerlens.llm.text import text_batches

BUCKETS = 10_000
SEGMENT_ROWS = 100_000
MOST_SEGMENTS = 8192
SAMPLES_PER_SEGMENT = 8


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in text_batches(batch.column(0).to_pylist()):
                for sums, _, _ in features(part):
                    total += np.bincount(sums % np.uint32(buckets), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], ["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the natural log of how much likelier the target is to use each bucket, rounded down."""
    size, target_total, total = len(corpus), int(target.sum()), int(corpus.sum())
    return np.array(
        [math.floor(1000 * math.log((t + 1.0) * (total + size) / ((s + 1.0) * (target_total + size))))
         for t, s in zip(target.tolist(), corpus.tolist(), strict=True)],
        dtype=np.int64,
    )


def document_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, words, n_features and weight of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in text_batches(batch.column(1).to_pylist()):
                words, runs, weight = (np.zeros(len(part), dtype=np.int64) for _ in range(3))
                for sums, owner, counted in features(part):
                    words += counted
                    runs += np.bincount(owner, minlength=len(part))
                    np.add.at(weight, owner, shared.value[sums % np.uint32(len(shared.value))])
                columns = [batch.column(0).slice(at, len(part)), *map(pa.array, (words, runs, weight))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "words", "n_features", "weight"])
                at += len(part)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {id_type}, words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel value drawn by a hash of the id, rounded down; null for a null id."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000.0 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def _splitters(keys: DataFrame, rows: int) -> list[tuple]:
    """Keys that cut the ``rows`` rows of sorted runs into segments of about equal size."""
    segments = min(MOST_SEGMENTS, rows // SEGMENT_ROWS + 1)
    stride = rows // (SAMPLES_PER_SEGMENT * max(segments, keys.rdd.getNumPartitions())) + 1

    def regular(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = stride // 2
        for batch in batches:
            chosen = range(place, batch.num_rows, stride)
            place += len(chosen) * stride - batch.num_rows
            yield batch.take(pa.array(chosen, pa.int64()))

    samples = sorted(tuple(r) for r in keys.mapInArrow(regular, keys.schema).collect())
    return [samples[len(samples) * i // segments] for i in range(1, segments)] if samples else []


def with_rank(scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` (doc_id, score, eligible and others) with a rank for its ``percent`` percent highest scores.

    Only eligible rows take part; the share is rounded down, and ties go to the
    smaller doc_id. All other ranks are null.
    """
    runs = stored(scored.sortWithinPartitions(F.desc("score"), "doc_id"), "sorted-runs")
    taking_part = runs.where("eligible")
    rows = taking_part.count()
    drawn = percent * rows // 100
    splitters = _splitters(taking_part.select((-F.col("score")).alias("key"), "doc_id"), rows)

    @F.pandas_udf("int")
    def segment_of(key: pd.Series, doc_id: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(splitters, k) for k in zip(key, doc_id, strict=True)], dtype="int32")

    placed = taking_part.withColumn("segment", segment_of(-F.col("score"), F.col("doc_id")))
    placed = stored(placed, "score-segments")
    sizes = dict(placed.groupBy("segment").count().collect())
    before = np.cumsum([0] + [sizes.get(s, 0) for s in range(len(splitters))]).tolist()
    wanted = [(s, n) for s, n in enumerate(before) if n < drawn]
    offsets = runs.sparkSession.createDataFrame(wanted, "segment int, before long")

    place = F.row_number().over(W.partitionBy("segment").orderBy(F.desc("score"), "doc_id"))
    merged = placed.where(F.col("segment") < len(wanted)).withColumn("place", place).join(F.broadcast(offsets), "segment")
    rank = F.col("before") + F.col("place")
    no_rank = F.lit(None).cast("long")
    return (
        merged.withColumn("rank", F.when(rank <= drawn, rank)).drop("segment", "before", "place")
        .unionByName(placed.where(F.col("segment") >= len(wanted)).withColumn("rank", no_rank).drop("segment"))
        .unionByName(runs.where("not eligible").withColumn("rank", no_rank))
    )


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Every document's weight towards ``target``, and a rank for those drawn.

    ``docs`` needs doc_id and text, ``target`` text; other columns are ignored.
    Of the documents with at least ``min_words`` words, ``percent`` percent are
    drawn, rounded down. Returns doc_id, n_features, weight, score and rank once
    per input row; rank is null for those not drawn. Null and empty texts have no
    features and weight 0. A row without doc_id has no score and is never drawn.
    Repeated rows are drawn like any others; equal ones share a score and take
    ranks next to each other. Empty tables give an empty result or, for an empty
    target, weights from the corpus alone.
    """
    gains = bucket_gains(bucket_counts(target), bucket_counts(docs))
    scored = document_weights(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    eligible = (F.col("words") >= min_words) & F.col("doc_id").isNotNull()
    return with_rank(scored.withColumn("eligible", eligible), percent).select("doc_id", "n_features", "weight", "score", "rank")
