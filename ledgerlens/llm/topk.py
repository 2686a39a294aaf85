"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is cut into segments, and each segment is described by its mean and
standard deviation. For two vectors q and v with segments of length l,

    |q - v|^2 >= sum over segments of l * ((mean_q - mean_v)^2 + (dev_q - dev_v)^2)

so with the known lengths |q| and |v| the inner product is at most
sum of l * (mean_q * mean_v + dev_q * dev_v). The bound is taken over one
segment, then over finer ones. Only vectors whose bound reaches the k-th best
score found so far are compared in full.

Queries and vectors travel in blocks of bounded size. Every block of queries
meets every block of vectors once, in its own task unit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

SCALE = 1024
QUERY_BLOCK = 1024
VECTOR_BLOCK = 8192
SEGMENTS = (1, 4, 16)
# Queries compared at once, which bounds a task's memory to a few matrices of this many rows.
_ROWS_AT_ONCE = 64
# Doubles hold integers exactly up to this size.
_EXACT = 2.0**53


def quantized(embeddings: DataFrame) -> DataFrame:
    """vec_id and the vector as whole numbers, floor(1024 * x).

    Vectors that are null, empty or hold a null or a non-finite component are
    left out, as are rows without a vec_id.
    """
    parts = F.col("embedding")
    usable = (F.size(parts) > 0) & F.forall(
        parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    whole = F.transform(parts, lambda x: F.floor(x.cast("double") * SCALE))
    return embeddings.where(F.col("vec_id").isNotNull() & parts.isNotNull()).where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector")
    )


def _blocks(vectors: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Vectors of equal length gathered into numbered blocks of about ``size``, and how many numbers there are."""
    count = max(1, -(-vectors.count() // size))
    block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(count))
    rows = vectors.groupBy(F.size("vector").alias("dims"), block.alias(name)).agg(
        F.collect_list(F.struct("vec_id", "vector")).alias(f"{name}_rows")
    )
    return rows, count


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Per segment the mean and the deviation, scaled so that a dot product of two rows is the bound."""
    edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    lengths = np.diff(edges)
    means = np.add.reduceat(vectors, edges[:-1], axis=1) / lengths
    squares = np.add.reduceat(vectors * vectors, edges[:-1], axis=1) / lengths
    deviations = np.sqrt(np.maximum(squares - means * means, 0))
    return np.hstack([means, deviations]) * np.sqrt(np.tile(lengths, 2))


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if largest < _EXACT:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def block_top_k(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query ids, vector ids and scores of each query's k best vectors of one block (more on ties)."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    levels = [(segment_statistics(queries, s), segment_statistics(vectors, s)) for s in SEGMENTS]
    for start in range(0, len(queries), _ROWS_AT_ONCE):
        part = slice(start, start + _ROWS_AT_ONCE)
        own = query_ids[part, None]
        # A first threshold: the k-th best exact score among the vectors with the highest fine bounds.
        fine = levels[-1][0][part] @ levels[-1][1].T
        likely = np.unique(np.argpartition(-fine, min(k, fine.shape[1] - 1), axis=1)[:, : k + 1])
        known = np.where(ids[likely] == own, np.iinfo(np.int64).min, _scores(queries[part], vectors[likely]))
        if known.shape[1] > k:
            reached = np.partition(known, known.shape[1] - k, axis=1)[:, known.shape[1] - k].astype(float)
        else:
            reached = np.full(len(known), -np.inf)
        survivors = np.arange(len(ids))
        for of_queries, of_vectors in levels:
            bound = of_queries[part] @ of_vectors[survivors].T
            slack = 1e-9 * np.abs(bound).max(initial=1.0) + 1e-6
            survivors = survivors[(bound + slack >= reached[:, None]).any(axis=0)]
        scores = np.where(ids[survivors] == own, np.iinfo(np.int64).min, _scores(queries[part], vectors[survivors]))
        for row, query_id in zip(scores, query_ids[part], strict=True):
            best = np.flatnonzero(row > np.iinfo(np.int64).min)
            if len(best) > k:
                best = best[row[best] >= np.partition(row[best], len(best) - k)[len(best) - k]]
            best = best[np.argsort(-row[best], kind="stable")][:k]
            yield np.full(len(best), query_id), ids[survivors[best]], row[best]


def _matrix(rows: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    items = rows.flatten()
    values = items.field("vector").flatten().to_numpy(zero_copy_only=False)
    return items.field("vec_id").to_numpy(zero_copy_only=False), values.astype(float).reshape(-1, dims)


def search(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` vectors with the largest inner product; ties go to the smaller vec_id.

    Both tables hold vec_id and vector as ``quantized`` returns them. A query is
    never its own answer: vectors with its vec_id are passed over. Repeated
    query rows count once; repeated vectors each take a rank. Vectors of another
    length than the query's are not compared. A query with fewer than ``k``
    candidates gets them all, with none it gets no row. Returns query_id, rank
    (from 1), vec_id and score.
    """
    asked, asked_count = _blocks(stored(queries.dropDuplicates(["vec_id", "vector"]), "search-queries"), QUERY_BLOCK, "asked")
    held, held_count = _blocks(vectors, VECTOR_BLOCK, "held")
    # Both sides name every meeting, so each join key has one row on either side and the work spreads evenly.
    meetings = held.withColumn("asked", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(asked_count - 1).cast("long")))).join(
        asked.withColumn("held", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(held_count - 1).cast("long")))),
        ["dims", "held", "asked"],
    ).select("dims", "asked_rows", "held_rows")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                dims = batch.column(0)[i].as_py()
                asked = _matrix(batch.column(1).slice(i, 1), dims)
                held = _matrix(batch.column(2).slice(i, 1), dims)
                found = list(block_top_k(*asked, *held, k))
                columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        meetings.mapInArrow(compared, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
