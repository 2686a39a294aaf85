"""K-means over whole-number vectors with a vector approximation file.

Each vector is stored twice: in full, and as one small cell number per
dimension. A table per centroid gives the least and the greatest share of each
cell in the distance, so a scan of the cells alone bounds a vector's distance to
every centroid. Only where the intervals of two centroids overlap, or where the
nearest centroid differs from the round before, is the full vector fetched. The
fetched vectors change the sums of the clusters they leave and enter; all others
keep their part in the sums.

All arithmetic is on whole numbers, so results don't depend on how Spark deals
the rows. Distances in the intervals leave out the vector's own squared length,
which is the same for all centroids; that makes them several times narrower.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import scratch, stored

CELLS = 256
# The cells of a dimension cover this many standard deviations on either side of its mean; the outer two reach further.
SPREAD = 3
BUCKET_ROWS = 1_000_000
_ROWS_AT_ONCE = 8192


def usable_vectors(embeddings: DataFrame, dims: int = 64, scale: int = 1024) -> DataFrame:
    """vec_id and the vector as whole numbers, floor(scale * x), of every vector with ``dims`` finite components."""
    parts = F.col("embedding")
    usable = (F.size(parts) == dims) & F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(parts, lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(F.coalesce(usable, F.lit(False))).select("vec_id", whole.alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest sha256 of "<seed>:<vec_id>", in that order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(digest, "vector").limit(k).select("vector").collect()
    return np.array([r.vector for r in rows], dtype=np.int64)


def cell_edges(vectors: DataFrame, dims: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per dimension the first value of each cell but the lowest, and the least and greatest value of all."""
    stats = (
        vectors.select(F.posexplode("vector").alias("dim", "x")).groupBy("dim")
        .agg(F.min("x").alias("low"), F.max("x").alias("high"), F.avg("x").alias("mean"), F.stddev_pop("x").alias("dev"))
        .orderBy("dim").collect()
    )
    low, high = (np.array([r[c] for r in stats], dtype=np.int64) for c in ("low", "high"))
    if 4 * dims * max(abs(int(low.min())), abs(int(high.max()))) ** 2 >= 2**63:
        raise ValueError("vector components are too large for distances to fit 64-bit numbers")
    mean, dev = (np.array([r[c] for r in stats]) for c in ("mean", "dev"))
    start, end = np.maximum(low, mean - SPREAD * dev), np.minimum(high, mean + SPREAD * dev)
    return np.ceil(np.linspace(start, end, CELLS + 1)[1:-1]).astype(np.int64), low, high


def interval_tables(centroids: np.ndarray, edges: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per dimension, cell and centroid the least and greatest of (x - c)^2 - x^2 over the cell's values x."""
    first = np.vstack([low, edges]).T[:, :, None]
    last = np.vstack([edges - 1, high]).T[:, :, None]
    c = centroids.T[:, None, :]
    at_first, at_last = c * c - 2 * first * c, c * c - 2 * last * c
    return np.minimum(at_first, at_last), np.maximum(at_first, at_last)


def decided(cells: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The nearest centroid of each row of cells, or -1 where intervals overlap."""
    least, greatest = (sum(table[d][cells[:, d]] for d in range(cells.shape[1])) for table in tables)
    nearest = greatest.argmin(axis=1)
    possible = (least <= greatest.min(axis=1)[:, None]).sum(axis=1)
    return np.where(possible == 1, nearest, -1)


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every vector to every centroid."""
    return (vectors * vectors).sum(axis=1)[:, None] - 2 * (vectors @ centroids.T) + (centroids * centroids).sum(axis=1)


def _matrices(column: pa.Array, dims: int) -> Iterator[tuple[int, np.ndarray]]:
    for start in range(0, len(column), _ROWS_AT_ONCE):
        part = column.slice(start, _ROWS_AT_ONCE)
        yield start, part.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _with_cells(vectors: DataFrame, edges: np.ndarray) -> DataFrame:
    """row and cells of every vector, one byte per dimension."""
    dims = edges.shape[1]

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, x in _matrices(batch.column(1), dims):
                cells = np.stack([np.searchsorted(edges[:, d], x[:, d], "right") for d in range(dims)], axis=1).astype(np.uint8)
                packed = pa.array([row.tobytes() for row in cells], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(x)), packed], ["row", "cells"])

    return vectors.select("row", "vector").mapInArrow(approximate, "row long, cells binary")


def _unsettled(cells: DataFrame, dims: int, before: tuple, after: tuple) -> DataFrame:
    """Rows whose nearest centroid the cells leave open, or that changes from one round to the next."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(start, _ROWS_AT_ONCE)
                x = np.frombuffer(b"".join(part.column(1).to_pylist()), dtype=np.uint8).reshape(-1, dims)
                old, new = decided(x, before), decided(x, after)
                yield pa.RecordBatch.from_arrays([part.column(0).filter(pa.array((old < 0) | (new < 0) | (old != new)))], ["row"])

    return cells.mapInArrow(scan, "row long")


def _moves(vectors: DataFrame, before: np.ndarray | None, after: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Per cluster, how much its number of vectors and their sum change when ``after`` takes the place of ``before``."""
    k, dims = after.shape

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the vectors.
        total = np.zeros((k, dims + 1), dtype=np.int64)
        for batch in batches:
            for _, x in _matrices(batch.column(0), dims):
                counted = np.hstack([x, np.ones((len(x), 1), dtype=np.int64)])
                new = distances(x, after).argmin(axis=1)
                old = np.full(len(x), -1) if before is None else distances(x, before).argmin(axis=1)
                for cluster in range(k):
                    total[cluster] += counted[(new == cluster) & (old != cluster)].sum(axis=0)
                    total[cluster] -= counted[(old == cluster) & (new != cluster)].sum(axis=0)
        changed = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(changed, pa.int32()), pa.array(list(total[changed]), pa.list_(pa.int64()))], ["cluster", "change"]
        )

    parts = vectors.select("vector").mapInArrow(change, "cluster int, change array<long>")
    sums = (
        parts.select("cluster", F.posexplode("change").alias("dim", "x")).groupBy("cluster", "dim")
        .agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("x")).collect()
    )
    found: dict[int, list[int]] = {}
    for r in sums:
        found.setdefault(r.cluster, [0] * (dims + 1))[r.dim] = int(r.x)
    return {cluster: (x[-1], x[:-1]) for cluster, x in found.items()}


def _assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """vec_id, nearest centroid and squared distance of every vector."""
    dims = centroids.shape[1]
    id_type = vectors.schema["vec_id"].dataType.simpleString()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, x in _matrices(batch.column(1), dims):
                d = distances(x, centroids)
                nearest = d.argmin(axis=1)
                columns = [batch.column(0).slice(start, len(x)), pa.array(nearest, pa.int32()), pa.array(d[np.arange(len(x)), nearest])]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return vectors.select("vec_id", "vector").mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3) -> tuple[DataFrame, list[list[int]]]:
    """The cluster of every vector, and the final centroids.

    ``vectors`` holds vec_id and vector as ``usable_vectors`` returns them, all
    of one length. The first centroids are ``k`` vectors drawn by a hash of their
    ids. In each round every vector joins its nearest centroid (the first, on a
    tie), and each centroid moves to the mean of its vectors, rounded down; one
    without vectors stays. Returns vec_id, cluster and distance (squared) once
    per input row; repeated rows each count. With fewer than ``k`` vectors there
    are fewer clusters, with none an empty result.
    """
    spark = vectors.sparkSession
    with scratch(spark, "clustering") as folder:
        numbered = stored(vectors.withColumn("row", F.monotonically_increasing_id()), "vectors", folder)
        centroids = first_centroids(numbered, k, seed)
        if not len(centroids):
            return spark.createDataFrame([], _assigned(numbered, np.zeros((1, 1), np.int64)).schema), []
        dims = centroids.shape[1]
        edges, low, high = cell_edges(numbered, dims)
        cells = stored(_with_cells(numbered, edges), "cells", folder)
        # Full vectors lie in buckets by row number, so fetching some of them moves only the numbers asked for.
        buckets = numbered.count() // BUCKET_ROWS + 1
        table = f"vectors_by_row_{uuid.uuid4().hex}"
        numbered.select("row", "vector").repartition(buckets, "row").write.bucketBy(buckets, "row").sortBy("row").option(
            "path", f"{folder}/by-row"
        ).saveAsTable(table)
        try:
            counts, sums = [0] * len(centroids), [[0] * dims for _ in centroids]
            before = None
            for _ in range(rounds):
                moving = numbered
                if before is not None:
                    tables = [interval_tables(c, edges, low, high) for c in (before, centroids)]
                    moving = spark.table(table).join(_unsettled(cells, dims, *tables), "row", "left_semi")
                moves = _moves(moving, before, centroids)
                for cluster, (count, change) in moves.items():
                    counts[cluster] += count
                    sums[cluster] = [a + b for a, b in zip(sums[cluster], change, strict=True)]
                before = centroids
                centroids = np.array(
                    [[x // n for x in s] if n else list(c) for n, s, c in zip(counts, sums, before, strict=True)], dtype=np.int64
                )
                if (centroids == before).all():
                    break
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
        return stored(_assigned(numbered, centroids), "vector-clusters"), centroids.tolist()


def with_inertia(assigned: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """``assigned`` with the summed distances of each vector's cluster and of all, and its centroid's sha256."""
    spark = assigned.sparkSession
    per_cluster = {r.cluster: int(r.d) for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    rows = [(c, per_cluster.get(c, 0), sum(per_cluster.values()), ",".join(map(str, x))) for c, x in enumerate(centroids)]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256")
    )
