"""Similarity join of documents on word shingles with a token-group matrix.

Similar documents are put into groups, and each group keeps the union of its
members' shingles. A document can only be similar to a member of a group if the
union holds at least 75% of its shingles, so most groups are never opened.

Which document meets which group follows from prefixes: with all shingles in one
global order, two sets with a Jaccard similarity of t share a shingle within the
first n - ceil(t * n) + 1 of either. The order puts rare shingles first, judged
by counts over the whole corpus, so widely copied passages hardly ever bring
documents together. Both filters are exact; no similar pair is lost.

Documents with equal sets are one node throughout. Links are reduced to
spanning links inside each task, and connected components join them up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.shingles import set_key, shingle_sets
from ledgerlens.llm.storage import stored
from ledgerlens.llm.text import text_batches

THRESHOLD_PERCENT = 75
# Shingles are counted in this many cells; the counts only order shingles, so sharing a cell does no harm.
COUNT_CELLS = 1 << 20
# The counts of a task travel in pieces, so that they can be added up in parallel.
COUNT_PIECES = 64
# Shingles that a group, or a block of documents that meet it, holds at most before it is split.
GROUP_SHINGLES = 400_000


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def _text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _measured(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, node, n_shingles per document; further rows have each task's shingle counts in pieces."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = ["doc_id", "text_key", "node", "n_shingles", "piece", "counts"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_CELLS, dtype=np.int64)
        id_kind = None
        for batch in batches:
            nodes, sizes = [], []
            id_kind = batch.column(0).type
            for texts in text_batches(batch.column(2).to_pylist()):
                sets = shingle_sets(texts)
                nodes += [set_key(s) for s in sets]
                sizes += map(len, sets)
                counts += np.bincount(_cells(np.concatenate(sets)), minlength=COUNT_CELLS)
            arrays = [*batch.columns[:2], pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays([*arrays, pa.nulls(len(nodes), pa.int32()), pa.nulls(len(nodes), pa.binary())], columns)
        if id_kind is not None:
            pieces = [p.tobytes() for p in np.split(counts, COUNT_PIECES)]
            empty = [pa.nulls(COUNT_PIECES, kind) for kind in (id_kind, *[pa.int64()] * 3)]
            yield pa.RecordBatch.from_arrays([*empty, pa.array(range(COUNT_PIECES), pa.int32()), pa.array(pieces, pa.binary())], columns)

    return docs.select("doc_id", _text_key(F.col("text")).alias("text_key"), "text").mapInArrow(
        measure, f"doc_id {id_type}, text_key long, node long, n_shingles long, piece int, counts binary"
    )


def _shingle_counts(measured: DataFrame) -> np.ndarray:
    """Counts over the whole corpus; COUNT_CELLS numbers come to the driver, whatever its size."""

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, dtype=np.int64) for c in table.column("counts").to_pylist())
        return pa.table({"piece": table.column("piece")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    counts = np.zeros((COUNT_PIECES, COUNT_CELLS // COUNT_PIECES), dtype=np.int64)
    pieces = measured.where("piece is not null").select("piece", "counts")
    for piece, total in pieces.groupBy("piece").applyInArrow(add, "piece int, counts binary").collect():
        counts[piece] = np.frombuffer(total, dtype=np.int64)
    return counts.ravel()


def _prefixes(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """The shingles of each document that a similar one must share: token and node."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_batches(batch.column(0).to_pylist()):
                tokens, nodes = [], []
                for s in shingle_sets(texts):
                    if len(s):
                        length = len(s) - -(-len(s) * THRESHOLD_PERCENT // 100) + 1
                        # The sets are sorted, so a stable sort by count leaves equal counts in the order of shingles.
                        tokens.append(s[np.argsort(shared.value[_cells(s)], kind="stable")[:length]])
                        nodes.append(np.full(length, set_key(s)))
                if tokens:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(tokens).astype(np.int64)), pa.array(np.concatenate(nodes))], ["token", "node"]
                    )

    return docs.select("text").mapInArrow(first_shingles, "token long, node long")


def _places(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """Per document with shingles its node, the shingle that places it in a group, its number of shingles and its text_key."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_batches(batch.column(1).to_pylist()):
                keys = batch.column(0).slice(at, len(texts)).to_pylist()
                at += len(texts)
                # Copies of one text have their most frequent shingle in common even when much of them was changed.
                rows = [
                    (set_key(s), int(s[shared.value[_cells(s)].argmax()].astype(np.int64)), len(s), key)
                    for s, key in zip(shingle_sets(texts), keys, strict=True) if len(s)
                ]
                if rows:
                    columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, ["node", "place", "size", "text_key"])

    return docs.select(_text_key(F.col("text")).alias("text_key"), "text").mapInArrow(
        place, "node long, place long, size long, text_key long"
    )


def least_shared(size: Column, smallest: Column, largest: Column) -> Column:
    """A bound below the number of prefix shingles that a set of ``size`` shares with a similar one of a group.

    Two sets of n and m shingles with similarity t have t / (1 + t) * (n + m) in
    common, and at most t * max(n, m) of them can lie past the prefix that ends
    first. What remains is least for the smallest or for the largest member that
    is similar in size.
    """
    t = THRESHOLD_PERCENT / 100
    rest = lambda other: t / (1 + t) * (size + other) - t * F.greatest(size, other)
    return F.least(rest(F.greatest(smallest, size * t)), rest(F.least(largest, size / t))) - 1e-6


def _in_blocks(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``rows`` with a block number under ``keys`` such that a block has about GROUP_SHINGLES shingles, and the number of blocks."""
    sizes = rows.groupBy(*keys).agg((F.floor(F.sum("size") / GROUP_SHINGLES) + 1).alias(f"{name}s"))
    return rows.join(sizes, keys).withColumn(name, F.pmod(F.xxhash64(F.lit(name), "node"), F.col(f"{name}s")))


def link_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the classes of ``a[i]`` and ``b[i]``; a class is labelled by its smallest member."""
    while True:
        left, right = labels[a], labels[b]
        if (left == right).all():
            return labels
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def group_links(members: list[np.ndarray], asking: list[np.ndarray]) -> np.ndarray:
    """Labels over ``members + asking`` after linking every asking set with every similar member."""
    sizes = np.array([len(s) for s in members])
    tokens = np.concatenate(members)
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], np.repeat(np.arange(len(members)), sizes)[order]
    labels = np.arange(len(members) + len(asking))
    pending, cost = [], 0
    for number, s in enumerate(asking):
        low, high = np.searchsorted(tokens, s, "left"), np.searchsorted(tokens, s, "right")
        # The group's union must hold enough of the set for any member to be similar.
        if (high > low).sum() * 100 < THRESHOLD_PERCENT * len(s):
            continue
        spans = high - low
        at = np.repeat(low - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        common = np.bincount(owner[at], minlength=len(members))
        similar = np.flatnonzero(common * 100 >= THRESHOLD_PERCENT * (sizes + len(s) - common))
        pending.append((np.full(len(similar), len(members) + number), similar))
        cost += len(similar)
        if cost > 1_000_000:
            labels, pending, cost = link_labels(labels, *map(np.concatenate, zip(*pending, strict=True))), [], 0
    return link_labels(labels, *map(np.concatenate, zip(*pending, strict=True))) if pending else labels


def _open_groups(meetings: DataFrame) -> DataFrame:
    """Spanning links (a, b) of each block of asking documents and the members it meets."""

    def opened(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        asks = table.column("asks").to_numpy(zero_copy_only=False)
        sets = [s for texts in text_batches(table.column("text").to_pylist()) for s in shingle_sets(texts)]
        inside, outside = np.flatnonzero(~asks), np.flatnonzero(asks)
        if not len(inside) or not len(outside):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        labels = group_links([sets[i] for i in inside], [sets[i] for i in outside])
        nodes = nodes[np.concatenate([inside, outside])]
        linked = nodes != nodes[labels]
        return pa.table({"a": nodes[linked], "b": nodes[labels][linked]})

    return meetings.groupBy("place", "part", "block").applyInArrow(opened, "a long, b long")


def similar_components(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, node, n_shingles and root (the same for all documents that links connect) per document."""
    measured = stored(_measured(docs), "shingle-sizes")
    counts = _shingle_counts(measured)
    documents = measured.where("piece is null").drop("piece", "counts")

    # Only shingles that two different sets have in their prefixes matter from here on.
    same_token = W.partitionBy("token")
    meeting = stored(
        _prefixes(docs, counts).withColumn("first", F.min("node").over(same_token)).withColumn("last", F.max("node").over(same_token))
        .where("first <> last").select("token", "node").distinct(),
        "shared-shingles",
    )
    sets = _places(docs, counts).groupBy("node").agg(
        F.min("place").alias("place"), F.min("size").alias("size"), F.min("text_key").alias("text_key")
    ).join(meeting.select("node").distinct(), "node", "left_semi")
    members = stored(_in_blocks(sets, ["place"], "part").drop("parts"), "shingle-groups")

    # A document may ask a group with which it shares prefix shingles, if a member that holds one is of a similar size:
    # the smaller of two similar sets has at least 75% of the other's shingles. Of two groups, the later asks the earlier.
    placed = meeting.join(members, "node")
    groups = placed.groupBy("token", "place", "part").agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest"), F.count("*").alias("holders")
    )
    own = F.struct(F.col("asker.place"), F.col("asker.part"))
    other = F.struct(F.col("held.place"), F.col("held.part"))
    similar_size = (F.col("held.largest") * 100 >= F.col("asker.size") * THRESHOLD_PERCENT) & (
        F.col("held.smallest") * THRESHOLD_PERCENT <= F.col("asker.size") * 100
    )
    asking = (
        placed.alias("asker").join(groups.alias("held"), F.col("asker.token") == F.col("held.token"))
        .where(similar_size & ((own > other) | (own == other) & (F.col("held.holders") > 1)))
        .groupBy("asker.node", "asker.size", "asker.text_key", "held.place", "held.part")
        .agg(F.count("*").alias("shared"), F.min("smallest").alias("smallest"), F.max("largest").alias("largest"))
        .where(F.col("shared") > least_shared(F.col("size"), F.col("smallest"), F.col("largest")))
    )
    roles = ["place", "part", "block", "node", "text_key"]
    asking = stored(_in_blocks(stored(asking, "shingle-candidates"), ["place", "part"], "block").select(*roles), "shingle-meetings")
    asked = members.join(asking.select("place", "part", "block").distinct(), ["place", "part"]).select(*roles)
    meetings = asked.withColumn("asks", F.lit(False)).union(asking.withColumn("asks", F.lit(True)))
    # Texts join last, once it is known who meets whom; copies of a text are dropped before they travel.
    texts = docs.select("text", _text_key(F.col("text")).alias("text_key")).dropDuplicates(["text_key"])
    roots = connected_components(_open_groups(meetings.join(texts, "text_key").drop("text_key")))
    return documents.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def link_similar(docs: DataFrame) -> DataFrame:
    """The component of similar documents that each document belongs to.

    ``docs`` needs doc_id and text; other columns are ignored. Two documents are
    linked when their sets of five-word shingles have a Jaccard similarity of
    0.75 or more. Returns doc_id, n_shingles and component_id (the smallest
    doc_id that links reach, its own included) once per input row. Texts of fewer
    than five words are one shingle. Null texts and texts without words have no
    shingle and are linked with nothing. Repeated rows are linked like any equal
    texts. An empty table gives an empty result.
    """
    found = stored(similar_components(docs), "similar-documents")
    smallest = found.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return found.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id")
    )


def keep_one_of_similar(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest doc_id; all columns stay as they are.

    Of rows equal in doc_id and text, all stay or go together. Documents without words stay.
    """
    found = similar_components(docs)
    kept = stored(
        found.where("n_shingles > 0").groupBy("root")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first"))
        .select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_key")),
        "kept-documents",
    )
    empty = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", "") == ""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", _text_key(F.col("text")).alias("text_key"), empty.alias("empty"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key"))
    return rows.where("not empty").join(kept, same, "left_semi").unionAll(rows.where("empty")).select("row.*")
