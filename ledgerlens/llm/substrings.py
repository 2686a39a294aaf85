"""Exact removal of repeated byte strings with a distributed merge sort of suffixes.

Every string of ``LENGTH`` bytes holds an anchor: the start of its 64-byte piece
with the smallest hash. Equal strings have their anchor at the same place, so
only suffixes that start at anchors are sorted, about one in seventy, and of
these only the ones whose piece occurs more than once.

Each task sorts its suffixes into a run and front-codes it: a suffix is stored as
the number of bytes it shares with the one before and the rest. Runs are
exchanged by ranges of piece hashes and merged by a loser tree that carries the
shared lengths along, so bytes known to be equal are never compared again. In
merged order, suffixes that share a given number of bytes stand next to each
other. With the bytes before each anchor that tells, for every string around it,
whether it occurs elsewhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shingles import mix, powers
from ledgerlens.llm.storage import stored
from ledgerlens.llm.text import text_batches

LENGTH = 200
PIECE = 64
# An anchor lies at most this many bytes into a string.
REACH = LENGTH - PIECE
# Suffixes that one task merges, about.
SUFFIXES_PER_TASK = 30_000
# Suffixes that a task sorts before it sends them off.
SUFFIXES_PER_RUN = 150_000

_BASE = 0x100000001B3
_INVERSE = pow(_BASE, -1, 1 << 64)


class Anchors(NamedTuple):
    """Anchors of some texts: which text, where in it, the piece's hash, and the first and last string start served."""

    owner: np.ndarray
    position: np.ndarray
    piece: np.ndarray
    first: np.ndarray
    last: np.ndarray


def anchors(texts: list[bytes]) -> Anchors:
    """The anchors of the strings of each text, found for all texts at once."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(lengths)
    if len(data) < LENGTH:
        none = np.zeros(0, dtype=np.int64)
        return Anchors(none, none, none.astype(np.uint64), none, none)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    pieces = mix((sums[PIECE:] - sums[:-PIECE]) * powers(_INVERSE, len(data))[: len(data) - PIECE + 1])
    # The smallest hash in each stretch of REACH + 1 pieces; of equal ones the first.
    width, strings = REACH + 1, len(data) - LENGTH + 1
    padded = np.full(-(-len(pieces) // width) * width, np.uint64(2**64 - 1))
    padded[: len(pieces)] = (pieces & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(pieces), dtype=np.uint64)
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    chosen = (np.minimum(behind[:strings], ahead[REACH : REACH + strings]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # Strings that run into the next text don't count.
    start = np.flatnonzero(np.repeat(ends, lengths)[:strings] - np.arange(strings) >= LENGTH)
    chosen = chosen[start]
    change = np.ones(len(start), dtype=bool)
    change[1:] = (chosen[1:] != chosen[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(change)
    last = np.append(first[1:], len(start)) - 1
    owner = np.searchsorted(ends, chosen[first], side="right")
    begin = (ends - lengths)[owner]
    return Anchors(owner, chosen[first] - begin, pieces[chosen[first]], start[first] - begin, start[last[: len(first)]] - begin)


def shared_length(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of ``a`` and ``b``, which agree on the first ``known`` bytes."""
    end, step = min(len(a), len(b)), 16
    while known < end:
        if a[known : known + step] == b[known : known + step]:
            known = min(end, known + step)
            step *= 2
        elif step == 1:
            return known
        else:
            step = max(1, step // 4)
    return end


def front_code(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Sorted strings as shared lengths with the string before and the remaining bytes."""
    shared = [0] + [shared_length(a, b, 0) for a, b in zip(strings, strings[1:])]
    return shared, [s[n:] for s, n in zip(strings, shared, strict=True)]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Merge front-coded runs: the (run, place) of each string in order, and the length it shares with the one before.

    A loser tree over the runs' heads. Every head keeps the length it shares with
    the last string that was put out; of two heads the one that shares more comes
    first, and only equal lengths call for comparing bytes, from there on.
    """
    width = 1
    while width < len(runs):
        width *= 2
    heads: list[bytes | None] = [None] * width
    known, place = [0] * width, [0] * width
    for r, (_, rest) in enumerate(runs):
        heads[r] = rest[0] if rest else None

    def play(x: int, y: int) -> tuple[int, int]:
        """Winner and loser of two runs' heads; the loser then keeps what it shares with the winner."""
        if heads[x] is None or heads[y] is None:
            return (y, x) if heads[x] is None else (x, y)
        if known[x] != known[y]:
            return (x, y) if known[x] > known[y] else (y, x)
        a, b = heads[x], heads[y]
        n = shared_length(a, b, known[x])
        if n == len(a) or n < len(b) and a[n] < b[n]:
            known[y] = n
            return x, y
        known[x] = n
        return y, x

    losers = [0] * width
    winners = list(range(-width, width))
    for r in range(width):
        winners[width + r] = r
    for node in range(width - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    top = winners[1]
    order, shared = [], []
    while heads[top] is not None:
        order.append((top, place[top]))
        shared.append(known[top])
        lengths, rest = runs[top]
        place[top] += 1
        at = place[top]
        if at < len(rest):
            known[top] = lengths[at]
            heads[top] = heads[top][: lengths[at]] + rest[at]
        else:
            heads[top] = None
        node = (top + width) // 2
        while node:
            top, losers[node] = play(top, losers[node])
            node //= 2
    return order, shared


def repeated_starts(
    shared: np.ndarray, before: list[bytes], fewest: np.ndarray, most: np.ndarray, copies: np.ndarray
) -> np.ndarray:
    """Which strings occur more than once, by suffix and number of bytes before its anchor.

    Suffixes are in merged order and ``shared`` has what each shares with the one
    before. ``before`` has the bytes in front of each anchor, nearest first, and a
    suffix serves the strings that start ``fewest`` to ``most`` bytes before it.
    """
    n = len(before)
    ahead = np.zeros((n, REACH), dtype=np.uint8)
    for i, b in enumerate(before):
        ahead[i, : len(b)] = np.frombuffer(b, dtype=np.uint8)
    hashes = np.zeros((n, REACH + 1), dtype=np.uint64)
    np.cumsum((ahead.astype(np.uint64) + np.uint64(1)) * powers(_BASE, REACH), axis=1, out=hashes[:, 1:])
    repeated = np.zeros((n, REACH + 1), dtype=bool)
    for offset in range(REACH + 1):
        serving = np.flatnonzero((fewest <= offset) & (offset <= most))
        alike = np.cumsum(shared < LENGTH - offset)[serving].astype(np.uint64)
        _, which, times = np.unique(mix(mix(hashes[serving, offset]) + alike), return_inverse=True, return_counts=True)
        repeated[serving, offset] = (times[which] > 1) | (copies[serving] > 1)
    return repeated


def _text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _pieces(docs: DataFrame) -> DataFrame:
    """piece, text_key and place (one number for text and position) of every anchor."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, at = batch.column(0).to_numpy(), 0
            for texts in text_batches(batch.column(1).to_pylist()):
                found = anchors([(text or "").encode("utf-8") for text in texts])
                key = keys[at : at + len(texts)][found.owner]
                place = mix(key.astype(np.uint64) + mix(found.position.astype(np.uint64)))
                columns = [found.piece.astype(np.int64), key, place.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["piece", "text_key", "place"])
                at += len(texts)

    return docs.select(_text_key(F.col("text")), "text").mapInArrow(find, "piece long, text_key long, place long")


def _runs(texts: DataFrame, tasks: int) -> DataFrame:
    """Front-coded runs of the suffixes at repeated pieces, one row per range of piece hashes and input batch."""

    def front_coded(suffixes: dict[int, list[tuple]]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int32(), pa.binary(), pa.binary(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        for task, rows in suffixes.items():
            rows.sort()
            strings, *others = zip(*rows, strict=True)
            columns = [*front_code(list(strings)), *others]
            arrays = [pa.array([list(c)], pa.list_(kind)) for c, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([task], pa.int64()), *arrays], _RUN_COLUMNS)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes: dict[int, list[tuple]] = {}
        held = 0
        for batch in batches:
            at = 0
            for texts in text_batches(batch.column(2).to_pylist()):
                raw = [text.encode("utf-8") for text in texts]
                keys, copies = (batch.column(i).slice(at, len(texts)).to_pylist() for i in (0, 1))
                wanted = np.unique(batch.column(3).slice(at, len(texts)).flatten().to_numpy().astype(np.uint64))
                at += len(texts)
                found = anchors(raw)
                place = np.minimum(np.searchsorted(wanted, found.piece), len(wanted) - 1)
                # Anchors have small hashes, so these are mixed again to spread over the tasks.
                task = ((mix(found.piece) >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32)).astype(np.int64)
                for i in np.flatnonzero(wanted[place] == found.piece):
                    text, p = found.owner[i], int(found.position[i])
                    start, last = int(found.first[i]), int(found.last[i])
                    suffixes.setdefault(int(task[i]), []).append(
                        (raw[text][p : p + LENGTH], raw[text][start:p][::-1], p - last, p - start, copies[text], keys[text], p)
                    )
                    held += 1
                if held >= SUFFIXES_PER_RUN:
                    yield from front_coded(suffixes)
                    suffixes, held = {}, 0
        yield from front_coded(suffixes)

    return texts.select("text_key", "copies", "text", "pieces").mapInArrow(sort, _RUN_SCHEMA)


_RUN_COLUMNS = ["task", "shared", "rest", "before", "fewest", "most", "copies", "text_key", "position"]
_RUN_SCHEMA = (
    "task long, shared array<int>, rest array<binary>, before array<binary>, fewest array<int>, most array<int>, "
    "copies array<long>, text_key array<long>, position array<long>"
)


def _merged(table: pa.Table) -> pa.Table:
    """Spans (text_key, start, end) of the repeated strings of one range of pieces."""
    runs = list(zip(table.column("shared").to_pylist(), table.column("rest").to_pylist(), strict=True))
    order, shared = merge_runs(runs)
    starts = np.cumsum([0] + [len(r[1]) for r in runs])
    row = np.array([starts[r] + i for r, i in order], dtype=np.int64)
    before = table.column("before").combine_chunks().flatten().to_pylist()
    fewest, most, copies, keys, position = (
        table.column(c).combine_chunks().flatten().to_numpy()[row] for c in ("fewest", "most", "copies", "text_key", "position")
    )
    repeated = repeated_starts(np.array(shared), [before[i] for i in row], fewest, most, copies)
    # Neighbouring starts form one span.
    edge = np.zeros((len(row), 1), dtype=bool)
    change = np.diff(np.hstack([edge, repeated, edge]).astype(np.int8), axis=1)
    (rows, low), (_, high) = np.nonzero(change == 1), np.nonzero(change == -1)
    return pa.table({
        "text_key": keys[rows], "start": position[rows] - (high - 1), "end": position[rows] - low + LENGTH,
    })


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping or touching spans joined, in order."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted(zip(starts, ends, strict=True)):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def _cut(texts: DataFrame) -> DataFrame:
    """text_key, n_removed, n_spans, kept_sha256 and kept bytes of texts with their ``spans``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                raw = text.encode("utf-8")
                merged = _merge_spans([s["start"] for s in spans], [s["end"] for s in spans])
                kept = b"".join(raw[a:b] for a, b in zip([0] + [e for _, e in merged], [s for s, _ in merged] + [len(raw)], strict=True))
                rows.append((key, len(raw) - len(kept), len(merged), hashlib.sha256(kept).hexdigest(), kept))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                    ["text_key", "n_removed", "n_spans", "kept_sha256", "kept"],
                )

    return texts.select("text_key", "text", "spans").mapInArrow(
        cut, "text_key long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def cut_repeats(docs: DataFrame) -> DataFrame:
    """text_key, n_removed, n_spans, kept_sha256 and kept (bytes) of each distinct text that loses some bytes but has no equal."""
    keyed = docs.select(_text_key(F.col("text")).alias("text_key"), "text")
    counted = stored(keyed.groupBy("text_key").agg(F.count("*").alias("copies")), "text-copies")

    pieces = _pieces(docs)
    repeated = pieces.groupBy("piece").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first <> last")
    wanted = stored(
        pieces.join(repeated.select("piece"), "piece").groupBy("text_key").agg(F.collect_set("piece").alias("pieces")).join(counted, "text_key"),
        "repeated-pieces",
    )
    texts = stored(keyed.join(wanted, "text_key").dropDuplicates(["text_key"]), "texts-with-repeats")
    suffixes = wanted.agg(F.sum(F.size("pieces"))).first()[0] or 0
    tasks = suffixes // SUFFIXES_PER_TASK + 1
    spans = _runs(texts, tasks).groupBy("task").applyInArrow(_merged, "text_key long, start long, end long")
    spans = spans.groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return _cut(texts.where("copies = 1").select("text_key", "text").join(spans, "text_key"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What stays of each document when every repeated 200-byte string is cut out.

    ``docs`` needs doc_id and text; other columns are ignored. A byte goes when it
    lies in a string of 200 bytes that also starts anywhere else in the corpus,
    in the same document or another; overlapping occurrences count, and strings
    are judged on the texts as given. Returns doc_id, n_bytes, n_removed, n_spans
    (runs of removed bytes) and kept_sha256 once per input row. Null counts as
    empty. Of repeated rows all copies are cut, as each repeats the others.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", _text_key(F.col("text")).alias("text_key"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("sha"))
    copied = docs.where(F.octet_length("text") >= LENGTH).groupBy(_text_key(F.col("text")).alias("text_key")).count().where("count > 1")
    cut = cut_repeats(docs).select("text_key", "n_removed", "n_spans", "kept_sha256")
    whole = copied.select("text_key", F.lit(None).cast("long").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"), F.sha2(F.lit(""), 256).alias("kept_sha256"))
    changed = stored(cut.unionAll(whole), "cut-texts")
    return rows.join(changed, "text_key", "left").select(
        "doc_id", "n_bytes",
        F.when(F.col("n_spans").isNull(), 0).otherwise(F.coalesce("n_removed", "n_bytes")).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("kept_sha256", "sha").alias("kept_sha256"),
    )
