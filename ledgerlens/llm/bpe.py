"""Byte-level BPE encoding and decoding with a segment tree over byte positions.

A text is split by a pattern, and each piece is encoded on its own: as long as
two neighbouring tokens can merge, the pair of lowest rank does, the leftmost
first. The tree's leaves hold the rank of the pair that starts at each byte
position, and every inner node the lowest rank below it, so the next pair is
found from the root, and a merge changes three leaves at logarithmic cost. Even
one word of a megabyte is encoded in bounded time.

Worker processes keep the ids of pieces that they have seen, as most pieces are common words.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ledgerlens.llm.text import text_batches

# Contractions, words, numbers and punctuation with one space before them, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A worker process forgets the pieces that it knows when they are more than this.
KNOWN_PIECES = 200_000
# New pieces are looked up this many at a time, and those of few bytes merged side by side.
PIECES_AT_ONCE, SHORT_BYTES = 200_000, 64
LONG_TEXT = 2_000_000
# Above every rank.
NO_PAIR = 1 << 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a rank file: a base64 token and a number per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of the tokens that remain when no two neighbours can merge any more."""
    n = len(piece)
    leaves = 1 << max(0, n - 1).bit_length()
    rank_of = ranks.get
    tree = [NO_PAIR] * leaves + [rank_of(piece[i : i + 2], NO_PAIR) for i in range(n - 1)] + [NO_PAIR] * (leaves - n + 1)
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left <= right else right
    # Where the next token starts, and the one before; both have an end to stop at.
    after = list(range(1, n + 1)) + [n]
    before = list(range(-1, n))

    while (lowest := tree[1]) != NO_PAIR:
        node = 1
        while node < leaves:
            node *= 2
            if tree[node] != lowest:
                node += 1
        i = node - leaves
        gone = after[i]
        end = after[i] = after[gone]
        before[end] = i
        changes = [(gone, NO_PAIR), (i, rank_of(piece[i : after[end]], NO_PAIR) if end < n else NO_PAIR)]
        if i:
            changes.append((before[i], rank_of(piece[before[i] : end], NO_PAIR)))
        for at, rank in changes:
            node = leaves + at
            tree[node] = rank
            while node > 1:
                # The lower of the node and its sibling.
                other = tree[node ^ 1]
                rank = other if other < rank else rank
                node >>= 1
                if tree[node] == rank:
                    break
                tree[node] = rank

    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class PairRanks:
    """The token, if any, that two neighbouring tokens merge into, for arrays of ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = sorted(
            (ranks[token[:i]] << 32 | ranks[token[i:]], merged)
            for token, merged in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        )
        self.keys, self.merged = np.array([*pairs, (1 << 62, NO_PAIR)], dtype=np.int64).T.copy()
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids below 0 merge with nothing."""
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where((self.keys[at] == key) & (right >= 0), self.merged[at], NO_PAIR)


def merge_pieces(pieces: list[bytes], pair_rank: PairRanks) -> list[list[int]]:
    """What ``merge_piece`` gives for each of many short pieces, with one tree per piece and a merge in each at once."""
    lengths = np.array([len(p) for p in pieces])
    leaves = 1 << max(0, int(lengths.max()) - 1).bit_length()
    width = leaves + 1
    places = np.arange(width)
    data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), dtype=np.uint8).reshape(-1, width)
    live = places < lengths[:, None]
    ids = np.where(live, pair_rank.of_byte[data], -1)
    tree = np.full((len(pieces), 2 * leaves), NO_PAIR)
    tree[:, leaves:] = pair_rank(ids[:, :-1], ids[:, 1:])
    for node in range(leaves - 1, 0, -1):
        tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
    after = np.minimum(np.tile(places + 1, (len(pieces), 1)), leaves)
    before = np.tile(places - 1, (len(pieces), 1))
    # Flat views make the many small look-ups cheaper.
    flat_tree, flat_ids, flat_after, flat_before, flat_live = (x.reshape(-1) for x in (tree, ids, after, before, live))
    while len(rows := np.flatnonzero(tree[:, 1] != NO_PAIR)):
        root, row = rows * 2 * leaves, rows * width
        lowest = flat_tree[root + 1]
        node = np.ones(len(rows), dtype=np.int64)
        while node[0] < leaves:
            node *= 2
            node += flat_tree[root + node] != lowest
        i = node - leaves
        gone = flat_after[row + i]
        end = flat_after[row + gone]
        flat_after[row + i], flat_before[row + end], flat_ids[row + i], flat_live[row + gone] = end, i, lowest, False
        previous = flat_before[row + i]
        first = previous < 0
        with_previous = pair_rank(flat_ids[row + previous * ~first], lowest)
        changes = (
            (gone, NO_PAIR), (i, pair_rank(lowest, flat_ids[row + end])),
            (np.where(first, gone, previous), np.where(first, NO_PAIR, with_previous)),
        )
        for at, rank in changes:
            flat_tree[root + leaves + at] = rank
        for at, _ in changes:
            node = leaves + at
            for _ in range(leaves.bit_length() - 1):
                node >>= 1
                flat_tree[root + node] = np.minimum(flat_tree[root + 2 * node], flat_tree[root + 2 * node + 1])
    found, ends = ids[live].tolist(), np.cumsum(live.sum(axis=1)).tolist()
    return [found[start:end] for start, end in zip([0, *ends], ends, strict=False)]


class Encoder:
    """Turns texts into token ids; remembers pieces that it has seen."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.pair_rank = PairRanks(ranks)
        self.known: dict[str, list[int]] = {}

    def learn(self, pieces: set[str]) -> None:
        """Work out the ids of pieces not met before."""
        short: dict[int, dict[str, bytes]] = {}
        for piece in pieces:
            data = piece.encode("utf-8", "replace")
            whole = self.ranks.get(data)
            if whole is not None:
                self.known[piece] = [whole]
            elif len(data) > SHORT_BYTES:
                self.known[piece] = merge_piece(data, self.ranks)
            else:
                short.setdefault((len(data) - 1).bit_length(), {})[piece] = data
        for some in short.values():
            self.known.update(zip(some, merge_pieces(list(some.values()), self.pair_rank), strict=True))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text."""
        ids: list[list[np.ndarray]] = [[np.zeros(0, dtype=np.int32)] for _ in texts]
        waiting: list[tuple[int, list[str]]] = []

        def settle() -> None:
            if len(self.known) > KNOWN_PIECES:
                self.known.clear()
            self.learn({piece for _, some in waiting for piece in some} - self.known.keys())
            for number, some in waiting:
                ids[number].append(np.fromiter(chain.from_iterable(map(self.known.__getitem__, some)), dtype=np.int32))
            waiting.clear()

        held = 0
        for number, text in enumerate(texts):
            text = text or ""
            # All pieces of a very long text at once would take too much memory.
            found = iter(self.pattern.findall(text)) if len(text) < LONG_TEXT else (m.group() for m in self.pattern.finditer(text))
            while some := list(islice(found, PIECES_AT_ONCE)):
                waiting.append((number, some))
                held += len(some)
                if held >= PIECES_AT_ONCE:
                    settle()
                    held = 0
        settle()
        return [np.concatenate(parts) for parts in ids]


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """doc_id and the token ids of every whole text.

    ``docs`` needs doc_id and text; other columns are ignored. Null and empty
    texts have no tokens. Strings that name special tokens are ordinary text.
    Repeated rows are encoded each. An empty table gives an empty result.
    """
    # Tasks of one worker process share its copy, and so the pieces it has learned.
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(ranks, pattern))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in text_batches(batch.column(1).to_pylist(), 2_000_000):
                found = shared.value.encode(part)
                ends = np.cumsum([0] + [len(ids) for ids in found]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(part)), ids], ["doc_id", "ids"])
                at += len(part)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (doc_id, ids) with the bytes that the ids stand for; null ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast({i: token for token, i in ranks.items()})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            for row in range(batch.num_rows):
                ids = batch.column(1)[row].values
                data = b"".join(map(token, ids.to_numpy().tolist())) if ids is not None else b""
                yield pa.RecordBatch.from_arrays([*batch.slice(row, 1).columns, pa.array([data], pa.binary())], ["doc_id", "ids", "bytes"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {id_type}, ids array<int>, bytes binary")
