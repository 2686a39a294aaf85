"""Token ids against a public implementation, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from ledgerlens.llm import bpe

SCHEMA = "doc_id long, text string, ids string, bytes int"


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def ranks(request):
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def odd_texts():
    rng = random.Random(6)
    letters = "abcdefgh  \n\t'éß中😀0123.,;<|>"
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 200))) for _ in range(300)]
    texts += [None, "", " ", "\n\n  x", "it's <|endoftext|> we'll", "a" * 70_000, " " * 3000, "Grüße " * 50, "\x00\x7f "]
    return texts + texts[:5]


def test_ids_and_round_trip(spark, ranks):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no id", None, None)], SCHEMA)
    encoded = bpe.encode_documents(docs, ranks)
    decoded = {r.doc_id: (list(r.ids), bytes(r.bytes)) for r in bpe.decode_documents(encoded, ranks).collect()}
    public = tiktoken.Encoding("public", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for i, text in enumerate(texts):
        assert decoded[i] == (public.encode_ordinary(text or ""), (text or "").encode())
    assert decoded[None][1] == b"no id"


def test_every_merge_takes_the_leftmost_lowest_pair():
    ranks = {bytes([c]): c for c in range(256)} | {b"ab": 256, b"bc": 257, b"abc": 258, b"aa": 259, b"aaa": 260, b"aaab": 261}
    rng = random.Random(3)
    pieces = [bytes(rng.choices(b"abc", k=rng.randint(1, 40))) for _ in range(500)]
    side_by_side = bpe.merge_pieces(pieces, bpe.PairRanks(ranks))
    for piece, found in zip(pieces, side_by_side, strict=True):
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while True:
            pairs = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
            if not pairs:
                break
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        assert bpe.merge_piece(piece, ranks) == found == [ranks[p] for p in parts]


def test_empty_table(spark, ranks):
    encoded = bpe.encode_documents(spark.createDataFrame([], SCHEMA), ranks)
    assert bpe.decode_documents(encoded, ranks).count() == 0
