"""Importance resampling against a plain count of every word run."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from ledgerlens.llm import ngramhash, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def runs(text):
    w = WORD.findall((text or "").translate(LOWER))
    return len(w), [zlib.crc32(" ".join(w[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]


def plain(docs, target, percent, min_words):
    corpus, aim = (Counter(b for t in texts for b in runs(t)[1]) for texts in ([t for _, t in docs], target))
    s, t = sum(corpus.values()), sum(aim.values())
    rows = []
    for doc_id, text in docs:
        words, buckets = runs(text)
        weight = sum(math.floor(1000 * math.log((aim[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in buckets)
        score = None
        if doc_id is not None:
            h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([doc_id, len(buckets), weight, score, words])
    eligible = sorted((r for r in rows if r[4] >= min_words and r[0] is not None), key=lambda r: (-r[3], r[0]))
    ranks = {id(r): n for n, r in enumerate(eligible[: percent * len(eligible) // 100], 1)}
    return sorted((tuple(r[:4]) + (ranks.get(id(r)),) for r in rows), key=repr)


@pytest.mark.parametrize("segment_rows", [7, 100_000])
def test_matches_a_plain_count(spark, monkeypatch, segment_rows):
    monkeypatch.setattr(resampling, "SEGMENT_ROWS", segment_rows)
    rng = random.Random(4)
    vocabulary = ["tea", "Salt", "ÉTÉ", "2024", "x-ray", "olive", "the", "of", "中文", "z" * 70, "z" * 64, "q" * 300]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 60)))) for i in range(400)]
    docs += [(i, docs[0][1]) for i in range(400, 450)] + [(3, docs[3][1]), (500, None), (501, ""), (502, " .,\n"), (None, docs[1][1])]
    target = ["olive salt of the olive", "the olive tea", None, ""]
    rows = [(i, t, "extra", "extra") for i, t in docs]
    got = resampling.resample(
        spark.createDataFrame(rows, "doc_id long, text string, score string, words string").repartition(5),
        spark.createDataFrame([(t,) for t in target], "text string"), percent=20,
    )
    assert sorted((tuple(r) for r in got.collect()), key=repr) == plain(docs, target, 20, 20)


def test_long_texts_are_hashed_in_parts(monkeypatch):
    monkeypatch.setattr(ngramhash, "PART_BYTES", 40)
    text = " ".join(random.Random(2).choices(["a", "bb", "ccc", "dddd"], k=500))
    found = [b for sums, _, _ in ngramhash.features([None, text, "bb a"]) for b in (sums % 10_000).tolist()]
    assert sorted(found) == sorted(runs(text)[1] + runs("bb a")[1])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).count() == 0
