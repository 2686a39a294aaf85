"""Benchmark passages: every tolerated replacement is found, and nothing else."""

from __future__ import annotations

import random
import re

from ledgerlens.llm import decontamination

DOCS = "doc_id long, text string, item string"
ITEMS = "item_id long, text string, doc_id string"


def tokens(text):
    return [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]


def brute_force(docs, items):
    found = set()
    for doc_id, text, _ in docs:
        words = tokens(text)
        for item_id, item, _ in items:
            wanted = tokens(item)
            if len(wanted) < 6:
                continue
            length, allowed = (12, 2) if len(wanted) >= 12 else (len(wanted), 0)
            if any(sum(a != b for a, b in zip(words[i:i + length], wanted[j:j + length])) <= allowed
                   for i in range(len(words) - length + 1) for j in range(len(wanted) - length + 1)):
                found.add((doc_id, item_id))
    return found


def test_matches_brute_force(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([5, 8, 12, 14, 30]))), None) for i in range(40)]
    docs = []
    for i in range(300):
        words = rng.choices(vocabulary, k=rng.choice([0, 3, 20, 80]))
        if i % 2:
            passage = tokens(items[i % 40][1])
            start = rng.randrange(max(1, len(passage) - 12))
            passage = passage[start:start + rng.choice([11, 12, 13, 40])]
            for at in rng.sample(range(len(passage)), min(len(passage), rng.choice([0, 1, 2, 3]))):
                passage[at] = "changed"
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage
        docs.append((i, ", ".join(words).title(), "x"))
    docs += [(500, None, None), (None, items[3][1], None), docs[1], docs[1]]
    items += [(50, None, None), (51, "", None)]
    frame = spark.createDataFrame(docs, DOCS)
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(frame, spark.createDataFrame(items, ITEMS)).collect()}
    assert got == brute_force(docs, items)
    kept = decontamination.remove_leaks(frame, spark.createDataFrame(items, ITEMS))
    leaked = {d for d, _ in got}
    assert kept.columns == frame.columns
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in frame.collect() if r.doc_id not in leaked)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g", None)], DOCS)
    items = spark.createDataFrame([(1, "a b c d e f g", None)], ITEMS)
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0
    assert decontamination.remove_leaks(docs, items.limit(0)).count() == 1
    assert [r.matched_words for r in decontamination.find_leaks(docs, items).collect()] == [7]
