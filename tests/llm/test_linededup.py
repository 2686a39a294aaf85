"""Repeated lines: the suffix array's runs against a plain search of all stretches."""

from __future__ import annotations

import random
from itertools import accumulate

from ledgerlens.llm import linededup

SCHEMA = "doc_id long, text string, n_chars int, head string"


def brute_force(rows, min_words):
    """Kept text of each document, trying every stretch of lines."""
    docs = sorted({(r[0] is None, r[0] or 0, r[1] or "") for r in rows}, key=lambda d: d[:2])
    stretches = [
        (d, i, j, hash(tuple(lines[i:j])))
        for d, lines in enumerate(text.split("\n") for _, _, text in docs)
        for i in range(len(lines)) for j in range(i + 1, len(lines) + 1)
    ]
    seen, kept = {}, {}
    for d, i, _, run in stretches:
        seen.setdefault(run, (d, i))
    gone = [set() for _ in docs]
    counts = [[0, *accumulate(len(x.split()) for x in text.split("\n"))] for _, _, text in docs]
    for d, i, j, run in stretches:
        if seen[run] != (d, i) and counts[d][j] - counts[d][i] >= min_words:
            gone[d] |= set(range(i, j))
    for d, (no_id, doc_id, text) in enumerate(docs):
        kept[None if no_id else doc_id, text] = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone[d])
    return kept


def test_matches_brute_force(spark):
    rng = random.Random(8)
    pool = ["", "a", "b c", "d e f", "one two three four five", "g", "six seven eight nine ten eleven"]
    rows = []
    for i in range(60):
        lines = [rng.choice(pool) if rng.random() < 0.7 else f"own {i} {rng.random()}" for _ in range(rng.randint(1, 14))]
        rows.append((i, "\n".join(lines), 1, "x"))
    rows += [(100 + i, rows[i][1], 1, None) for i in range(20)] + [rows[3], rows[3]]
    rows += [(200, None, None, None), (201, "", 0, None), (202, "x\n" * 60, 120, None), (None, rows[5][1], 1, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    want = brute_force(rows, 5)
    got = linededup.dedup_lines(frame).collect()
    assert sorted(map(str, [(r.doc_id, r.text) for r in got])) == sorted(map(str, [(r[0], want[r[0], r[1] or ""]) for r in rows]))
    cleaned = linededup.remove_repeated_lines(frame)
    assert cleaned.columns == frame.columns
    for r in cleaned.collect():
        assert r.text is None or r.n_chars in (len(r.text), 1, 120)
    ids = {r.doc_id for r in cleaned.collect()}
    assert {200, 201} <= ids and len(ids) < len(rows)


def test_empty_table_and_unique_lines(spark):
    frame = spark.createDataFrame([(1, "a\nb", 3, None), (2, "c", 1, None)], SCHEMA)
    assert {(r.doc_id, r.n_removed, r.text) for r in linededup.dedup_lines(frame).collect()} == {(1, 0, "a\nb"), (2, 0, "c")}
    assert linededup.dedup_lines(frame.limit(0)).count() == 0


def test_short_lines_count_together(spark):
    runs = ["a b\nc d\ne f", "a\n\nb\n\nc\nd\ne", "one\ntwo three\nfour\nfive\nsix"]
    frame = spark.createDataFrame([(i, f"own {i}\n{runs[i % 3]}\nlast {i}", 1, None) for i in range(6)], SCHEMA)
    got = {r.doc_id: r.text for r in linededup.dedup_lines(frame).collect()}
    assert got == {i: f"own {i}\n{runs[i]}\nlast {i}" if i < 3 else f"own {i}\nlast {i}" for i in range(6)}
    # The same lines apart are no repeated run.
    apart = spark.createDataFrame([(0, "a b\nc d\ne f", 1, None), (1, "e f\na b\nx\nc d", 1, None)], SCHEMA)
    assert {r.n_removed for r in linededup.dedup_lines(apart).collect()} == {0}
