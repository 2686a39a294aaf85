"""Repeated byte strings against a count of every string."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from ledgerlens.llm import substrings

SCHEMA = "doc_id long, text string, copies string"


def brute_force(rows):
    texts = [(r[1] or "").encode() for r in rows]
    times = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    out = []
    for r, t in zip(rows, texts):
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if times[t[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        kept = bytes(c for c, g in zip(t, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((r[0], len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_matches_count_of_every_string(spark):
    rng = random.Random(4)
    prose = lambda n: "".join(rng.choices("abcdefgé \n", k=n))
    passages = [prose(n) for n in (150, 185, 199, 210, 400, 900)]
    rows = []
    for i in range(120):
        text = prose(rng.choice([0, 50, 300]))
        for _ in range(rng.choice([0, 1, 2, 3])):
            p = rng.choice(passages)
            a = rng.randrange(0, len(p), 7) if rng.random() < 0.5 else 0
            p = p[a:a + rng.choice([190, 205, 1000])]
            if rng.random() < 0.3 and p:
                at = rng.randrange(len(p))
                p = p[:at] + "#" + p[at + 1:]
            text += p + prose(rng.choice([0, 0, 3, 120]))
        rows.append((i, text, None))
    rows += [(200 + i, rows[i][1], "x") for i in range(10)] + [rows[5], rows[5]]
    rows += [(300, None, None), (301, "", None), (302, "ab" * 300, None), (303, "x" * 199, None), (304, "x" * 199, None),
             (305, "word " * 90, None), (306, prose(10) + "word " * 60 + prose(9), None), (None, prose(500), None)]
    got = substrings.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((tuple(r) for r in got), key=str) == brute_force(rows)


def test_merge_keeps_order_and_shared_lengths():
    rng = random.Random(9)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 12))) for _ in range(rng.randint(0, 30))) for _ in range(13)]
    order, shared = substrings.merge_runs([substrings.front_code(r) if r else ([], []) for r in runs])
    merged = [runs[r][i] for r, i in order]
    assert merged == sorted(s for r in runs for s in r)
    assert shared[1:] == [substrings.shared_length(a, b, 0) for a, b in zip(merged, merged[1:])]


def test_empty_table(spark):
    assert substrings.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
