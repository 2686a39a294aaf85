"""Similarity join: components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from ledgerlens.llm import jaccard
from ledgerlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, node string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def brute_force(rows):
    sets = [shingles(r[1]) for r in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                root[find(i)] = find(j)
    smallest = {}
    for i, r in enumerate(rows):
        if r[0] is not None:
            smallest[find(i)] = min(smallest.get(find(i), r[0]), r[0])
    return sorted(str((r[0], len(s), smallest.get(find(i)) if s else r[0])) for i, (r, s) in enumerate(zip(rows, sets)))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(21)
    word = lambda: "".join(rng.choices("abcdeé", k=3))
    passage = " ".join(word() for _ in range(25))
    made = []
    for family in range(12):
        origin = [word() for _ in range(rng.choice([4, 7, 30, 120]))]
        for _ in range(rng.choice([1, 3, 25])):
            text = list(origin)
            for _ in range(rng.choice([0, 0, 1, 2, 3, 5])):
                text[rng.randrange(len(text))] = word()
            made.append(rng.choice([" ", "\n", " \t "]).join(text) + (" " + passage if rng.random() < 0.2 else ""))
    made += [passage, passage.upper(), passage + " end", "", " \n", "one", "One", "one two", None]
    rng.shuffle(made)
    numbered = [(1000 - i, text, None) for i, text in enumerate(made)]
    return numbered + [numbered[0], numbered[0], (None, "one", "x"), (None, "alone here", "x")]


@pytest.mark.parametrize("budget", [400_000, 300])
def test_matches_all_pairs(spark, rows, monkeypatch, budget):
    monkeypatch.setattr(jaccard, "GROUP_SHINGLES", budget)
    got = jaccard.link_similar(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(str(tuple(r)) for r in got) == brute_force(rows)


def test_one_document_of_each_component_stays(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    kept = jaccard.keep_one_of_similar(frame)
    assert kept.columns == frame.columns
    want = {r.component_id for r in jaccard.link_similar(frame).collect()}
    assert {r.doc_id for r in kept.collect()} == want


def test_empty_table(spark):
    frame = spark.createDataFrame([], SCHEMA)
    assert jaccard.link_similar(frame).count() == 0
    assert jaccard.keep_one_of_similar(frame).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (201, 200)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {200: 200, 201: 200}
