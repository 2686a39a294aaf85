"""Source mixing: sizes, targets by repeated resharing, whole epochs first, repeatable choice."""

from __future__ import annotations

import re

import pytest

from ledgerlens.llm import mixing

SCHEMA = "doc_id long, source string, text string, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reshared_targets(sizes: dict, weights=(3, 1, 2), share=1.5, most=2.0) -> dict:
    """Targets by dealing out the excess again and again, as plain Python."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), share * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


@pytest.fixture(scope="module")
def rows():
    made = [(i, "big", "word " * (1 + i % 9), "x") for i in range(400)]
    made += [(1000 + i, "Été", f"a b c\t{'d ' * (i % 4)}", None) for i in range(60)]
    made += [(2000 + i, None, "one two three", "x") for i in range(50)]
    made += [(3000, "tiny", "a", "x"), (3001, "tiny", None, "x"), (3002, "tiny", " \n ", "x"), (None, "none", None, None)]
    return made + [(2000, None, "one two three", "x")] * 3


def test_plan_follows_targets(spark, rows):
    got = mixing.mix_plan(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    sizes: dict = {}
    source_of = {r[0]: r[1] for r in rows}
    for _, source, text, _ in rows:
        sizes[source] = sizes.get(source, 0) + len(WORD.findall(text or ""))
    want = reshared_targets(sizes)
    taken: dict = {}
    for r in got:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source]
        assert r.target == pytest.approx(want[source])
        assert 0 <= r.taken <= 2 * r.size and (r.size == 0 or r.taken % r.size == 0)
        assert r.taken >= r.size * int(want[source] // max(1, sizes[source]))
        taken[source] = taken.get(source, 0) + r.taken
    for source, words in taken.items():
        assert abs(words - want[source]) <= 12


def test_runs_agree_and_documents_repeat_as_planned(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    plan = {(r.doc_id, r.taken) for r in mixing.mix_plan(docs).collect()}
    again = {(r.doc_id, r.taken) for r in mixing.mix_plan(docs.repartition(3)).collect()}
    assert plan == again
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    words = sum(len(WORD.findall(r.text)) for r in mixed.collect())
    assert words == sum(r.taken for r in mixing.mix_plan(docs).collect())


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mixing.mix_plan(none).count() == 0
    assert mixing.mix_documents(none).count() == 0
