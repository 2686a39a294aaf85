"""Quality and toxicity classifiers: held-out accuracy on invented text, and odd rows.

All sentences and insults here are made up for the tests.
"""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from ledgerlens.llm import quality, toxicity

DOCS = "doc_id long, text string, score string, lang string"
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    syllables = ["ba", "de", "ki", "lo", "mu", "ra", "sen", "ti", "vo", "zan"]
    docs, labels = [], []
    for i in range(700):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(15, 150))]
        junk, rude = i % 5 == 0, i % 4 == 1
        if rude:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["grumblefink", "snotwit", "Grumblefink!"]))
        text = " ".join(w.upper() + "!!" for w in words) if junk else " ".join(words).capitalize() + "."
        docs.append((i, text, None, "en"))
        labels.append((i, int(not junk), int(rude)))
    return docs, labels


ODD = [(None, "some text", None, None), (9001, None, None, None), (9002, "", None, None), (9003, " \n", None, None),
       (9004, "ba " * 30_000, None, None), (9005, "!!! ???", None, None), (0, "a second text of this id", None, None)]


@pytest.mark.parametrize(("module", "folds", "held", "column"), [(quality, 4, 2, 1), (toxicity, 5, 0, 2)])
def test_held_out_accuracy_and_odd_rows(spark, corpus, module, folds, held, column):
    docs, labels = corpus
    more = [(0, None, None), (None, 1, 1), (1, 1, 1), (1, 1, 1), (8000, 0, 0)]
    result = module.score_documents(spark.createDataFrame(docs + ODD, DOCS), spark.createDataFrame(labels + more, LABELS)).collect()
    assert len(result) == len(docs) + len(ODD)
    assert all(0 <= r.score <= 1 for r in result)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % folds == held) for r in result)
    truth = {row[0]: row[column] for row in labels}
    tested = [r for r in result if r.held_out and 0 < (r.doc_id or 0) < 700]
    assert len(tested) > 100
    assert sum(r.predicted == truth[r.doc_id] for r in tested) >= 0.95 * len(tested)


@pytest.mark.parametrize("module", [quality, toxicity])
def test_nothing_labelled_and_empty_table(spark, module):
    docs, labels = spark.createDataFrame(ODD, DOCS), spark.createDataFrame([], LABELS)
    assert module.score_documents(docs, labels).count() == len(ODD)
    assert module.score_documents(docs.limit(0), labels).count() == 0


def test_remove_toxic_keeps_columns(spark, corpus):
    docs, labels = corpus
    frame = spark.createDataFrame(docs, DOCS)
    kept = toxicity.remove_toxic(frame, spark.createDataFrame(labels, LABELS))
    assert kept.columns == frame.columns
    left = {r.doc_id for r in kept.collect()}
    assert len(left & {i for i, _, toxic in labels if toxic}) <= 5
    assert len({i for i, _, toxic in labels if not toxic} - left) <= 5


def test_gradients_match_differences():
    """The network's gradients agree with finite differences of its output."""
    net = toxicity.Network(None, None, seed=1)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    rng = np.random.default_rng(2)
    x = np.vstack([rng.standard_normal((9, 2 * toxicity.EMBEDDED + 2)), np.zeros((1, 2 * toxicity.EMBEDDED + 2))])
    rows = rng.integers(0, 10, (3, toxicity.WINDOW))
    error = np.array([0.5, -1.0, 0.25])
    value = lambda: float(net.forward(rows, net.gates(x), 9)[0] @ error)
    grads, _ = net.backward(rows, net.forward(rows, net.gates(x), 9, keep=True)[1], error)
    for name in ("back", "attend", "out"):
        flat, grad = net.p[name].reshape(-1), grads[name].reshape(-1)
        for i in rng.integers(0, len(flat), 5):
            kept, step = flat[i], 1e-3
            flat[i] = kept + step
            up = value()
            flat[i] = kept - step
            down = value()
            flat[i] = kept
            assert grad[i] == pytest.approx((up - down) / (2 * step), abs=2e-3)
