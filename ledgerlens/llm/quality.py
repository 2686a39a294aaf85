"""Quality scores from gradient-boosted trees over statistics of each document.

The statistics describe the whole text: what its characters are, how long its
words and lines are and how much of it repeats. Trees are grown on histograms of
the statistics and kept as flat arrays, so a batch of documents walks through
all trees at once, one level per step.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.html import STOP_WORDS
from ledgerlens.llm.labelled import fold, labelled_sample

TRAINING_DOCUMENTS = 20_000
TREES, DEPTH, BINS = 80, 4, 64
LEARNING_RATE, SMOOTHING, SMALLEST_LEAF = 0.15, 2.0, 10.0

# Groups of characters whose share of a text is a statistic.
_GROUPS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:?'\"()-", "!", "#$%&*+/<=>@\\^_`{}~", "|[]", "\n", " \t")
_GROUP_OF = np.zeros((256, len(_GROUPS) + 1), dtype=np.float64)
for _column, _characters in enumerate(_GROUPS):
    _GROUP_OF[[ord(c) for c in _characters], _column] = 1
_GROUP_OF[128:, -1] = 1
STATISTICS = len(_GROUPS) + 12


def statistics(text: str | None) -> list[float]:
    """The statistics of one text; zeros for a text without words."""
    words = (text or "").split()
    if not words:
        return [0.0] * STATISTICS
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    shares = (np.bincount(data, minlength=256) @ _GROUP_OF) / len(data)
    n = len(words)
    lines = text.split("\n")
    counts = Counter(words)
    pairs = len(set(zip(words, words[1:]))) / max(1, n - 1)
    return [
        *shares, np.log1p(n), len(text) / n, sum(map(eq, words, words[1:])) / n, len(counts) / n, pairs,
        counts.most_common(1)[0][1] / n, sum(c for w, c in counts.items() if w in STOP_WORDS) / n,
        np.log1p(n / len(lines)), len(set(lines)) / len(lines), max(map(len, counts)), sum(c == 1 for c in counts.values()) / n,
    ]


class Trees:
    """Boosted trees of equal depth in flat arrays: node i has the children 2i + 1 and 2i + 2."""

    def __init__(self, base: float) -> None:
        self.base = base
        self.statistic = np.zeros((0, 2**DEPTH - 1), dtype=np.int64)
        self.limit = np.zeros((0, 2**DEPTH - 1))
        self.value = np.zeros((0, 2**DEPTH))

    def add(self, statistic: np.ndarray, limit: np.ndarray, value: np.ndarray) -> None:
        self.statistic = np.vstack([self.statistic, statistic])
        self.limit = np.vstack([self.limit, limit])
        self.value = np.vstack([self.value, value])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        tree = np.arange(len(self.value))
        node = np.zeros((len(rows), len(tree)), dtype=np.int64)
        document = np.arange(len(rows))[:, None]
        for _ in range(DEPTH):
            node = 2 * node + 1 + (rows[document, self.statistic[tree, node]] > self.limit[tree, node])
        return 1 / (1 + np.exp(-self.base - self.value[tree, node - (2**DEPTH - 1)].sum(axis=1)))


def train(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Grow the trees with logistic loss; splits are sought between at most ``BINS`` quantiles of each statistic."""
    mean = (labels.sum() + 1) / (len(labels) + 2)
    trees = Trees(float(np.log(mean / (1 - mean))))
    if not len(labels):
        return trees
    limits = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(limits[:, f], rows[:, f], side="left") for f in range(rows.shape[1])])
    logit = np.full(len(labels), trees.base)
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-logit))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), dtype=np.int64)
        statistic = np.zeros(2**DEPTH - 1, dtype=np.int64)
        limit = np.full(2**DEPTH - 1, np.inf)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            cells = (node - first) * BINS + binned
            sums = [
                np.stack([np.bincount(c, weights, width * BINS) for c in cells]).reshape(-1, width, BINS).cumsum(axis=2)
                for weights in (slope, curve, np.ones(len(labels)))
            ]
            (g, h, n), (all_g, all_h, all_n) = sums, [s[:, :, -1:] for s in sums]
            gain = g**2 / (h + SMOOTHING) + (all_g - g) ** 2 / (all_h - h + SMOOTHING) - all_g**2 / (all_h + SMOOTHING)
            gain[(n < SMALLEST_LEAF) | (all_n - n < SMALLEST_LEAF)] = 0
            gain = gain[:, :, :-1].transpose(1, 0, 2).reshape(width, -1)
            best = gain.argmax(axis=1)
            split = gain[np.arange(width), best] > 1e-9
            statistic[first : first + width] = np.where(split, best // (BINS - 1), 0)
            limit[first : first + width] = np.where(split, limits[best % (BINS - 1), best // (BINS - 1)], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), statistic[node]] > limit[node])
        leaf = node - (2**DEPTH - 1)
        value = LEARNING_RATE * np.bincount(leaf, slope, 2**DEPTH) / (np.bincount(leaf, curve, 2**DEPTH) + SMOOTHING)
        logit += value[leaf]
        trees.add(statistic, limit, value)
    return trees


def fit(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2) -> Trees:
    """Train on at most ``TRAINING_DOCUMENTS`` labelled documents outside the held-out fold."""


    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts], dtype=object)

    sample = labelled_sample(docs, labels, "quality", folds, held_out, TRAINING_DOCUMENTS)
    rows = sample.select(measured("text").alias("statistics"), "label").toPandas()
    values = np.array(rows["statistics"].tolist(), dtype=float).reshape(-1, STATISTICS)
    order = np.lexsort([*values.T, rows["label"]])
    return train(values[order], rows["label"].to_numpy(dtype=float)[order])


def score_documents(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, threshold: float = 0.7) -> DataFrame:
    """Quality of every document.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality; other columns
    are ignored. Returns one row per input row: doc_id, held_out (whether its
    fold took no part in training; false for a null id), score from 0 to 1 and
    predicted. Null and empty texts are scored like a text of which all
    statistics are 0. With nothing labelled, every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, folds, held_out))

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            rows = np.array([statistics(t) for t in batch], dtype=float).reshape(-1, STATISTICS)
            yield pd.Series(shared.value.score(rows))

    return docs.select("doc_id", scored("text").alias("score")).select(
        "doc_id", F.coalesce(fold(F.col("doc_id"), folds) == held_out, F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
