"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A text is scored in overlapping windows of words, and its score is that of its
worst window. Each word enters as a learned word vector, the mean of learned
vectors of its character sequences, and two measures of how much more often the
word and its character sequences occur in toxic training documents. The network
and its training are plain numpy. Only whole documents are labelled, so training
picks each document's worst window under the current network and corrects that.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.labelled import fold, labelled_sample
from ledgerlens.llm.text import text_batches

WINDOW, STRIDE = 32, 16
HIDDEN, EMBEDDED = 8, 8
BUCKETS = 1 << 15
GRAM = 6
TRAINING_DOCUMENTS = 6000
EPOCHS, BATCH, LEARNING_RATE = 8, 64, 0.01
# Frequency differences of fewer standard errors than this are treated as chance.
CHANCE = 4.0
_AT_ONCE = 4096
_PUNCTUATION = bytes.maketrans(bytes(b for b in range(128) if not chr(b).isalnum()), b" " * (128 - 62))


def tokens(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation, as UTF-8."""
    return (text or "").lower().encode("utf-8", "replace").translate(_PUNCTUATION).split()


class Vocabulary:
    """Distinct words of some texts with the buckets of each word and of its character sequences."""

    def __init__(self, texts: Iterable[list[bytes]]) -> None:
        index: dict[bytes, int] = {}
        self.documents = [np.array([index.setdefault(w, len(index)) for w in doc], dtype=np.int64) for doc in texts]
        self.size = len(index)
        # Every word is padded so that it has at least one sequence, which also marks its start and end.
        padded = [b"<" + w + b">" + b"\0" * max(0, GRAM - 2 - len(w)) for w in index]
        lengths = np.array([len(w) for w in padded], dtype=np.int64)
        data = np.frombuffer(b"".join(padded) + b"\0" * GRAM, dtype=np.uint8).astype(np.uint64)
        hashes = np.zeros(len(data) - GRAM, dtype=np.uint64)
        for i in range(GRAM):
            hashes = hashes * np.uint64(0x100000001B3) + data[i : i + len(hashes)]
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15)
        starts = np.cumsum(lengths) - lengths
        position = np.arange(len(hashes)) - np.repeat(starts, lengths)
        inside = position <= np.repeat(lengths, lengths) - GRAM
        self.gram_starts = np.cumsum(lengths - GRAM + 1) - (lengths - GRAM + 1)
        self.gram_counts = lengths - GRAM + 1
        self.gram_keys = hashes[inside]
        self.grams = (self.gram_keys >> np.uint64(64 - 15)).astype(np.int64)
        mixed = self.gram_keys ^ (self.gram_keys >> np.uint64(29))
        self.word_keys = (np.add.reduceat(mixed, self.gram_starts) if self.size else mixed) * np.uint64(0xD6E8FEB86659FD93)
        self.words = (self.word_keys >> np.uint64(64 - 15)).astype(np.int64)

    def gram_means(self, table: np.ndarray) -> np.ndarray:
        return np.add.reduceat(table[self.grams], self.gram_starts) / self.gram_counts[:, None].astype(table.dtype)


def windows(length: int) -> np.ndarray:
    """Starts of the overlapping windows that cover ``length`` words."""
    return np.arange(0, max(1, length - WINDOW + STRIDE), STRIDE)


def _window_words(documents: list[np.ndarray], padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all windows of all documents, and the number of windows of each document."""
    counts = np.array([len(windows(len(d))) if len(d) else 0 for d in documents])
    total = int(counts.sum())
    rows = np.full((total, WINDOW), padding, dtype=np.int64)
    at = 0
    for doc, count in zip(documents, counts, strict=True):
        if count:
            padded = np.full((count - 1) * STRIDE + WINDOW, padding, dtype=np.int64)
            padded[: len(doc)] = doc
            rows[at : at + count] = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]
            at += count
    return rows, counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Excess:
    """How much more often toxic documents hold a word or character sequence, from 0 to 1; 0 within chance."""

    def __init__(self, keys: np.ndarray, documents: list[np.ndarray], labels: np.ndarray) -> None:
        """``documents`` has the positions in ``keys`` that each document holds."""
        keys, number = np.unique(keys, return_inverse=True)
        held = np.zeros((2, len(keys)))
        for positions, label in zip(documents, labels, strict=True):
            held[label, np.unique(number[positions])] += 1
        clean, toxic = max(1, (labels == 0).sum()), max(1, (labels == 1).sum())
        common = (held.sum(axis=0) + 1) / (clean + toxic + 2)
        errors = (held[1] / toxic - held[0] / clean) / np.sqrt(common * (1 - common) * (1 / clean + 1 / toxic))
        value = np.clip((errors - CHANCE) / CHANCE, 0, 1).astype(np.float32)
        self.keys = np.append(keys[value > 0], np.uint64(2**64 - 1))
        self.values = np.append(value[value > 0], np.float32(0))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.values[at], np.float32(0))


class Network:
    """The classifier's weights; ``forward`` keeps what ``backward`` needs."""

    def __init__(self, excess_words: Excess, excess_grams: Excess, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        inputs = 2 * EMBEDDED + 2
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.excess_words, self.excess_grams = excess_words, excess_grams
        self.p = {
            "word": draw(BUCKETS, EMBEDDED) * 0.1, "gram": draw(BUCKETS, EMBEDDED) * 0.1,
            "in": draw(2, inputs, 3 * HIDDEN), "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32), "back": draw(2, HIDDEN, 3 * HIDDEN),
            "attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "shift": np.zeros(1, np.float32),
        }

    def inputs(self, v: Vocabulary) -> np.ndarray:
        """One row per distinct word and a last row of zeros for padding."""
        x = np.zeros((v.size + 1, 2 * EMBEDDED + 2), np.float32)
        if v.size:
            x[:-1, :EMBEDDED] = self.p["word"][v.words]
            x[:-1, EMBEDDED : 2 * EMBEDDED] = v.gram_means(self.p["gram"])
            x[:-1, -2] = self.excess_words(v.word_keys)
            x[:-1, -1] = np.maximum.reduceat(self.excess_grams(v.gram_keys), v.gram_starts)
        return x

    def forward(self, rows: np.ndarray, gates: np.ndarray, padding: int, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """Logits of windows. ``gates`` holds each word's input to the gates of both directions."""
        n = len(rows)
        states = np.empty((WINDOW, n, 2, HIDDEN), np.float32)
        steps = []
        for direction, order in enumerate((range(WINDOW), range(WINDOW - 1, -1, -1))):
            h = np.zeros((n, HIDDEN), np.float32)
            for t in order:
                given = gates[direction][rows[:, t]]
                fed = h @ self.p["back"][direction]
                zr = _sigmoid(given[:, : 2 * HIDDEN] + fed[:, : 2 * HIDDEN])
                z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
                c = np.tanh(given[:, 2 * HIDDEN :] + r * fed[:, 2 * HIDDEN :])
                if keep:
                    steps.append((direction, t, h, z, r, c, fed[:, 2 * HIDDEN :]))
                h = c + z * (h - c)
                states[t, :, direction] = h
        states = states.reshape(WINDOW, n, 2 * HIDDEN)
        weight = states @ self.p["attend"]
        weight[(rows == padding).T] = -1e9
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        values = states @ self.p["out"]
        return (weight * values).sum(axis=0) + self.p["shift"], (states, weight, values, steps)

    def gates(self, x: np.ndarray) -> np.ndarray:
        return x @ self.p["in"] + self.p["bias"]

    def backward(self, rows: np.ndarray, kept: tuple, error: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the weights, and of the gate inputs for each direction, window and step."""
        states, weight, values, steps = kept
        logit = (weight * values).sum(axis=0)
        d_weight = weight * (values - logit) * error
        d_states = weight[..., None] * error[None, :, None] * self.p["out"] + d_weight[..., None] * self.p["attend"]
        grads = {
            "out": np.einsum("tn,tnh->h", weight * error, states), "attend": np.einsum("tn,tnh->h", d_weight, states),
            "shift": error.sum(keepdims=True), "back": np.zeros_like(self.p["back"]),
        }
        d_gates = np.zeros((2, len(rows), WINDOW, 3 * HIDDEN), np.float32)
        carried = np.zeros((2, len(rows), HIDDEN), np.float32)
        for direction, t, h, z, r, c, fed in reversed(steps):
            d = d_states[t, :, direction * HIDDEN : (direction + 1) * HIDDEN] + carried[direction]
            d_c = d * (1 - z) * (1 - c * c)
            d_z = d * (h - c) * z * (1 - z)
            d_r = d_c * fed * r * (1 - r)
            given = np.hstack([d_z, d_r, d_c])
            d_fed = np.hstack([d_z, d_r, d_c * r])
            d_gates[direction, :, t] = given
            grads["back"][direction] += h.T @ d_fed
            carried[direction] = d * z + d_fed @ self.p["back"][direction].T
        return grads, d_gates

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Toxicity from 0 to 1 of each text; 0 for texts without words."""
        v = Vocabulary(tokens(t) for t in texts)
        gates = self.gates(self.inputs(v))
        rows, counts = _window_words(v.documents, v.size)
        logits = [self.forward(rows[i : i + _AT_ONCE], gates, v.size)[0] for i in range(0, len(rows), _AT_ONCE)]
        scores = np.zeros(len(texts))
        if logits:
            full = np.flatnonzero(counts)
            worst = np.maximum.reduceat(np.concatenate(logits), (np.cumsum(counts) - counts)[full])
            scores[full] = _sigmoid(worst.astype(float))
        return scores


def train(texts: list[str | None], labels: np.ndarray, seed: int = 7) -> Network:
    """Fit the network to documents labelled 1 (toxic) or 0."""
    v = Vocabulary(tokens(t) for t in texts)
    grams_of = [
        np.concatenate([np.arange(v.gram_starts[w], v.gram_starts[w] + v.gram_counts[w]) for w in np.unique(d)]) if len(d) else d
        for d in v.documents
    ]
    net = Network(Excess(v.word_keys, v.documents, labels), Excess(v.gram_keys, grams_of, labels), seed)
    rows, counts = _window_words(v.documents, v.size)
    starts = np.cumsum(counts) - counts
    usable = np.flatnonzero(counts)
    rng = np.random.default_rng(seed)
    first, second = ({k: np.zeros_like(a) for k, a in net.p.items()} for _ in range(2))
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(usable)
        x = net.inputs(v)
        for at in range(0, len(order), BATCH):
            docs = order[at : at + BATCH]
            gates = net.gates(x)
            everything = np.concatenate([np.arange(starts[d], starts[d] + counts[d]) for d in docs])
            logits = net.forward(rows[everything], gates, v.size)[0]
            ends = np.cumsum(counts[docs])
            worst = np.array([everything[a + logits[a:b].argmax()] for a, b in zip(ends - counts[docs], ends, strict=True)])
            picked = rows[worst]
            logits, kept = net.forward(picked, gates, v.size, keep=True)
            error = ((_sigmoid(logits) - labels[docs]) / len(docs)).astype(np.float32)
            grads, d_gates = net.backward(picked, kept, error)
            fed = x[picked]
            grads["in"] = np.einsum("ntd,kntg->kdg", fed, d_gates)
            grads["bias"] = d_gates.sum(axis=(1, 2))[:, None]
            d_x = np.einsum("kntg,kdg->ntd", d_gates, net.p["in"])[picked != v.size]
            used = picked[picked != v.size]
            grads["word"], grads["gram"] = np.zeros_like(net.p["word"]), np.zeros_like(net.p["gram"])
            np.add.at(grads["word"], v.words[used], d_x[:, :EMBEDDED])
            per_gram = np.repeat(d_x[:, EMBEDDED : 2 * EMBEDDED] / v.gram_counts[used, None], v.gram_counts[used], axis=0)
            within = np.arange(len(per_gram)) - np.repeat(np.cumsum(v.gram_counts[used]) - v.gram_counts[used], v.gram_counts[used])
            np.add.at(grads["gram"], v.grams[np.repeat(v.gram_starts[used], v.gram_counts[used]) + within], per_gram)
            step += 1
            for name, g in grads.items():
                first[name] += 0.1 * (g - first[name])
                second[name] += 0.01 * (g * g - second[name])
                scale = LEARNING_RATE * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                net.p[name] -= scale * first[name] / (np.sqrt(second[name]) + 1e-6)
    return net


def fit(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> Network:
    """Train on the whole texts of at most ``TRAINING_DOCUMENTS`` labelled documents outside the held-out fold.

    One task gathers this bounded sample and trains; only the finished network
    comes to the driver.
    """
    sample = labelled_sample(docs, labels, "toxic", folds, held_out, TRAINING_DOCUMENTS)

    def trained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A fixed order makes the result the same however the rows arrive.
        rows = pd.concat([pd.DataFrame(columns=["text", "label"]), *batches]).sort_values(["text", "label"])
        network = train(rows["text"].tolist(), rows["label"].to_numpy(dtype=np.int64))
        yield pd.DataFrame({"network": [pickle.dumps(network)]})

    found = sample.repartition(1).mapInPandas(trained, "network binary").first()
    # Without labelled rows Spark may start no task.
    return pickle.loads(found.network) if found else train([], np.zeros(0, dtype=np.int64))


def with_score(docs: DataFrame, network: Network, column: str) -> DataFrame:
    """``docs`` with the toxicity of each whole text, from 0 to 1, in a new last column."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.concatenate([shared.value.score(part) for part in text_batches(batch, 2_000_000)] or [np.zeros(0)]))

    return docs.withColumn(column, scored("text"))


def score_documents(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, threshold: float = 0.5) -> DataFrame:
    """Toxicity of every document.

    ``docs`` needs doc_id and text, ``labels`` doc_id and toxic; other columns
    are ignored. Returns one row per input row: doc_id, held_out (whether its
    fold took no part in training; false for a null id), score (0 for a text
    without words, or for all texts when nothing is labelled) and predicted.
    """
    scored = with_score(docs.select("doc_id", "text"), fit(docs, labels, folds, held_out), "score")
    return scored.select(
        "doc_id", F.coalesce(fold(F.col("doc_id"), folds) == held_out, F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents scored ``threshold`` or more; all columns stay as they are."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    return with_score(rows, fit(docs, labels), "score").where(F.col("score") < threshold).select("row.*")
