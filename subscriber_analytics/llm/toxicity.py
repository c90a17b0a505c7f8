"""Toxicity of documents: a bidirectional gated recurrent network over windows of words.

Every word enters as an embedding of the word and one of its characters' n-grams, so unseen
forms of a known slur are still recognised. A recurrent network reads each window both ways,
attention weighs its words, and the most toxic window decides for the document. Training and
scoring are numpy; Spark deals out the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import read
from .vocabulary import FEATURE_BITS, WordTable, character_grams, remainder, sampled, split_words, summed, word_features

WINDOW, STRIDE = 48, 32
EMBEDDING, HIDDEN = 6, 8
THRESHOLD = 0.7


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ToxicityModel:
    """The network's parameters, its forward pass and its gradients."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)

        def random(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        rows = 1 << FEATURE_BITS
        self.weights = {
            "words": 0.05 * rng.standard_normal((rows, EMBEDDING)).astype(np.float32),
            "grams": 0.05 * rng.standard_normal((rows, EMBEDDING)).astype(np.float32),
            # Update, reset and candidate gates, for reading forward and backward.
            "input": random(2 * EMBEDDING, 6 * HIDDEN),
            "bias": np.zeros(6 * HIDDEN, np.float32),
            "forward": random(HIDDEN, 3 * HIDDEN),
            "backward": random(HIDDEN, 3 * HIDDEN),
            "attention": random(2 * HIDDEN, 1),
            "output": random(2 * HIDDEN, 1),
            "offset": np.zeros(1, np.float32),
        }

    def inputs(self, words: list[bytes]) -> np.ndarray:
        """Word and character embeddings of each word, side by side."""
        owners, features = character_grams(words)
        count = np.maximum(np.bincount(owners, minlength=len(words)), 1)[:, None]
        grams = summed(owners, self.weights["grams"][features], len(words)) / np.sqrt(count).astype(np.float32)
        return np.concatenate([self.weights["words"][word_features(words)], grams], axis=1)

    def gates(self, words: list[bytes]) -> np.ndarray:
        """What each word adds to the gates, whatever stands around it."""
        return self.inputs(words) @ self.weights["input"] + self.weights["bias"]

    def _read(self, gates: np.ndarray, filled: np.ndarray, recurrent: np.ndarray, steps: list[int]) -> tuple[np.ndarray, list]:
        """States of one direction; ``gates`` is words x windows x gates. Empty places keep the state."""
        h = np.zeros((gates.shape[1], HIDDEN), np.float32)
        states, trace = np.empty((len(gates), *h.shape), np.float32), []
        for t in steps:
            u = h @ recurrent
            zr = sigmoid(gates[t, :, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            n = np.tanh(gates[t, :, 2 * HIDDEN :] + r * u[:, 2 * HIDDEN :])
            trace.append((h, z, r, n, u[:, 2 * HIDDEN :]))
            h = h + filled[t] * (1 - z) * (n - h)
            states[t] = h
        return states, trace

    def run(self, gates: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, dict]:
        """Logit of each window, and what its gradient needs."""
        w, length = self.weights, len(gates)
        ahead, trace_ahead = self._read(gates[:, :, : 3 * HIDDEN], filled, w["forward"], list(range(length)))
        back, trace_back = self._read(gates[:, :, 3 * HIDDEN :], filled, w["backward"], list(range(length - 1, -1, -1)))
        states = np.concatenate([ahead, back], axis=2)
        attention = np.where(filled > 0, states @ w["attention"], -1e9)
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = (attention * states).sum(axis=0)
        logits = (pooled @ w["output"])[:, 0] + w["offset"]
        return logits, {"states": states, "attention": attention, "pooled": pooled, "ahead": trace_ahead, "back": trace_back}

    def gradients(self, slope: np.ndarray, filled: np.ndarray, kept: dict) -> tuple[dict, np.ndarray]:
        """Gradients of the recurrent part, and those of ``gates``, given each logit's slope."""
        w, states, attention = self.weights, kept["states"], kept["attention"]
        grads = {"output": kept["pooled"].T @ slope[:, None], "offset": slope.sum(keepdims=True)}
        to_pooled = slope[:, None] * w["output"][:, 0]
        to_attention = (to_pooled * states).sum(axis=2, keepdims=True)
        to_score = attention * (to_attention - (attention * to_attention).sum(axis=0))
        grads["attention"] = np.einsum("tbh,tbo->ho", states, to_score)
        to_states = attention * to_pooled + to_score * w["attention"][:, 0]
        length = len(states)
        to_gates = np.zeros((length, states.shape[1], 6 * HIDDEN), np.float32)
        for name, side, steps in (("forward", 0, list(range(length))), ("backward", 1, list(range(length - 1, -1, -1)))):
            recurrent, trace = w[name], kept["ahead" if side == 0 else "back"]
            grads[name] = np.zeros_like(recurrent)
            carry = np.zeros((states.shape[1], HIDDEN), np.float32)
            for t, (h, z, r, n, u) in zip(reversed(steps), reversed(trace)):
                g = carry + to_states[t, :, side * HIDDEN : (side + 1) * HIDDEN]
                moved = filled[t] * g
                to_n = moved * (1 - z) * (1 - n * n)
                to_z = moved * (h - n) * z * (1 - z)
                to_r = to_n * u * r * (1 - r)
                to_u = np.concatenate([to_z, to_r, to_n * r], axis=1)
                to_gates[t, :, 3 * HIDDEN * side : 3 * HIDDEN * (side + 1)] = np.concatenate([to_z, to_r, to_n], axis=1)
                grads[name] += h.T @ to_u
                carry = g - moved * (1 - z) + to_u @ recurrent.T
        return grads, to_gates


def window_places(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, first word) of all windows; they overlap by a third, and every text has at least one."""
    windows = np.maximum(1, -(-(counts - WINDOW) // STRIDE) + 1)
    owner = np.repeat(np.arange(len(counts)), windows)
    order = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    return owner, order * STRIDE


def _layout(counts: np.ndarray, owner: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the word at each place of each window, and which places are filled."""
    at = start + np.arange(WINDOW)[:, None]
    filled = at < counts[owner]
    begins = np.cumsum(counts) - counts
    return np.where(filled, at + begins[owner], 0), filled[:, :, None].astype(np.float32)


def score_windows(model: ToxicityModel, gates: np.ndarray, words: np.ndarray, counts: np.ndarray, block: int = 2048) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, start and logit of every window; ``gates`` has a row for each distinct word."""
    owner, start = window_places(counts)
    words = words if len(words) else np.zeros(1, np.int64)
    gates = gates if gates is not None and len(gates) else np.zeros((1, 6 * HIDDEN), np.float32)
    logits = np.empty(len(owner), np.float32)
    for i in range(0, len(owner), block):
        at, filled = _layout(counts, owner[i : i + block], start[i : i + block])
        logits[i : i + block] = model.run(gates[words[at]], filled)[0]
    return owner, start, logits


def train(samples: list[tuple[str, int]], updates: int = 160, batch: int = 128, rate: float = 0.01, seed: int = 5) -> ToxicityModel:
    """Fit a model to (text, toxic) samples in about ``updates`` steps.

    A label is about a whole text. In each round over the samples the text's window that scores highest stands
    for it, which is how scoring works as well. To begin with, the first dimension of every
    embedding is set to how much likelier the feature is in toxic texts.
    """
    model, rng = ToxicityModel(), np.random.default_rng(seed)
    texts = [split_words(text) for text, _ in samples]
    label = np.array([toxic for _, toxic in samples], np.float32)
    every = sorted({w for text in texts for w in text})
    if not every or label.min() == label.max():
        model.weights["offset"][:] = 0 if not len(label) else (4 if label.min() else -4)
        model.weights["output"][:] = 0
        return model
    place = {w: i for i, w in enumerate(every)}
    words = np.array([place[w] for text in texts for w in text])
    counts = np.array([len(t) for t in texts])
    owners, features = character_grams(every)
    own = word_features(every)
    rows = 1 << FEATURE_BITS
    document = np.repeat(np.arange(len(texts)), counts)
    held = np.unique(document * len(every) + words)
    in_toxic = label[held // len(every)] > 0
    for name, owner, feature in (("words", np.arange(len(every)), own), ("grams", owners, features)):
        found = [np.bincount(feature, np.bincount(held[side] % len(every), minlength=len(every))[owner], rows) for side in (in_toxic, ~in_toxic)]
        odds = np.log((found[0] + 0.5) / (label.sum() + 1)) - np.log((found[1] + 0.5) / ((1 - label).sum() + 1))
        model.weights[name][:, 0] = np.where(found[0] + found[1] > 1, np.clip(odds, -1, 4), 0) / 2
    weighed = np.where(label > 0, 0.5 / label.mean(), 0.5 / (1 - label.mean())).astype(np.float32)
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second = {k: np.zeros_like(v) for k, v in model.weights.items()}
    step = 0
    while step < updates:
        if step:
            # In parts, since the n-grams of all words together take much more room than the words.
            gates = np.concatenate([model.gates(every[i : i + 20_000]) for i in range(0, len(every), 20_000)])
            owner, start, logits = score_windows(model, gates, words, counts)
        else:
            owner, start = window_places(counts)
            hint = model.inputs(every)
            hint = np.maximum(hint[:, 0], hint[:, EMBEDDING])
            at, filled = _layout(counts, owner, start)
            logits = np.where(filled[:, :, 0] > 0, hint[words[at]], -9).max(axis=0)
        order = np.lexsort((-logits, owner))
        top = order[np.flatnonzero(np.diff(owner[order], prepend=-1))]
        for chosen in np.array_split(rng.permutation(top), max(1, len(top) // batch)):
            at, filled = _layout(counts, owner[chosen], start[chosen])
            used, back = np.unique(words[at], return_inverse=True)
            back = back.reshape(at.shape)
            now = [every[i] for i in used]
            inputs = model.inputs(now)
            gates = inputs @ model.weights["input"] + model.weights["bias"]
            logits_now, kept = model.run(gates[back], filled)
            truth = label[owner[chosen]]
            slope = ((sigmoid(logits_now) - truth) * weighed[owner[chosen]] / len(chosen)).astype(np.float32)
            grads, to_gates = model.gradients(slope, filled, kept)
            by_word = summed(back.ravel(), to_gates.reshape(-1, 6 * HIDDEN), len(used))
            grads["input"], grads["bias"] = inputs.T @ by_word, by_word.sum(axis=0)
            to_inputs = by_word @ model.weights["input"].T
            gram_owner, gram = character_grams(now)
            size = np.sqrt(np.maximum(np.bincount(gram_owner, minlength=len(now)), 1)).astype(np.float32)[:, None]
            grads["words"] = summed(word_features(now), to_inputs[:, :EMBEDDING], rows)
            grads["grams"] = summed(gram, (to_inputs[:, EMBEDDING:] / size)[gram_owner], rows)
            step += 1
            for name, gradient in grads.items():
                first[name] += 0.1 * (gradient - first[name])
                second[name] += 0.001 * (gradient**2 - second[name])
                scale = np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8
                model.weights[name] -= (rate * first[name] / (1 - 0.9**step) / scale).astype(np.float32)
    return model


def training_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> list[tuple[str, int]]:
    """About ``per_label`` texts of either label, chosen by doc_id."""
    known = labels.filter("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, per_label / max(1, counts.get(1, 0))).otherwise(per_label / max(1, counts.get(0, 0)))
    # At most about twice ``per_label`` short rows, so they are sent to the documents.
    chosen = F.broadcast(known.filter(sampled("doc_id", share)).dropDuplicates(["doc_id"]))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").orderBy("doc_id").toLocalIterator()
    return [(r["text"] or "", r["toxic"]) for r in rows]


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every document: the probability of its most toxic window.

    All windows of the whole text are scored. Null and empty texts are one empty window, and
    repeated rows are scored one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        table = WordTable(known.gates, limit=120_000)
        for batch in batches:
            texts = [split_words(text.as_py()) for text in batch.column(1)]
            counts = np.array([len(t) for t in texts], np.int64)
            words = table.look_up([w for text in texts for w in text])
            top = np.full(len(texts), -np.inf)
            if len(texts):
                owner, _, logits = score_windows(known, table.rows, words, counts)
                np.maximum.at(top, owner, logits)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sigmoid(top), pa.float64())], ["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, score double")


def document_toxicity(spark: SparkSession, folder: str, per_label: int = 900) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = train(training_sample(docs, labels.filter(remainder("doc_id", 3) != 1), per_label))
    return score_documents(docs, model).select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
