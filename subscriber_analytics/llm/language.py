"""Language of documents, word by word, with a linear-chain conditional random field.

A word's affixes, character n-grams and the word itself speak for languages; learned
transitions say how readily a text switches between them. Forward-backward gives each word
of a code-switched text its probabilities, and the words together the document's language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import read, stored
from .vocabulary import FEATURE_BITS, WordTable, character_grams, remainder, sampled, split_words, summed, word_features

CHAIN = 64
GRAMS = (2, 3, 4)
UNKNOWN = "und"


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter; digits and other numbers, such as ½ or Ⅷ, are none."""
    return any(map(str.isalpha, text or ""))


class LanguageModel:
    """Weights per feature and language, and transition scores between languages."""

    def __init__(self, languages: list[str]):
        n = len(languages)
        self.languages = languages
        self.grams = np.zeros((1 << FEATURE_BITS, n), np.float32)
        self.lexicon = np.zeros((1 << FEATURE_BITS, n), np.float32)
        self.transitions = np.zeros((n, n), np.float32)

    def emissions(self, words: list[bytes]) -> np.ndarray:
        """Scores of each word for each language."""
        owners, features = character_grams(words, GRAMS)
        return summed(owners, self.grams[features], len(words)) + self.lexicon[word_features(words)]


def forward_backward(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's language probabilities, and the expected transitions, summed.

    ``scores`` is chains x words x languages. Probabilities are rescaled at each step.
    """
    chains, length, n = scores.shape
    emit = np.exp(scores - scores.max(axis=2, keepdims=True)).transpose(1, 0, 2)
    step = np.exp(transitions - transitions.max())
    forward, backward = np.empty_like(emit), np.empty_like(emit)
    forward[0] = emit[0] / emit[0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        a = (forward[t - 1] @ step) * emit[t]
        forward[t] = a / a.sum(axis=1, keepdims=True)
    backward[-1] = 1
    for t in range(length - 2, -1, -1):
        b = (backward[t + 1] * emit[t + 1]) @ step.T
        backward[t] = b / b.sum(axis=1, keepdims=True)
    marginal = forward * backward
    marginal /= marginal.sum(axis=2, keepdims=True)
    pairs = np.zeros((n, n))
    for t in range(length - 1):
        pair = forward[t][:, :, None] * step * (backward[t + 1] * emit[t + 1])[:, None, :]
        pairs += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return marginal.transpose(1, 0, 2), pairs


def marginals(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """``forward_backward`` for scoring: the probabilities alone."""
    emit = np.ascontiguousarray(np.exp(scores - scores.max(axis=2, keepdims=True)).transpose(1, 0, 2))
    step = np.exp(transitions - transitions.max())
    forward = emit.copy()
    forward[0] /= forward[0].sum(axis=1, keepdims=True)
    for t in range(1, len(emit)):
        forward[t] *= forward[t - 1] @ step
        forward[t] /= forward[t].sum(axis=1, keepdims=True)
    after = np.ones_like(emit[0])
    for t in range(len(emit) - 2, -1, -1):
        after = (after * emit[t + 1]) @ step.T
        after /= after.sum(axis=1, keepdims=True)
        forward[t] *= after
    forward /= forward.sum(axis=2, keepdims=True)
    return forward.transpose(1, 0, 2)


def train(samples: list[tuple[str, str]], rounds: int = 30, rate: float = 0.1, penalty: float = 1e-3, seed: int = 7) -> LanguageModel:
    """Fit a model to (language, text) samples by gradient ascent on the chains' likelihood.

    Samples are of one language each, so half of the chains splice two of them: the model
    sees texts that switch, and learns how seldom they do.
    """
    languages = sorted({language for language, _ in samples})
    model = LanguageModel(languages)
    rng = np.random.default_rng(seed)
    pieces = []
    for language, text in samples:
        words = [w for w in split_words(text)]
        label = languages.index(language)
        if len(words) >= CHAIN:
            for at in rng.integers(0, len(words) - CHAIN + 1, 2):
                pieces.append((words[at : at + CHAIN], label))
        elif words:
            pieces.append(((words * CHAIN)[:CHAIN], label))
    if len(languages) < 2 or not pieces:
        return model
    chains, labels = [], []
    for i, j in enumerate(rng.permutation(len(pieces))):
        (words, a), (other, b) = pieces[i], pieces[j]
        cut = int(rng.integers(8, CHAIN - 8)) if i % 2 else CHAIN
        chains.append(words[:cut] + other[cut:])
        labels.append([a] * cut + [b] * (CHAIN - cut))
    every = sorted({w for chain in chains for w in chain})
    place = {w: i for i, w in enumerate(every)}
    at = np.array([[place[w] for w in chain] for chain in chains])
    truth = np.eye(len(languages), dtype=np.float32)[np.array(labels)]
    seen = np.einsum("btl,btm->lm", truth[:, :-1], truth[:, 1:])
    owners, features = character_grams(every, GRAMS)
    own = word_features(every)
    moments = [np.zeros_like(p) for p in (model.grams, model.lexicon, model.transitions)]
    for _ in range(rounds):
        emissions = summed(owners, model.grams[features], len(every)) + model.lexicon[own]
        found, pairs = forward_backward(emissions[at], model.transitions)
        by_word = summed(at.ravel(), (truth - found).reshape(-1, len(languages)), len(every))
        gradients = (
            summed(features, by_word[owners], 1 << FEATURE_BITS),
            summed(own, by_word, 1 << FEATURE_BITS),
            (seen - pairs).astype(np.float32),
        )
        for weights, gradient, moment in zip((model.grams, model.lexicon, model.transitions), gradients, moments):
            gradient = gradient - penalty * weights * len(chains)
            moment += gradient**2
            weights += rate * gradient / np.sqrt(moment + 1e-6)
    return model


def training_sample(docs: DataFrame, per_language: int) -> list[tuple[str, str]]:
    """About ``per_language`` texts of each language, chosen by doc_id."""
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    shares = stored(labelled.groupBy("lang").agg(F.least(F.lit(1.0), per_language / F.count("*")).alias("share")), "language-shares")
    # Only ids meet the shares; the few chosen ones are then sent to the texts.
    chosen = stored(labelled.select("doc_id", "lang").join(shares, "lang").filter(sampled("doc_id", F.col("share"))).distinct(), "training-ids")
    texts = labelled.join(chosen, ["doc_id", "lang"]).select("doc_id", "lang", "text")
    return [(r["lang"], r["text"]) for r in texts.orderBy("lang", "doc_id").toLocalIterator()]


def identify(texts: list[str | None], model: LanguageModel, table: WordTable) -> list[tuple[str, float]]:
    """Language of each text and its share of the words' probabilities."""
    found: list[tuple[str, float]] = []
    words = [split_words(t) if has_letter(t) else [] for t in texts]
    rows = table.look_up([w for text in words for w in text])
    counts = np.array([len(w) for w in words])
    # Each text fills chains of its own; empty places at the end speak for no language.
    chains = -(-counts // CHAIN)
    begins = (np.cumsum(chains) - chains) * CHAIN
    at = np.repeat(begins - (np.cumsum(counts) - counts), counts) + np.arange(len(rows))
    n = len(model.languages)
    scores = np.zeros((int(chains.sum()) * CHAIN, n), np.float32)
    if len(rows):
        scores[at] = table.rows[rows]
        voting = np.zeros(len(scores), np.float32)
        voting[at] = 1
        chance = marginals(scores.reshape(-1, CHAIN, n), model.transitions).reshape(-1, n) * voting[:, None]
        sums = np.concatenate([np.zeros((1, n)), np.cumsum(chance, axis=0, dtype=np.float64)])
    for begin, count, chain in zip(begins, counts, chains):
        if not count:
            found.append((UNKNOWN, 0.0))
            continue
        votes = sums[begin + chain * CHAIN] - sums[begin]
        total = votes.sum()
        best = int(np.argmax(votes))
        found.append((model.languages[best], float(votes[best] / total) if total > 0 else 1 / n))
    return found


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every document.

    The language is ``und``, with score 0, if the text is null or has no letter, or if the
    model knows no language. Repeated rows are labelled one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        table = WordTable(known.emissions)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = identify(texts, known, table) if known.languages else [(UNKNOWN, 0.0)] * len(texts)
            languages, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str, per_language: int = 150) -> DataFrame:
    """The language of every document.

    The model learns from about ``per_language`` texts of each language, chosen among three
    quarters of the documents.
    """
    docs = read(spark, folder, "documents")
    model = train(training_sample(docs.filter(remainder("doc_id", 4) != 2), per_language))
    return label_languages(docs, model).select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
