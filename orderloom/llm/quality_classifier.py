"""A weakly supervised quality classifier that needs no manual labels.

Based on Dawid and Skene (1979) and Ratner et al., "Data programming" (2016). Overlapping heuristics
vote on every document. Expectation-maximisation estimates each heuristic's reliability from their
agreement. The resulting posterior labels train a linear model over hashed words and word shapes,
which also scores texts on which the heuristics abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    Batches,
    WorkerCachedValue,
    WordSpans,
    map_slices,
    mix64,
    slice_batches,
)
from orderloom.llm.documents import doc_id, select_texts
from orderloom.llm.measurements import MEASURES, measure
from orderloom.llm.training import SparseFeatures, Examples, fit_and_average
from orderloom.scratch import materialize

BAD, GOOD, SILENT = 0, 1, 2
NUM_FEATURES = 2**18
STEP_BYTES = 2**18
LEARNING_RATE = 2.0
MAX_LABELLERS = 12

# Each labeller's (bad, good) SQL predicates over `MEASURES`. The bad predicate takes precedence.
LABELLERS = {
    "length": ("n_words < 20", "n_words >= 100"),
    "stop_words": ("n_stop_words < 0.05 * n_words", "n_stop_words > 0.12 * n_words"),
    "sentences": (
        "n_sentences NOT BETWEEN 0.02 * n_words AND 0.3 * n_words",
        "n_sentences > 0.05 * n_words",
    ),
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols < 0.01 * n_words"),
    "capitals": ("n_capitals > 0.3 * word_chars", "n_capitals < 0.1 * word_chars"),
    "variety": (
        "n_distinct_words < 2 * pow(n_words, 0.7)",
        "n_distinct_words > 0.55 * n_words",
    ),
    "repetition": ("n_repeat_words > 0.4 * n_words", "n_repeat_words < 0.1 * n_words"),
}

# Character class per byte: uppercase, digit or other letter. All remaining bytes map to themselves.
_SHAPES = np.arange(256, dtype=np.uint64)
_SHAPES[list(ascii_uppercase.encode())] = ord("A")
_SHAPES[list(digits.encode())] = ord("0")
_SHAPES[[*ascii_lowercase.encode(), *range(128, 256)]] = ord("a")


@dataclass(frozen=True)
class LabelModel:
    """Class priors (bad, good) and conditional vote probabilities `chances[labeller, vote, class]`."""

    names: tuple[str, ...]
    prior: np.ndarray
    chances: np.ndarray

    @property
    def accuracies(self) -> dict[str, float]:
        """Estimated accuracy of each labeller, excluding abstentions."""
        joint = self.chances[:, [BAD, GOOD]] * self.prior
        correct = joint[:, BAD, BAD] + joint[:, GOOD, GOOD]
        return dict(zip(self.names, (correct / joint.sum(axis=(1, 2))).tolist()))

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good given its votes."""
        weights = np.log(self.chances[..., GOOD] / self.chances[..., BAD]).tolist()
        log_ratio = sum(
            F.lit(by_vote)[votes[labeller]] for labeller, by_vote in enumerate(weights)
        )
        return 1 / (1 + float(self.prior[BAD] / self.prior[GOOD]) * F.exp(-log_ratio))


@dataclass(frozen=True)
class QualityModel:
    label_model: LabelModel
    weights: np.ndarray


def apply_labellers(
    docs: DataFrame, labellers: Mapping[str, tuple[str, str]] = LABELLERS
) -> DataFrame:
    """Return each row's `doc_id` and `votes`: `BAD`, `GOOD` or `SILENT` (abstain) per labeller."""
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"there must be 1 to {MAX_LABELLERS} labellers")
    required_metrics = [
        name for name in MEASURES if name in str(list(labellers.values()))
    ]
    votes = (
        F.when(F.expr(bad_expr), BAD).when(F.expr(good_expr), GOOD).otherwise(SILENT)
        for bad_expr, good_expr in labellers.values()
    )
    metrics = measure(docs, doc_id(), required_metrics)
    return metrics.select("carried", F.array(*votes)).toDF("doc_id", "votes")


def fit_label_model(
    votes: DataFrame, names: tuple[str, ...], iterations: int = 200
) -> LabelModel:
    """Fit the label model with expectation-maximisation, initialised from the vote counts.

    Spark counts documents per vote pattern, so at most 3 ** labellers rows reach the driver.
    """
    pattern_counts = votes.groupBy("votes").count().toArrow()
    patterns = (
        pattern_counts["votes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(names))
    )
    one_hot = np.eye(3)[patterns]
    doc_counts = pattern_counts["count"].to_numpy()
    # Upweight bad votes, since most low-quality texts still pass the other checks.
    posterior = one_hot.sum(axis=1)[:, [BAD, GOOD]] * [3, 1] + 0.5
    for _ in range(iterations):
        weights = doc_counts[:, None] * posterior / posterior.sum(axis=1, keepdims=True)
        prior = (weights.sum(axis=0) + 1) / (doc_counts.sum() + 2)
        vote_probs = np.tensordot(one_hot, weights, (0, 0)) + [
            [1, 0.25],
            [0.25, 1],
            [0.5, 0.5],
        ]
        vote_probs /= vote_probs.sum(axis=1, keepdims=True)
        posterior = prior * np.exp(np.tensordot(one_hot, np.log(vote_probs)))
    return LabelModel(names, prior, vote_probs)


def train_quality(
    docs: DataFrame,
    labellers: Mapping[str, tuple[str, str]] = LABELLERS,
    max_examples: int = 50_000,
    steps: int = 300,
) -> QualityModel:
    """Fit the label model on all documents and the classifier on about `max_examples` of them.

    Runs `steps` Adagrad steps per partition of the examples. Rows with a null id are used only for
    the label model. Empty input yields a model that scores 0.5 for any text containing words.
    """
    votes = materialize(apply_labellers(docs, labellers), "votes")
    label_model = fit_label_model(votes, tuple(labellers))
    labels = votes.select(
        "doc_id", label_model.posterior(F.col("votes")).alias("label")
    )

    def fit_partition(batches: Batches) -> tuple[np.ndarray, int]:
        minibatches = [
            (_hash_features(WordSpans(batch["text"])), batch["label"].to_numpy())
            for batch in slice_batches(batches, size=STEP_BYTES)
        ]
        weights = np.zeros(NUM_FEATURES)
        grad_sq_sum = np.ones(NUM_FEATURES)
        for step in range(steps if minibatches else 0):
            features, targets = minibatches[step % len(minibatches)]
            gradient = features.transposed_times(
                _predict_probabilities(features, weights) - targets, NUM_FEATURES
            )
            grad_sq_sum += gradient * gradient
            weights -= LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
        return weights, sum(features.count for features, _ in minibatches)

    examples = Examples.choose(docs, labels, max_examples)
    return QualityModel(
        label_model,
        fit_and_average(examples.in_parts(), fit_partition, np.zeros(NUM_FEATURES)),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id`, full-text quality `score` in [0, 1], and `kept` (score >= 0.5).

    A null or wordless text scores 0. Duplicate rows and rows with null ids are scored as usual.
    """
    cached_weights = WorkerCachedValue(docs.sparkSession, model.weights)

    def score_batch(batch: pa.RecordBatch) -> dict:
        words = WordSpans(batch["text"])
        scores = _predict_probabilities(_hash_features(words), cached_weights.value) * (
            np.diff(words.bounds) > 0
        )
        return {"doc_id": batch["doc_id"], "score": scores}

    scored = map_slices(select_texts(docs), score_batch, "doc_id long, score double")
    return scored.withColumn("kept", F.col("score") >= 0.5)


def _predict_probabilities(features: SparseFeatures, weights: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(features.times(weights) / 2)


def _hash_features(words: WordSpans) -> SparseFeatures:
    """Build three hashed features per word: the word, its shape, and a repeated-bigram flag.

    The shape is the class of the first and last character. The bigram includes the preceding word.
    """
    word_counts = np.diff(words.bounds)
    hashes = words.hashes()
    doc_indices = np.repeat(np.arange(len(word_counts)), word_counts)
    shapes = (
        _SHAPES[words.data[words.starts]] << 8 | _SHAPES[words.data[words.ends - 1]]
    )
    prev_hashes = np.roll(hashes, 1) * (np.diff(doc_indices, prepend=-1) == 0)
    bigrams = np.sort(
        doc_indices.astype(np.uint64) << 44 | mix64(hashes + 3 * prev_hashes) >> 20
    )
    is_repeat = np.zeros_like(bigrams)
    is_repeat[1:] = bigrams[1:] == bigrams[:-1]
    features = (
        np.concatenate([hashes, mix64(shapes + 2), mix64(is_repeat)]) % NUM_FEATURES
    )
    return SparseFeatures.of(
        np.tile(doc_indices, 3), features.astype(np.int64), word_counts
    )
