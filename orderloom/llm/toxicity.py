"""A toxicity classifier over bags of character n-grams.

Based on Joulin et al., "Bag of tricks for efficient text classification" (2017). A text is
represented by the mean embedding of its words' n-grams and classified by a linear softmax layer.
Both are trained jointly. A misspelled insult keeps most of its n-grams, so its vector is similar.

A few words can make a long text toxic, and with few labels the model could overfit to any rare
word. Each n-gram's learning rate is therefore scaled by the significance of its association with
the label, and uninformative n-grams map to the zero vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    Batches,
    WorkerCachedValue,
    lengths_to_offsets,
    map_slices,
    slice_batches,
)
from orderloom.llm.documents import doc_id, select_texts
from orderloom.llm.training import (
    Adam,
    SparseFeatures,
    Examples,
    fit_and_average,
    sum_partition_vectors,
)

NGRAM_SIZES = range(3, 7)
BUCKET_BITS = 21
EMBEDDING_DIM = 8
# Each mean includes this many extra zero vectors, so that no single n-gram dominates a short text.
NEUTRAL_NGRAMS = 500
STEP_BYTES = 2**18
STRETCH_CHARS = 2**20
EMBEDDING_RATE = 6.0
OUTPUT_RATE = 0.03

_BUCKETS = 2**BUCKET_BITS
_IS_LETTER = np.array(
    [chr(code).isalnum() or chr(code) in "@$" for code in range(0x3040)] + [True]
)


@dataclass(frozen=True)
class ToxicityModel:
    """Binary classifier with all weights stored in the flat `parameters` vector.

    `row_of` maps each n-gram hash bucket to its embedding row, or -1 if it has none.
    """

    row_of: np.ndarray
    parameters: np.ndarray

    def bags(self, texts: pa.Array) -> SparseFeatures:
        """Build bag-of-n-grams features: the weight of each embedding in each text's mean."""
        ngram_counts = np.full(len(texts), NEUTRAL_NGRAMS)
        matches = []
        for text_indices, buckets in _hash_ngrams(texts):
            rows = self.row_of.take(buckets)
            ngram_counts += np.bincount(text_indices, minlength=len(texts))
            matches.append((text_indices[rows >= 0], rows[rows >= 0]))
        return SparseFeatures.of(*np.hstack(matches), ngram_counts)

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        """Return toxic-class probabilities, which depend only on the difference of the two logits."""
        embeddings, output_weights, bias = _split_parameters(self.parameters)
        margins = (
            features.times(embeddings @ (output_weights[1] - output_weights[0]))
            + bias[1]
            - bias[0]
        )
        return 0.5 + 0.5 * np.tanh(margins / 2)

    def gradient(self, features: SparseFeatures, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed cross-entropy loss."""
        embeddings, output_weights, _ = _split_parameters(self.parameters)
        errors = self.probabilities(features) - labels
        feature_errors = features.transposed_times(errors, len(embeddings))
        signs = np.array([-1, 1])
        grads = np.outer(
            feature_errors, output_weights[1] - output_weights[0]
        ), np.outer(signs, feature_errors @ embeddings)
        return np.concatenate([*map(np.ravel, grads), signs * errors.sum()])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_ngrams: int = 2**13,
    steps: int = 400,
) -> ToxicityModel:
    """Train a classifier on the documents listed in `labels` (`doc_id`, `toxic` as 0 or 1).

    Labels are downsampled to about `max_examples` if there are more; see `Examples.choose` for null
    and duplicate handling. The `max_ngrams` most informative n-grams get an embedding. Each
    partition trains for `steps` steps. With no labels, the model predicts non-toxic for every text.
    """
    labels = labels.select(doc_id(), F.col("toxic").cast("double").alias("label"))
    examples = Examples.choose(docs, labels, max_examples)
    g_stats = _g_statistics(examples)
    top_buckets = np.argsort(-g_stats, kind="stable")[:max_ngrams]
    top_buckets = top_buckets[g_stats[top_buckets] > 0]
    bucket_to_row = np.full(_BUCKETS, -1, np.int32)
    bucket_to_row[top_buckets] = np.arange(len(top_buckets))

    initial_parameters, learning_rates = np.zeros(
        (2, (len(top_buckets) + 2) * EMBEDDING_DIM + 2)
    )
    _, output_weights, bias = _split_parameters(initial_parameters)
    output_weights[:] = np.random.default_rng(0).normal(size=output_weights.shape)
    bias[:] = np.log([examples.count - examples.positive + 2, examples.positive + 1])
    learning_rates[:] = OUTPUT_RATE
    _split_parameters(learning_rates)[0][:] = (
        EMBEDDING_RATE * g_stats[top_buckets, None] / g_stats.max()
    )
    cached_state = WorkerCachedValue(
        docs.sparkSession,
        (ToxicityModel(bucket_to_row, initial_parameters), learning_rates),
    )

    def fit_partition(batches: Batches) -> tuple[np.ndarray, int]:
        model, rates = cached_state.value
        model = replace(model, parameters=model.parameters.copy())
        minibatches = [
            (model.bags(batch["text"]), batch["label"].to_numpy())
            for batch in slice_batches(batches, size=STEP_BYTES)
        ]
        optimizer = Adam(model.parameters)
        for step in range(steps if minibatches else 0):
            optimizer.step(
                model.gradient(*minibatches[step % len(minibatches)]),
                rates * (1 - step / steps),
            )
        return model.parameters, sum(
            len(batch_labels) for _, batch_labels in minibatches
        )

    return ToxicityModel(
        bucket_to_row,
        fit_and_average(examples.in_parts(), fit_partition, initial_parameters),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, full-text `score` in [0, 1] and `predicted` (1 if score >= 0.5).

    A null or empty text gets the same score as a text with no informative n-grams. Duplicate rows
    and rows with null ids are scored like any other.
    """
    cached_model = WorkerCachedValue(docs.sparkSession, model)

    def score_batch(batch: pa.RecordBatch) -> dict:
        scores = cached_model.value.probabilities(
            cached_model.value.bags(batch["text"])
        )
        return {"doc_id": batch["doc_id"], "score": scores}

    scored = map_slices(
        select_texts(docs), score_batch, "doc_id long, score double", size=STEP_BYTES
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _split_parameters(
    parameters: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return views of the embeddings and of the two classes' output weights and biases."""
    vectors = parameters[:-2].reshape(-1, EMBEDDING_DIM)
    return vectors[:-2], vectors[-2:], parameters[-2:]


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash bucket of every n-gram of every lowercased word.

    Each word includes a boundary marker at both ends. Characters are processed in chunks to limit
    memory use on very long texts.
    """
    lowered = [f" {text.lower()} " for text in texts.to_pylist()]
    joined = "".join(lowered)
    offsets = lengths_to_offsets([len(text) for text in lowered])
    for start in range(0, len(joined), STRETCH_CHARS):
        chunk = joined[start : start + STRETCH_CHARS + NGRAM_SIZES.stop]
        codepoints = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        is_word_char = _IS_LETTER.take(codepoints, mode="clip")
        codepoints = codepoints * is_word_char
        chars_per_text = np.diff(offsets.clip(start, start + len(codepoints)))
        text_indices = np.repeat(
            np.arange(len(lowered), dtype=np.int32), chars_per_text
        )
        hashes = codepoints + np.uint32(1)
        is_valid = np.arange(len(codepoints)) < STRETCH_CHARS
        for size in range(2, NGRAM_SIZES.stop):
            hashes = hashes[:-1] * np.uint32(0x9E3779B1)
            hashes = (hashes ^ (hashes >> 15)) + codepoints[size - 1 :]
            is_valid = (
                is_valid[:-1] & is_word_char[size - 2 : -1]
                if size > 2
                else is_valid[:-1]
            )
            if size in NGRAM_SIZES:
                buckets = (hashes[is_valid] * np.uint32(0x85EBCA6B)) >> (
                    32 - BUCKET_BITS
                )
                yield text_indices[: len(is_valid)][is_valid], buckets


def _g_statistics(examples: Examples) -> np.ndarray:
    """Return the G-test statistic between each hash bucket's presence in a text and the label."""

    def count_doc_frequencies(batches: Batches) -> np.ndarray:
        counts = np.zeros((2, _BUCKETS))
        for batch in slice_batches(batches):
            ones = np.ones(len(batch))
            chunks = [
                SparseFeatures.of(*ngrams, ones)
                for ngrams in _hash_ngrams(batch["text"])
            ]
            matrix = SparseFeatures.of(
                *np.hstack([(chunk.owners, chunk.features) for chunk in chunks]), ones
            )
            np.add.at(counts[0], matrix.features, 1.0)
            np.add.at(
                counts[1], matrix.features, batch["label"].to_numpy()[matrix.owners]
            )
        return counts.ravel()

    def entropy(total: np.ndarray, positive: np.ndarray) -> np.ndarray:
        class_counts = (
            np.maximum(count, 1e-9) for count in (positive, total - positive)
        )
        return sum(
            count * np.log(np.maximum(total, 1e-9) / count) for count in class_counts
        )

    doc_freq, toxic_freq = sum_partition_vectors(
        examples.table, count_doc_frequencies, 2 * _BUCKETS
    ).reshape(2, -1)
    used_buckets = np.flatnonzero(doc_freq)
    g_stats = np.zeros(_BUCKETS)
    doc_freq = doc_freq[used_buckets]
    toxic_freq = toxic_freq[used_buckets]
    split_entropy = entropy(doc_freq, toxic_freq) + entropy(
        examples.count - doc_freq, examples.positive - toxic_freq
    )
    g_stats[used_buckets] = 2 * (
        entropy(examples.count, examples.positive) - split_entropy
    )
    return g_stats
