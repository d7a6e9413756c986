"""Distributed training of fixed-size NumPy models on DataFrames of any size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import Batches, map_batches
from orderloom.llm.documents import select_texts
from orderloom.llm.joins import broadcast_if_small
from orderloom.scratch import materialize_with_metrics

PART_BYTES = 16 * 2**20


def sum_partition_vectors(
    df: DataFrame, compute_vector: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Compute one vector per partition and sum them. Only the sum is collected to the driver."""

    def emit_nonzero_entries(batches: Batches) -> Batches:
        vector = compute_vector(batches)
        indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {"index": indices, "value": vector[indices].astype(np.float64)}
        )

    sums = (
        map_batches(df, emit_nonzero_entries, "index long, value double")
        .groupBy("index")
        .sum("value")
    )
    indices, values = sums.toArrow().columns
    total = np.zeros(size)
    total[indices.to_numpy()] = values.to_numpy()
    return total


def fit_and_average(
    df: DataFrame,
    fit_partition: Callable[[Batches], tuple[np.ndarray, int]],
    initial_parameters: np.ndarray,
) -> np.ndarray:
    """Fit each partition independently and average the parameters, weighted by example count.

    Tasks share no state, so they are safe to retry. Returns `initial_parameters` if there are no
    examples.
    """

    def fit_and_weight(batches: Batches) -> np.ndarray:
        parameters, num_examples = fit_partition(batches)
        return np.append(parameters, 1.0) * num_examples

    total = sum_partition_vectors(df, fit_and_weight, initial_parameters.size + 1)
    return (
        (total[:-1] / total[-1]).astype(initial_parameters.dtype)
        if total[-1]
        else initial_parameters
    )


def in_sample(fraction: float) -> Column:
    """Return a predicate that deterministically samples about `fraction` of the document ids."""
    return (
        F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(2**48))
        < min(fraction, 1.0) * 2**48
    )


@dataclass(frozen=True)
class Examples:
    """A materialized table of `doc_id`, `text` and `label` in [0, 1]. `positive` is the label sum."""

    table: DataFrame
    count: int
    positive: float
    text_bytes: int

    @classmethod
    def choose(cls, docs: DataFrame, labels: DataFrame, max_examples: int) -> Examples:
        """Select the labeled documents, downsampling to about `max_examples` if there are more.

        Rows with a null id or label are dropped. Multiple labels for the same id are averaged.
        """
        mean_labels = (
            labels.dropna().groupBy("doc_id").agg(F.avg("label").alias("label"))
        )
        sampled_labels = mean_labels.filter(
            in_sample(max_examples / max(mean_labels.count(), 1))
        )
        table, metrics = materialize_with_metrics(
            select_texts(docs).join(
                broadcast_if_small(sampled_labels, "labels"), "doc_id"
            ),
            "examples",
            count=F.count("*"),
            positive=F.sum("label"),
            size=F.sum(F.octet_length("text")),
        )
        return cls(
            table, metrics["count"], metrics["positive"] or 0.0, metrics["size"] or 0
        )

    def in_parts(self) -> DataFrame:
        """Repartition the examples to fit in task memory, in a deterministic pseudorandom order."""
        partitioned = self.table.repartition(
            self.text_bytes // PART_BYTES + 1, "doc_id"
        )
        return partitioned.sortWithinPartitions(F.xxhash64("doc_id"))


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse text-by-feature matrix with `count` rows, in coordinate (COO) format.

    `owners` holds the row indices, `features` the column indices and `shares` the values.
    """

    owners: np.ndarray
    features: np.ndarray
    shares: np.ndarray
    count: int

    @classmethod
    def of(
        cls, text_indices: np.ndarray, features: np.ndarray, text_sizes: np.ndarray
    ) -> SparseFeatures:
        """Count the occurrences of each feature in each text and normalize by `text_sizes`."""
        keys, counts = np.unique(
            text_indices.astype(np.int64) << 32 | features, return_counts=True
        )
        text_indices = (keys >> 32).astype(np.int32)
        features = keys.astype(np.int32)
        return cls(
            text_indices,
            features,
            (counts / text_sizes[text_indices]).astype(np.float32),
            len(text_sizes),
        )

    def times(self, feature_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.owners, self.shares * feature_weights[self.features], self.count
        )

    def transposed_times(
        self, text_weights: np.ndarray, num_features: int
    ) -> np.ndarray:
        return np.bincount(
            self.features, self.shares * text_weights[self.owners], num_features
        )


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates `parameters` in place."""

    def __init__(self, parameters: np.ndarray):
        self._parameters, self._steps = parameters, 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray, learning_rate: float | np.ndarray) -> None:
        self._steps += 1
        # The epsilon keeps moments with zero gradient from decaying into slow subnormal floats.
        buffer = gradient + 1e-12
        self._mean *= 0.9
        self._mean += buffer
        self._square *= 0.99
        self._square += np.square(buffer, out=buffer)
        np.sqrt(self._square, out=buffer)
        buffer += 1e-6
        np.divide(self._mean, buffer, out=buffer)
        buffer *= (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        self._parameters -= buffer
