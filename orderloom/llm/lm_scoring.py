"""Document scoring with a causal self-attention model trained on the corpus itself.

Texts are encoded once and materialized. Training counts all subwords, warms up the network so that
tasks start in the same loss basin, then trains for one epoch on each partition and averages the
resulting parameters. Scoring covers each full text with overlapping sliding windows.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderloom.llm.attention import Network, NetworkConfig, Windows
from orderloom.llm.batches import (
    Batches,
    WorkerCachedValue,
    bytes_isin,
    map_slices,
    pack_binary,
    slice_batches,
    unpack_binary,
)
from orderloom.llm.documents import WHITE_SPACE, select_texts
from orderloom.llm.tokenizer import ENCODE_BYTES, Tokenizer
from orderloom.llm.training import (
    Adam,
    fit_and_average,
    in_sample,
    sum_partition_vectors,
)
from orderloom.scratch import materialize

SHUFFLE_BYTES = 2**21
BATCH_WINDOWS = 384
SCORED_WINDOWS = 1536
MAX_WARM_UP_EPOCHS = 10


@dataclass(frozen=True)
class EncodedCorpus:
    """A `table` of `doc_id` and packed token `ids`, with the vocabulary `size`."""

    table: DataFrame
    size: int


@dataclass(frozen=True)
class LanguageModel:
    network: Network
    parameters: np.ndarray


def encode_words(docs: DataFrame, tokenizer: Tokenizer) -> EncodedCorpus:
    """Tokenize each row's ASCII-lowercased, space-prefixed words and materialize the subword ids."""
    broadcast = WorkerCachedValue(docs.sparkSession, tokenizer)
    id_type = _id_type(tokenizer.size)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids, offsets = broadcast.value.encode(_space_prefix_words(batch["text"]))
        return {
            "doc_id": batch["doc_id"],
            "ids": pack_binary(ids.astype(id_type), offsets),
        }

    encoded = map_slices(
        select_texts(docs), encode_batch, "doc_id long, ids binary", size=ENCODE_BYTES
    )
    return EncodedCorpus(materialize(encoded, "ids"), tokenizer.size)


def train_language_model(
    corpus: EncodedCorpus,
    config: NetworkConfig = NetworkConfig(),
    warm_up_tokens: int = 4_000_000,
) -> LanguageModel:
    """Train on every token of `corpus`. If it is empty, the model treats all subwords as unknown.

    The warm-up runs in one task, over about `warm_up_tokens` tokens: a sample of a large corpus, or
    several epochs of a small one.
    """
    id_type = _id_type(corpus.size)
    vocab_size = corpus.size

    def count_tokens(batches: Batches) -> np.ndarray:
        counts = np.zeros(vocab_size + 1, np.int64)
        for batch in slice_batches(batches, "ids", SHUFFLE_BYTES):
            counts[:-1] += np.bincount(
                unpack_binary(batch["ids"], id_type)[0], minlength=vocab_size
            )
            counts[-1] += len(batch)
        return counts

    counts = sum_partition_vectors(
        corpus.table.select("ids"), count_tokens, vocab_size + 1
    )
    network = Network(counts, config)
    fraction = warm_up_tokens / max(counts.sum(), 1)
    sample = (
        corpus.table.filter(in_sample(fraction))
        .repartition(1)
        .sortWithinPartitions("doc_id")
    )
    model = LanguageModel(network, network.initial_parameters())
    epochs = int(np.clip(fraction, 1, MAX_WARM_UP_EPOCHS))
    model = _train_epochs(model, sample, epochs, BATCH_WINDOWS // 4, rate=0.025)
    return _train_epochs(model, corpus.table, 1, BATCH_WINDOWS, rate=0.01)


def score_encoded(corpus: EncodedCorpus, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_subwords` and `score` (log10 probability, including end-of-text) per row.

    A null or empty text is scored on end-of-text alone. Duplicate rows and null ids are also scored.
    """
    broadcast = WorkerCachedValue(corpus.table.sparkSession, model)
    id_type = _id_type(corpus.size)

    def score_batch(batch: pa.RecordBatch) -> dict:
        network = broadcast.value.network
        parameters = broadcast.value.parameters
        ids, offsets = unpack_binary(batch["ids"], id_type)
        scores = np.zeros(len(batch))
        for windows in network.windows(ids, offsets).batches(SCORED_WINDOWS):
            np.add.at(
                scores,
                windows.owners,
                network.log_probabilities(parameters, windows).sum(axis=1),
            )
        return {
            "doc_id": batch["doc_id"],
            "n_subwords": np.diff(offsets),
            "score": scores / log(10),
        }

    return map_slices(
        corpus.table, score_batch, "doc_id long, n_subwords long, score double", "ids"
    )


def _train_epochs(
    model: LanguageModel, df: DataFrame, epochs: int, batch_size: int, rate: float
) -> LanguageModel:
    broadcast = WorkerCachedValue(df.sparkSession, model)
    id_type = _id_type(len(model.network.row_of) - 1)

    def fit_partition(batches: Batches) -> tuple[np.ndarray, int]:
        network = broadcast.value.network
        parameters = broadcast.value.parameters.copy()
        chunks: Iterable[Windows] = (
            network.windows(*unpack_binary(batch["ids"], id_type))
            for batch in slice_batches(batches, "ids", SHUFFLE_BYTES)
        )
        optimizer = Adam(parameters)
        rng = np.random.default_rng(0)
        n_windows = 0
        learning_rates = rate * network.paces()
        for windows in chunks if epochs == 1 else list(chunks) * epochs:
            for batch in windows.batches(
                batch_size, rng.permutation(len(windows.owners))
            ):
                optimizer.step(network.gradient(parameters, batch), learning_rates)
                network.bounded(parameters)
            n_windows += len(windows.owners)
        return parameters, n_windows

    return LanguageModel(
        model.network,
        fit_and_average(df.select("ids"), fit_partition, model.parameters),
    )


def _id_type(vocab_size: int) -> str:
    return "<u2" if vocab_size <= 2**16 else "<u4"


def _space_prefix_words(texts: pa.Array) -> pa.Array:
    prefixed = pc.binary_join_element_wise(
        " ", pc.ascii_lower(texts).cast(pa.string()), ""
    )
    data, offsets = unpack_binary(prefixed)
    in_word = ~bytes_isin(data, WHITE_SPACE.encode())
    keep_mask = in_word | np.append(in_word[1:], False)
    words = np.maximum(data, ~in_word * np.uint8(ord(" ")))[keep_mask]
    return pack_binary(
        words, offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    ).cast(pa.string())
