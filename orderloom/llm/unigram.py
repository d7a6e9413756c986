"""A unigram baseline for language-model scores.

Words are counted by their 64-bit hashes. A bounded number of the most frequent words are broadcast
and looked up map-side, which removes the hot keys from the join used for the remaining words.
"""

from __future__ import annotations

from itertools import batched
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    Batches,
    WorkerCachedValue,
    WordSpans,
    lengths_to_offsets,
    map_batches,
    map_slices,
    slice_batches,
)
from orderloom.llm.documents import deduplicate_by_id, select_texts
from orderloom.scratch import materialize

COUNT_SLICES = 32
SMOOTHING = 0.5


def unigram_scores(
    docs: DataFrame, train_filter: Column, max_broadcast_words: int = 2**19
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens` and `base_score` for each document.

    Tokens are the ASCII-lowercased words plus an end-of-text token, so a null or empty text has one
    token. The rows matching `train_filter` contain N tokens, V of them distinct. A token with
    training count c is known if c > 0, and adds log10((c + 0.5) / (N + 0.5 (V + 1))) to
    `base_score`. Documents are first passed through `deduplicate_by_id`. `max_broadcast_words`
    limits the broadcast size and does not affect the result.
    """
    docs = deduplicate_by_id(docs)
    counts = materialize(_count_tokens(select_texts(docs.where(train_filter))), "words")
    freq_bucket = F.floor(4 * F.log2("count")).alias("level")
    histogram = counts.groupBy(freq_bucket).agg(
        F.count("*").alias("words"), F.sum("count").alias("tokens")
    )
    vocab_size = 0
    total_tokens = 0
    max_rare_bucket = -1
    for row in sorted(histogram.collect(), reverse=True):
        vocab_size = vocab_size + row["words"]
        total_tokens = total_tokens + row["tokens"]
        if vocab_size > max_broadcast_words:
            max_rare_bucket = max(max_rare_bucket, row["level"])

    partial_scores = materialize(
        _score_frequent_words(
            select_texts(docs), counts.where(freq_bucket > max_rare_bucket)
        ),
        "looked-up",
    )
    rare_scores = (
        partial_scores.select("doc_id", F.explode("others").alias("word"))
        .join(counts.where(freq_bucket <= max_rare_bucket), "word")
        .groupBy("doc_id")
        .agg(F.count("*"), F.sum(F.log10(1 + F.col("count") / SMOOTHING)))
        .toDF("doc_id", "rare_known", "rare_gain")
    )
    oov_log_prob = log10(SMOOTHING / (total_tokens + SMOOTHING * (vocab_size + 1)))
    gain = F.col("gain") + F.coalesce("rare_gain", F.lit(0.0))
    return partial_scores.join(rare_scores, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        (F.col("n_tokens") * oov_log_prob + gain).alias("base_score"),
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word hashes and a trailing end-of-text 0 as a flat array with offsets."""
    words = WordSpans(pc.ascii_lower(texts))
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], 0)
    return tokens, words.bounds + np.arange(len(words.bounds))


def _count_tokens(corpus: DataFrame) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        for token_arrays in batched(
            (_hash_tokens(batch["text"])[0] for batch in slice_batches(batches)),
            COUNT_SLICES,
        ):
            words, counts = np.unique(np.concatenate(token_arrays), return_counts=True)
            yield pa.record_batch({"word": words, "count": counts})

    partial_counts = map_batches(
        corpus.select("text"), count_partition, "word long, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _score_frequent_words(corpus: DataFrame, frequent_counts: DataFrame) -> DataFrame:
    """Score each text's frequent words and return its unmatched tokens in `others`."""
    words, counts = (column.to_numpy() for column in frequent_counts.toArrow().columns)
    gains = np.append(np.log10(1 + counts / SMOOTHING), 0)
    cached_lookup = WorkerCachedValue(corpus.sparkSession, (pd.Index(words), gains))

    def score_batch(batch: pa.RecordBatch) -> dict:
        word_index, word_gains = cached_lookup.value
        tokens, offsets = _hash_tokens(batch["text"])
        positions = word_index.get_indexer(tokens)
        known_counts = np.add.reduceat(positions >= 0, offsets[:-1])
        unmatched_offsets = lengths_to_offsets(np.diff(offsets) - known_counts).astype(
            np.int32
        )
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "known": known_counts,
            "gain": np.add.reduceat(word_gains[positions], offsets[:-1]),
            "others": pa.ListArray.from_arrays(
                unmatched_offsets, tokens[positions < 0]
            ),
        }

    schema = "doc_id long, n_tokens long, known long, gain double, others array<long>"
    return map_slices(corpus, score_batch, schema)
