"""Token counts from an exact histogram of document lengths.

The corpus is tokenized once. Totals, quantiles and truncation loss at any context limit are then
derived from suffix sums over the histogram, which has one row per distinct length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.batches import WorkerCachedValue, map_slices
from orderloom.llm.documents import text
from orderloom.llm.tokenizer import ENCODE_BYTES, Tokenizer
from orderloom.scratch import materialize

BAND_LENGTHS = 128


def length_histogram(
    docs: DataFrame, tokenizer: Tokenizer, by: str | None = None
) -> DataFrame:
    """Return the `documents` count and suffix sums for each `subset` and `length` in tokens.

    `subset` is the `by` column cast to string, or "all" if omitted. Nulls form their own subset.
    `documents_at_least` and `tokens_at_least` sum over this and all greater lengths, `next_length`
    is the next greater length, and `truncated_tokens` is the subset's token count if truncated to
    this length. `share_at_most` is the cumulative fraction of documents. `total_documents` and
    `total_tokens` are the subset's totals. Duplicate rows are counted; a null text has length 0.
    """
    cached_tokenizer = WorkerCachedValue(docs.sparkSession, tokenizer)

    def count_tokens(batch: pa.RecordBatch) -> dict:
        return {
            "subset": batch["subset"],
            "length": np.diff(cached_tokenizer.value.encode(batch["text"])[1]),
        }

    subset = F.col(by).cast("string") if by else F.lit("all")
    texts = docs.select(subset.alias("subset"), text().alias("text"))
    lengths = map_slices(
        texts, count_tokens, "subset string, length long", size=ENCODE_BYTES
    )
    counts = lengths.groupBy("subset", "length").agg(F.count("*").alias("documents"))
    return _with_suffix_sums(materialize(counts, "lengths"))


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the nearest-rank quantile of `length` for each subset and probability (`share`)."""
    exploded = histogram.withColumn(
        "share", F.explode(F.lit(list(probabilities)).cast("array<double>"))
    )
    rank = F.greatest(
        F.ceil(F.expr("CAST(share AS DECIMAL(10, 9)) * total_documents")), F.lit(1)
    )
    num_shorter = F.col("total_documents") - F.col("documents_at_least")
    contains_rank = rank.between(num_shorter + 1, num_shorter + F.col("documents"))
    return exploded.filter(contains_rank).select("subset", "share", "length")


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `documents_cut`, `tokens_kept` and `tokens_lost` per subset and context `limit`."""
    exploded = histogram.withColumn(
        "limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    limit, length = F.col("limit"), F.col("length")
    truncates_all = (limit < length) & (
        F.col("documents_at_least") == F.col("total_documents")
    )
    is_longest_within_limit = (length <= limit) & F.coalesce(
        limit < F.col("next_length"), F.lit(True)
    )
    num_untruncated = F.when(truncates_all, 0).otherwise(F.col("documents"))
    num_truncated = F.col("documents_at_least") - num_untruncated
    tokens_lost = (
        F.col("tokens_at_least") - num_untruncated * length - num_truncated * limit
    )
    return exploded.filter(truncates_all | is_longest_within_limit).select(
        "subset",
        "limit",
        num_truncated.alias("documents_cut"),
        (F.col("total_tokens") - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )


def _with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Add suffix sums within and across length buckets, so no task holds a subset's histogram."""
    bucket = F.struct("subset", F.expr(f"length DIV {BAND_LENGTHS}").alias("number"))
    bucketed = counts.withColumns(
        {"band": bucket, "tokens": F.expr("length * documents")}
    )
    bucket_totals = bucketed.groupBy("band").agg(
        F.sum("documents").alias("documents"),
        F.sum("tokens").alias("tokens"),
        F.min("length").alias("length"),
    )
    subset_window = Window.partitionBy("band.subset")
    cross_bucket_window = subset_window.orderBy(F.desc("length"))
    bucket_window = Window.partitionBy("band").orderBy(F.desc("length"))
    bucket_offsets = bucket_totals.select(
        "band",
        F.lag("length").over(cross_bucket_window).alias("length_beyond"),
        (F.sum("documents").over(cross_bucket_window) - F.col("documents")).alias(
            "documents_beyond"
        ),
        (F.sum("tokens").over(cross_bucket_window) - F.col("tokens")).alias(
            "tokens_beyond"
        ),
        F.sum("documents").over(subset_window).alias("total_documents"),
        F.sum("tokens").over(subset_window).alias("total_tokens"),
    )

    def suffix_sum(col_name: str) -> Column:
        return (
            F.sum(col_name).over(bucket_window) + F.col(f"{col_name}_beyond")
        ).alias(f"{col_name}_at_least")

    summed = bucketed.join(bucket_offsets, "band").select(
        *counts.columns,
        F.coalesce(F.lag("length").over(bucket_window), "length_beyond").alias(
            "next_length"
        ),
        suffix_sum("documents"),
        suffix_sum("tokens"),
        "total_documents",
        "total_tokens",
    )
    return summed.selectExpr(
        "*",
        "total_tokens - tokens_at_least + length * documents_at_least AS truncated_tokens",
        "(total_documents - documents_at_least + documents) / total_documents AS share_at_most",
    )
