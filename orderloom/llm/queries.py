"""Queries that run the corpus operators with standard settings on a data directory.

The directory contains `documents.parquet` (`doc_id`, `text`) and, where needed, `benchmark.parquet`
(`item_id`, `text`) and `labels.parquet` (`doc_id`, `toxic`). Texts and token ids are reported as
digests to keep results small and comparable between runs.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.decontamination import find_contamination
from orderloom.llm.documents import doc_id, deduplicate_by_id, in_fold, text
from orderloom.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from orderloom.llm.lm_scoring import encode_words, score_encoded, train_language_model
from orderloom.llm.near_dedup import SimilarityConfig, find_near_duplicates
from orderloom.llm.packing import split_into_pieces, digest_ids, pack_pieces
from orderloom.llm.quality_classifier import score_quality, train_quality
from orderloom.llm.quality_rules import BASE, apply_policy, build_quality_metrics
from orderloom.llm.sharding import HashTree, assign_shards
from orderloom.llm.token_counts import length_histogram
from orderloom.llm.tokenizer import Tokenizer
from orderloom.llm.toxicity import score_toxicity, train_toxicity
from orderloom.llm.unigram import unigram_scores

SHARDS = 40


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents and summarize the result per document."""
    docs = read_table(spark, data_dir)
    return apply_bitmaps(docs, build_keep_bitmaps(docs)).select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2("document.text", 256).alias("kept_sha256"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a weakly supervised classifier trained on the same corpus."""
    docs = read_table(spark, data_dir)
    return score_quality(docs, train_quality(docs))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in sequences of at most 2,048 tokens."""
    return pack_pieces(
        digest_ids(split_into_pieces(read_table(spark, data_dir), Tokenizer()))
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's log10 probability under unigram and self-attention models (20% holdout)."""
    docs = deduplicate_by_id(read_table(spark, data_dir))
    is_held_out = in_fold(1)
    encoded = encode_words(docs, Tokenizer())
    model = train_language_model(
        replace(encoded, table=encoded.table.filter(~is_held_out))
    )
    scores = unigram_scores(docs, ~is_held_out).join(
        score_encoded(encoded, model), "doc_id"
    )
    metric_cols = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    ]
    return scores.select("doc_id", is_held_out.alias("held_out"), *metric_cols)


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards by id, and report their assignment after adding one shard."""
    doc_stats = read_table(spark, data_dir).select(
        doc_id(),
        (F.octet_length(text()).cast("long") + 16).alias("size"),
        F.crc32(text().cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rebalanced_shard = HashTree.regular(SHARDS + 1).shard_of(F.col("doc_id"))
    return assign_shards(doc_stats, HashTree.regular(SHARDS)).withColumn(
        "grown_shard", rebalanced_shard
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics with pass/fail results for the base and standard policies."""
    metrics = apply_policy(build_quality_metrics(read_table(spark, data_dir)))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = (BASE.violations() != 0).alias("base_failed")
    return metrics.select(
        *leading_cols, base_failed, "kept", *metrics.drop(*leading_cols, "kept").columns
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and the items it matches."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates transitively at 85% Jaccard similarity over three-word shingles."""
    config = SimilarityConfig(shingle_words=3, percent=85)
    return find_near_duplicates(read_table(spark, data_dir), config)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of token lengths, with the corpus size when truncated at each length."""
    return length_histogram(read_table(spark, data_dir), Tokenizer()).drop("subset")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity with a model trained on the labels, holding out 20% of the ids."""
    docs = read_table(spark, data_dir)
    is_held_out = in_fold(0)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )
