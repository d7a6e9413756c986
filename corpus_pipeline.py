"""Corpus preparation pipeline: turns raw documents into a packing plan for training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns. The first stage drops null and empty texts; the second
drops rows with a null id and deduplicates by id, as described in `orderloom.llm`. When run
standalone, every stage also handles such rows and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from orderloom.llm.near_dedup import drop_near_duplicates
from orderloom.llm.packing import split_into_pieces, digest_ids, pack_pieces
from orderloom.llm.quality_rules import filter_by_policy
from orderloom.llm.queries import read_table
from orderloom.llm.tokenizer import Tokenizer
from orderloom.scratch import drop_materialized, materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy."""
    return filter_by_policy(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by ten or more documents, keeping the first occurrence.

    This retains one copy of a heavily duplicated document. Documents left with no words are
    dropped, and `n_chars`, if present, is recomputed for modified texts.
    """
    deduped_df = apply_bitmaps(docs, build_keep_bitmaps(docs, keep_first=True))
    document = F.col("document")
    is_unchanged = F.col("n_dropped") == 0
    filtered_df = deduped_df.filter(is_unchanged | document["text"].rlike(r"\S"))
    if "n_chars" in docs.columns:
        new_length = F.length(document["text"]).try_cast(
            docs.schema["n_chars"].dataType
        )
        n_chars = F.when(is_unchanged, document["n_chars"]).otherwise(new_length)
        document = document.withField("n_chars", n_chars)
    return filtered_df.select(document.alias("document")).select("document.*")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on 5-word shingles)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by benchmark 13-grams."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks and pack them into sequences of at most 2,048 tokens."""
    return pack_pieces(digest_ids(split_into_pieces(docs, Tokenizer())))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir)
    for stage_index, (name, stage) in enumerate(STAGES):
        result_df = materialize(stage(spark, docs, sf_dir), name)
        if stage_index:
            drop_materialized(docs)
        docs = result_df
    return docs
