"""Sort-based deduplication of lines that appear in many documents.

Only a 128-bit hash, the document id and the line number are sorted. Rows are range-partitioned by
hash and document id, so a very common line is spread across many tasks. Each task streams through
its partition and resolves every hash except the first and last, which may continue in an adjacent
partition. For those two it defers only the first few documents, which is enough to resolve them in
a second pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.evaluation import evaluate_once
from orderloom.llm.documents import (
    WHITE_SPACE,
    doc_id,
    deduplicate_by_id,
    lower_ascii,
    run_boundaries,
    text,
)
from orderloom.llm.joins import broadcast_if_small
from orderloom.scratch import materialize

_HASH_COLUMNS = ["high", "low"]
_SCAN_SCHEMA = "high long, low long, doc_id long, line int, settled boolean"


def build_keep_bitmaps(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Return `doc_id`, `n_dropped` and `keep_runs` for each document with lines to drop.

    Text is split on line feeds, and lines are compared after ASCII trimming and lowercasing. A line
    found in at least `min_documents` documents is dropped everywhere; `keep_first` preserves its
    first occurrence in the document with the lowest id. Blank lines, including null and empty
    texts, are always kept. Documents go through `deduplicate_by_id`.

    `keep_runs` is the run-length encoded keep bitmap: alternating counts of kept and dropped lines.
    Lines after the last run are kept, as are all lines of documents absent from the result.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be at least 1")
    # Materialize first so that sampling the range boundaries does not scan the corpus again.
    sorted_hashes = (
        materialize(_line_hashes(deduplicate_by_id(docs)), "lines")
        .repartitionByRange(*_HASH_COLUMNS, "doc_id")
        .sortWithinPartitions(*_HASH_COLUMNS, "doc_id", "line")
    )
    scan = partial(_scan_range, min_documents=min_documents, keep_first=keep_first)
    scanned = materialize(sorted_hashes.mapInArrow(scan, _SCAN_SCHEMA), "verdicts")
    boundary_drops = _resolve_range_boundaries(
        scanned.filter("NOT settled"), min_documents, keep_first
    )
    dropped = (
        scanned.filter("settled").select("doc_id", "line").unionByName(boundary_drops)
    )
    dropped_by_doc = dropped.groupBy("doc_id").agg(
        F.collect_list("line").alias("lines")
    )
    boundaries = F.col("borders")
    runs = F.transform(
        boundaries, lambda end, i: end - F.coalesce(F.get(boundaries, i - 1), F.lit(0))
    )
    return dropped_by_doc.withColumn(
        "borders", evaluate_once(run_boundaries(F.col("lines")))
    ).select(
        "doc_id",
        F.size("lines").cast("long").alias("n_dropped"),
        runs.alias("keep_runs"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Deduplicate documents by id and filter their lines using `bitmaps`.

    Returns `n_lines` (before filtering), `n_dropped` and `document`, a struct of the input columns
    whose text contains only the kept lines.
    """
    deduped = deduplicate_by_id(docs).select(
        doc_id(), text().alias("text"), F.struct("*").alias("document")
    )
    runs = F.col("keep_runs")
    joined = deduped.join(
        broadcast_if_small(bitmaps, "bitmaps", 4 * F.size(runs)), "doc_id", "left"
    )
    lines = F.split("text", "\n")
    filtered_text = F.when(runs.isNull(), F.col("text")).otherwise(
        _kept_text(lines, runs)
    )
    return joined.select(
        F.col("document").withField("text", filtered_text).alias("document"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
    )


def _line_hashes(docs: DataFrame) -> DataFrame:
    lines = docs.select(
        doc_id(), F.posexplode(F.split(text(), "\n")).alias("line", "content")
    )
    stripped = F.btrim("content", F.lit(WHITE_SPACE))
    keyed = lines.filter(stripped != "").withColumn("key", lower_ascii(stripped))
    high = F.xxhash64("key")
    low = F.xxhash64(F.lit(1), "key")
    return keyed.select(high.alias("high"), low.alias("low"), "doc_id", "line")


def _scan_range(
    batches: Iterator[pa.RecordBatch], min_documents: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Scan a sorted partition, yielding lines to drop and unresolved lines at its boundaries.

    Only lines from the current hash's first `min_documents` documents are buffered between batches.
    """
    pending, first_hash = None, None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        high, low, doc_ids = (
            rows[name].to_numpy() for name in (*_HASH_COLUMNS, "doc_id")
        )
        first_hash = first_hash or (high[0], low[0])
        first_in_group = np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])]
        first_in_document = first_in_group | np.r_[True, doc_ids[1:] != doc_ids[:-1]]
        group_ids = np.cumsum(first_in_group) - 1
        group_starts = np.flatnonzero(first_in_group)
        cumulative_docs = np.cumsum(first_in_document)
        past_threshold = (
            cumulative_docs - cumulative_docs[group_starts][group_ids] >= min_documents
        )
        is_frequent = (
            np.add.reduceat(first_in_document, group_starts)[group_ids] >= min_documents
        )
        is_pending = (group_ids == group_ids[-1]) & ~past_threshold
        is_unresolved = (
            (high == first_hash[0])
            & (low == first_hash[1])
            & ~past_threshold
            & ~is_pending
        )
        should_drop = (
            is_frequent & ~is_pending & ~is_unresolved & ~(first_in_group & keep_first)
        )
        yield _with_settled_flag(rows.filter(should_drop), True)
        yield _with_settled_flag(rows.filter(is_unresolved), False)
        pending = rows.filter(is_pending)
    if pending is not None:
        yield _with_settled_flag(pending, False)


def _with_settled_flag(batch: pa.RecordBatch, settled: bool) -> pa.RecordBatch:
    return batch.append_column("settled", pa.repeat(settled, len(batch)))


def _resolve_range_boundaries(
    lines: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the lines to drop among those left unresolved at partition boundaries.

    Each partition contributes at most `min_documents` documents per hash.
    """
    hash_window = Window.partitionBy(*_HASH_COLUMNS)
    ranked = lines.select(
        "*",
        F.dense_rank().over(hash_window.orderBy("doc_id")).alias("document"),
        F.row_number().over(hash_window.orderBy("doc_id", "line")).alias("occurrence"),
    ).withColumn("documents", F.max("document").over(hash_window))
    should_drop = (F.col("documents") >= min_documents) & (
        F.col("occurrence") > int(keep_first)
    )
    return ranked.filter(should_drop).select("doc_id", "line")


def _kept_text(lines: Column, runs: Column) -> Column:
    mask = F.flatten(
        F.transform(runs, lambda length, i: F.array_repeat(i % 2 == 0, length))
    )
    masked = F.zip_with(
        lines, mask, lambda line, keep: F.when(F.coalesce(keep, F.lit(True)), line)
    )
    return F.concat_ws("\n", masked)
