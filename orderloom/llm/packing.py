"""Pack documents into training sequences using hierarchical best-fit bin packing.

Based on Ding et al., "Fewer truncations improve language modeling" (2024). Groups of bounded size
are packed with best-fit decreasing. Nearly full bins are final. Underfull bins become the items of
the next round, which merges several groups, until one group is left. Only lengths are shuffled.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    WorkerCachedValue,
    lengths_to_offsets,
    map_slices,
    pack_binary,
    ranges_to_indices,
)
from orderloom.llm.documents import deduplicate_by_id, select_texts
from orderloom.llm.tokenizer import ENCODE_BYTES, Tokenizer
from orderloom.operators.partitioning import repartition_by_key
from orderloom.scratch import materialize, materialize_with_metrics

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = (
    "group long, item long, doc_id long, bin long, offset long, passed_on long"
)


def split_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, context: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it only if it exceeds `context` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset), `length`, and `ids` as 32-bit
    little-endian integers. Only a document's first piece can be shorter than `context`. A null or
    empty text yields one single-token piece. The input is first deduplicated with `deduplicate_by_id`.
    """
    cached_tokenizer = WorkerCachedValue(docs.sparkSession, tokenizer)

    def split_batch(batch: pa.RecordBatch) -> dict:
        ids, offsets = cached_tokenizer.value.encode(batch["text"])
        extra_pieces, remainder = np.divmod(np.diff(offsets), context)
        piece_index = ranges_to_indices(np.zeros_like(extra_pieces), extra_pieces + 1)
        first_length = np.repeat(remainder + 1, extra_pieces + 1)
        length = np.where(piece_index == 0, first_length, context)
        return {
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), extra_pieces + 1),
            "piece": piece_index.astype(np.int32),
            "start": first_length + piece_index * context - length,
            "length": length,
            "ids": pack_binary(
                np.insert(ids, offsets[1:], eos_id), lengths_to_offsets(length)
            ),
        }

    return map_slices(
        select_texts(deduplicate_by_id(docs)),
        split_batch,
        _PIECES_SCHEMA,
        size=ENCODE_BYTES,
    )


def digest_ids(pieces: DataFrame) -> DataFrame:
    """Replace `ids` with the checksum `ids_crc32`, for consumers that tokenize the text themselves."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def pack_pieces(
    pieces: DataFrame,
    context: int = 2048,
    group_items: int = 20_000,
    fan_in: int = 8,
    nearly_full: float = 0.99,
) -> DataFrame:
    """Assign each row from `split_into_pieces` a `sequence_id` and a contiguous `offset` within it.

    Only `doc_id` and `length` are read, so `ids` may be dropped or checksummed first. Ties break by
    lowest id, so sequence contents do not depend on partitioning, although `sequence_id` does.
    To keep each task at about `group_items` items per round, a group carries over only its
    `group_items / fan_in` emptiest underfull bins and finalizes the rest as they are.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    indexed = pieces.select(F.struct("*").alias("row"), F.monotonically_increasing_id())
    length = F.col("row.length")
    metric_exprs = {"short": F.count_if(length < context), "top": F.max(length)}
    materialized, metrics = materialize_with_metrics(
        indexed.toDF("row", "item"), "pieces", **metric_exprs
    )
    if (metrics["top"] or 0) > context:
        raise ValueError(
            f"a piece of {metrics['top']} tokens does not fit a context of {context}"
        )

    def pack_group(items: pa.Table) -> pa.Table:
        return _pack_group(
            items, context, nearly_full * context, max(1, group_items // fan_in)
        )

    num_groups = max(1, -(-metrics["short"] // group_items))
    group = F.pmod(F.xxhash64("row.doc_id"), F.lit(num_groups)).alias("group")
    items = materialized.filter(length < context).select(
        group, "item", "row.doc_id", "row.length"
    )
    rounds = []
    while True:
        packed = (
            repartition_by_key(items, "group")
            .groupBy("group")
            .applyInArrow(pack_group, _PLACEMENT_SCHEMA)
        )
        rounds.append(materialize(packed, "bins"))
        if num_groups == 1:
            break
        num_groups = -(-num_groups // fan_in)
        items = (
            rounds[-1]
            .filter("passed_on > 0")
            .selectExpr(
                f"group % {num_groups} AS group",
                "item",
                "doc_id",
                "passed_on AS length",
            )
        )

    with_placements = materialized.join(_resolve_placements(rounds), "item", "left")
    row = F.col("row").withField("sequence_id", F.coalesce("bin", "item"))
    row = row.withField("offset", F.coalesce("offset", F.lit(0)))
    return with_placements.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and the ordered `doc_ids` and `lengths` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item to the fullest bin it fits. Return bin ids (first item's index) and offsets.

    Bit r of `space_mask` is set if some bin has r free slots, so the search is a bit shift.
    """
    bins_by_space: dict[int, list[int]] = defaultdict(list)
    space_mask, bin_ids, offsets = 0, [], []
    for item, length in enumerate(lengths):
        if fit_mask := space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_space[free_space - length].append(bin_id)
        space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def _pack_group(
    items: pa.Table, capacity: int, fill_threshold: float, max_carryover: int
) -> pa.Table:
    """Pack one group. A bin's first item supplies its id and, if carried over, its size in `passed_on`."""
    items = items.sort_by([("length", "descending"), ("doc_id", "ascending")])
    lengths = items["length"].to_numpy()
    bin_ids, offsets = best_fit(lengths.tolist(), capacity)
    bin_sizes = np.bincount(bin_ids, lengths, len(lengths)).astype(np.int64)
    underfull = np.flatnonzero((bin_sizes > 0) & (bin_sizes < fill_threshold))
    carryover_bins = underfull[
        np.argsort(bin_sizes[underfull], kind="stable")[:max_carryover]
    ]
    carryover_sizes = np.zeros_like(bin_sizes)
    carryover_sizes[carryover_bins] = bin_sizes[carryover_bins]
    placements = {
        "bin": items["item"].take(bin_ids),
        "offset": offsets,
        "passed_on": carryover_sizes,
    }
    return pa.table(
        {name: items[name] for name in ("group", "item", "doc_id")} | placements
    )


def _resolve_placements(rounds: list[DataFrame]) -> DataFrame:
    """Resolve each first-round item's final bin and offset across all packing rounds."""
    placements = rounds[-1].select("item", "bin", "offset")
    for prev_round in reversed(rounds[:-1]):
        placements = prev_round.join(
            placements.toDF("bin", "outer_bin", "shift"), "bin", "left"
        ).selectExpr(
            "item",
            "coalesce(outer_bin, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )
    return placements
