"""Near-duplicate detection using a chosen-path similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018).

1. Compute MinHash signatures and deduplicate documents with identical shingle sets.
2. In each of several trees, split nodes on a few signature tokens selected by the node's path,
   until the node is small or most of its documents are similar. Only ids and signatures are shuffled.
3. Compare signatures pairwise within small nodes. Merge candidates that share an anchor document
   in any tree into a neighbourhood, so each shingle set is shuffled about once, not once per tree.
4. Verify each neighbourhood by exact Jaccard similarity, in blocks of bounded size. A few pivots
   connect the blocks, and only documents outside the largest component are compared with all blocks.
   Each block emits a spanning forest, so a large duplicate cluster takes roughly linear work.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b
from itertools import count
from math import comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.evaluation import evaluate_once
from orderloom.llm import shingles as sets
from orderloom.llm.batches import map_slices, pack_binary, unpack_binary
from orderloom.llm.documents import deduplicate_by_id, select_texts
from orderloom.llm.joins import broadcast_if_small, exclude_ids
from orderloom.llm.shingles import SIGNATURE_TOKENS, TOKEN_TYPE
from orderloom.operators.combine import union_all
from orderloom.operators.components import connected_components
from orderloom.operators.joins import join_for_grouping, join_summary, with_join_hint
from orderloom.operators.partitioning import repartition_by_key
from orderloom.scratch import materialize, materialize_with_metrics

BRANCHES = 2
LEVELS_PER_PASS = 2
PLANNED_DEPTH = 1 + LEVELS_PER_PASS
BLOCK_SHINGLES = 1_000_000

_MEMBERSHIP_SCHEMA = "anchor long, doc_id long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle sets have at least `percent` Jaccard similarity.

    `recall` is the probability of finding a pair exactly at the threshold at `PLANNED_DEPTH`; it is
    higher for closer pairs and shallower nodes. Nodes up to `node_size` are compared pairwise.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.9999
    node_size: int = 256

    def __post_init__(self) -> None:
        if not (50 <= self.percent <= 100 and 0 < self.recall < 1):
            raise ValueError(
                "percent must be from 50 to 100, and recall between 0 and 1"
            )
        if self.shingle_words < 1 or self.node_size < 2:
            raise ValueError("a shingle needs a word, and a node two documents")

    @property
    def branch_tokens(self) -> int:
        """Tokens per branch, chosen so a matching pair shares more than one branch on average."""
        return max(1, int(log(0.6) / log(min(self.percent, 95) / 100)))

    @property
    def least_agreement(self) -> int:
        """Minimum matching tokens for a candidate pair. Uses half of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 2)
        )

    @property
    def trees(self) -> int:
        """Minimum number of trees to stay within the other half of the false-negative budget."""
        collision_probs = np.linspace(0, 1, SIGNATURE_TOKENS + 1) ** self.branch_tokens
        tree_recall, match_pmf = np.ones_like(collision_probs), self._agreement_odds()
        for _ in range(PLANNED_DEPTH):
            tree_recall = 1 - (1 - collision_probs * tree_recall) ** BRANCHES
        return next(
            n
            for n in count(1)
            if match_pmf @ (1 - tree_recall) ** n <= (1 - self.recall) / 2
        )

    def _agreement_odds(self) -> np.ndarray:
        n, p = SIGNATURE_TOKENS, self.percent / 100
        return np.array([comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)])


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    `component_id` is the lowest id in the connected component, and that document is `kept`. Every
    edge is verified on full shingle sets. Null and wordless texts never match, even with each other.
    The input is first deduplicated with `deduplicate_by_id`.
    """
    corpus = select_texts(deduplicate_by_id(docs))
    sketches = materialize(_compute_sketches(corpus, config.shingle_words), "sketches")
    non_empty = sketches.filter("n_shingles > 0")
    exact_duplicates = broadcast_if_small(_find_exact_duplicates(non_empty), "copies")
    signatures = non_empty.join(exact_duplicates, "doc_id", "left_anti").select(
        "doc_id", "signature"
    )
    candidates = _build_neighbourhoods(_build_leaves(signatures, config), config)
    edges = _find_links(candidates.join(sketches, "doc_id"), corpus, config)
    components = connected_components(edges)
    min_ids = components.groupBy("component").agg(F.min("node").alias("lowest"))
    labelled_components = join_summary(components, min_ids, ["component"])
    component_id = F.coalesce("lowest", "node")
    return (
        sketches.join(exact_duplicates, "doc_id", "left")
        .withColumn("node", F.coalesce("original", "doc_id"))
        .join(labelled_components, "node", "left")
        .select("doc_id", "n_shingles", component_id.alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate by id, then keep one document per component found by `find_near_duplicates`."""
    return exclude_ids(
        deduplicate_by_id(docs), find_near_duplicates(docs, config).filter("NOT kept")
    )


def _compute_sketches(corpus: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingles, offsets = sets.shingle_sets(batch["text"], shingle_words)
        doc_sets = np.split(shingles, offsets[1:-1])
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "digest": pa.array(
                [blake2b(doc_set, digest_size=16).digest() for doc_set in doc_sets]
            ),
            "signature": pa.array(
                [row.tobytes() for row in sets.minhash_signatures(shingles, offsets)]
            ),
        }

    schema = "doc_id long, n_shingles long, digest binary, signature binary"
    return map_slices(corpus, sketch_batch, schema)


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each exact duplicate to its `original`, the lowest id with the same shingle set."""
    groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*")
    )
    originals = groups.toDF("digest", "original", "size").filter("size > 1")
    duplicates = join_summary(sketches, originals, ["digest"]).filter(
        "doc_id != original"
    )
    return duplicates.select("doc_id", "original")


def _build_leaves(signatures: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the ids and signatures in every leaf `node` with at least two documents."""
    is_large = F.col("size") > config.node_size
    tree_id = F.explode(F.sequence(F.lit(1), F.lit(config.trees)))
    children = _branch(
        signatures.withColumn("node", tree_id), config.branch_tokens, levels=1
    )
    # Most documents land in singleton nodes after the first split, so shuffle only ids here.
    members = _filter_shared_nodes(children.drop("signature"), is_large).join(
        signatures, "doc_id"
    )
    leaves = []
    while True:
        level, metrics = materialize_with_metrics(
            members, "level", large=F.count_if(is_large)
        )
        leaves.append(level.filter(~is_large))
        if not metrics["large"]:
            return union_all(leaves)
        large_nodes, metrics = materialize_with_metrics(
            _split_off_cores(level.filter(is_large), config),
            "large",
            on=F.count_if("goes_on"),
        )
        leaves.append(large_nodes.filter("in_leaf").select(level.columns))
        if not metrics["on"]:
            return union_all(leaves)
        children = _branch(
            large_nodes.filter("goes_on"), config.branch_tokens, LEVELS_PER_PASS
        )
        members = _filter_shared_nodes(children, is_large)


def _branch(members: DataFrame, num_tokens: int, levels: int) -> DataFrame:
    """Assign each document to one child node per branch by hashing the selected signature tokens."""

    def hash_child_node(node: Column, branch: Column) -> Column:
        positions = (
            F.pmod(F.hash(node, branch, F.lit(n)), SIGNATURE_TOKENS)
            for n in range(num_tokens)
        )
        return F.xxhash64(
            node, branch, *(_token(F.col("signature"), pos) for pos in positions)
        )

    paths = members.withColumn("path", F.explode(F.lit(list(range(BRANCHES**levels)))))
    for level in range(levels):
        branch = F.expr(f"path DIV {BRANCHES**level} % {BRANCHES}")
        paths = paths.withColumn("node", hash_child_node(F.col("node"), branch))
    return paths.select("node", "doc_id", "signature")


def _filter_shared_nodes(members: DataFrame, is_large: Column) -> DataFrame:
    """Drop singleton nodes and deduplicate small nodes that have identical members."""
    node_stats = members.groupBy("node").agg(
        F.count("*").alias("size"),
        F.min("doc_id").alias("anchor"),
        F.min(F.xxhash64("node", "doc_id")).alias("pivot_hash"),
        F.bit_xor(F.xxhash64("doc_id")).alias("content"),
    )
    dedup_window = Window.partitionBy("anchor", "content").orderBy("node")
    ranked = node_stats.filter("size > 1").withColumn(
        "twin", F.row_number().over(dedup_window)
    )
    return members.join(ranked.filter(is_large | (F.col("twin") == 1)), "node")


def _split_off_cores(large_nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Flag which members of large nodes join a leaf (`in_leaf`) and which split further (`goes_on`).

    A node's core is the set of members similar to a random pivot. If the core is most of the node,
    branching would only replicate it. It becomes a leaf instead, along with every member that could
    match a core member by the triangle inequality, and only non-core members are split further.
    """
    is_pivot = F.xxhash64("node", "doc_id") == F.col("pivot_hash")
    pivots = large_nodes.filter(is_pivot).selectExpr("node", "signature AS pivot")
    matches = F.filter(
        F.sequence(F.lit(0), F.lit(SIGNATURE_TOKENS - 1)),
        lambda pos: _token(F.col("signature"), pos) == _token(F.col("pivot"), pos),
    )
    with_pivot = join_for_grouping(large_nodes, pivots, ["node"], "inner")
    with_distance = with_pivot.withColumn(
        "distance", evaluate_once(SIGNATURE_TOKENS - F.size(matches))
    )
    distance = F.col("distance")
    radius = SIGNATURE_TOKENS - config.least_agreement
    counts = with_distance.groupBy("node").agg(
        F.count_if(distance > radius).alias("outside")
    )
    needs_split = F.col("outside") > config.node_size
    has_core = 2 * F.col("outside") < F.col("size")
    return join_summary(with_distance, counts, ["node"]).select(
        *large_nodes.columns,
        (~needs_split | (has_core & (distance <= 2 * radius))).alias("in_leaf"),
        (needs_split & (~has_core | (distance > radius))).alias("goes_on"),
    )


def _token(signature: Column, position: Column) -> Column:
    return F.substring(
        signature, position * TOKEN_TYPE.itemsize + 1, TOKEN_TYPE.itemsize
    )


def _build_neighbourhoods(leaves: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Group candidates by `anchor`. Similar documents in the same leaf share an anchor."""
    min_matches = config.least_agreement

    def find_candidates(leaf: pa.Table) -> pa.Table:
        leaf = leaf.sort_by("doc_id")
        ids = leaf["doc_id"].to_numpy()
        tokens = unpack_binary(leaf["signature"].combine_chunks(), TOKEN_TYPE)[
            0
        ].reshape(len(ids), -1)
        roots = sets.label_components(
            sets.count_signature_matches(tokens) >= min_matches
        )
        has_match = np.bincount(roots)[roots] > 1
        return pa.table({"anchor": ids[roots[has_match]], "doc_id": ids[has_match]})

    is_small = F.col("size") <= config.node_size
    small_leaves = leaves.filter(is_small).select("node", "doc_id", "signature")
    candidates = (
        repartition_by_key(small_leaves, "node")
        .groupBy("node")
        .applyInArrow(find_candidates, _MEMBERSHIP_SCHEMA)
    )
    large_leaves = leaves.filter(~is_small).select("anchor", "doc_id")
    groups = materialize(candidates.unionByName(large_leaves), "groups")
    min_anchors = groups.groupBy("doc_id").agg(F.min("anchor")).toDF("anchor", "home")
    merged = join_summary(groups, min_anchors, ["anchor"], "left")
    return merged.select(
        F.coalesce("home", "anchor").alias("anchor"), "doc_id"
    ).distinct()


def _find_links(
    candidates: DataFrame, corpus: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges (id pairs) that span every connected component within each neighbourhood."""
    blocks = _assign_blocks(candidates, config.node_size)
    members, metrics = materialize_with_metrics(
        blocks, "blocks", most=F.max("blocks"), count=F.count("*")
    )
    candidate_docs = corpus.join(
        with_join_hint(members.select("doc_id"), metrics["count"]),
        "doc_id",
        "left_semi",
    )
    shingle_sets = materialize(
        _compute_shingle_sets(candidate_docs, config.shingle_words), "sets"
    )
    num_pivots = F.least(F.lit(8), F.col("size") / F.col("blocks"))
    is_pivot = F.pmod(F.xxhash64("anchor", "doc_id"), F.col("size")) < num_pivots
    cells = members.withColumn("is_pivot", is_pivot).withColumn(
        "cell",
        F.explode(
            F.when(F.col("is_pivot"), _index_range("blocks")).otherwise(
                F.array("block")
            )
        ),
    )
    forests = [_compare_within_cells(cells, shingle_sets, config.percent)]
    if (metrics["most"] or 0) > 1:
        cells = _outsider_cells(
            members.filter("blocks > 1"), forests[0], config.node_size
        )
        forests.append(_compare_within_cells(cells, shingle_sets, config.percent))
    return union_all(forests).select("doc_id", "root")


def _compute_shingle_sets(corpus: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> dict:
        shingles, offsets = sets.shingle_sets(batch["text"], shingle_words)
        sizes = np.diff(offsets)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sizes,
            "shingles": pack_binary(shingles, offsets),
        }

    return map_slices(
        corpus, shingle_batch, "doc_id long, n_shingles long, shingles binary"
    )


def _assign_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each anchor's `size` documents into enough `blocks` to fit in task memory."""
    required_blocks = F.greatest(
        F.count("*") / block_size, F.sum("n_shingles") / BLOCK_SHINGLES
    )
    totals = members.groupBy("anchor").agg(
        F.count("*").alias("size"),
        F.least(F.ceil(required_blocks), F.count("*")).alias("blocks"),
    )
    with_totals = join_summary(
        members.select("anchor", "doc_id", "n_shingles"), totals, ["anchor"]
    )
    return with_totals.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    )


def _outsider_cells(
    members: DataFrame, forest: DataFrame, block_size: int
) -> DataFrame:
    """Build cells pairing documents outside an anchor's largest component with all of its blocks."""
    component_sizes = forest.groupBy("anchor", "root").count()
    largest = component_sizes.groupBy("anchor").agg(
        F.max(F.struct("count", "root")).alias("top")
    )
    largest_members = join_for_grouping(
        forest, largest.select("anchor", "top.root"), ["anchor", "root"], "left_semi"
    )
    remaining = members.join(largest_members, ["anchor", "doc_id"], "left_anti")
    remaining_blocks = materialize(_assign_blocks(remaining, block_size), "outsiders")

    def replicate_across_blocks(
        df: DataFrame, other_df: DataFrame, *cell_cols: str
    ) -> DataFrame:
        block_counts = other_df.select(
            "anchor", F.col("blocks").alias("others")
        ).distinct()
        with_counts = join_summary(df, block_counts, ["anchor"])
        exploded = with_counts.withColumn("other", F.explode(_index_range("others")))
        return exploded.select("anchor", "doc_id", F.xxhash64(*cell_cols).alias("cell"))

    cells = replicate_across_blocks(remaining_blocks, members, "block", "other")
    cells = cells.unionByName(
        replicate_across_blocks(members, remaining_blocks, "other", "block")
    )
    return cells.withColumn("is_pivot", F.lit(False))


def _index_range(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _compare_within_cells(
    cells: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return each cell's matched documents with their component `root`, preferring a pivot as root."""

    def compare_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("is_pivot", "descending"), ("doc_id", "ascending")])
        shingles, offsets = unpack_binary(cell["shingles"].combine_chunks(), np.uint64)
        sizes = np.diff(offsets)
        overlap = sets.intersection_sizes(shingles, sizes)
        roots = sets.label_components(
            100 * overlap >= percent * (sizes[:, None] + sizes - overlap)
        )
        forest = cell.select(["anchor", "doc_id"]).append_column(
            "root", cell["doc_id"].take(roots)
        )
        return forest.filter(np.bincount(roots)[roots] > 1)

    with_shingles = cells.select("anchor", "cell", "doc_id", "is_pivot").join(
        shingle_sets, "doc_id"
    )
    grouped = repartition_by_key(with_shingles, "anchor", "cell").groupBy(
        "anchor", "cell"
    )
    return materialize(
        grouped.applyInArrow(compare_cell, f"{_MEMBERSHIP_SCHEMA}, root long"), "forest"
    )
