"""Join helpers that use size-limited broadcasts to avoid shuffling the corpus where possible."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import with_join_hint
from orderloom.scratch import materialize_with_metrics

FILTER_BLOCKS = 2**20


def broadcast_if_small(
    df: DataFrame, label: str, payload_bytes: Column | int = 0
) -> DataFrame:
    """Materialize `df`, measure its size, and add a broadcast hint if it is small enough.

    Otherwise the join shuffles. Without a hint, Spark would shuffle the corpus before learning the
    size of the other side. `payload_bytes` is the size of a row's variable-length columns.
    """
    total_bytes = F.sum(F.lit(payload_bytes))
    materialized, metrics = materialize_with_metrics(
        df, label, count=F.count("*"), size=total_bytes
    )
    return with_join_hint(materialized, metrics["count"], metrics["size"])


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded` on `doc_id`, leaving its columns unchanged."""
    ids = broadcast_if_small(excluded.select("doc_id"), "unwanted")
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def bloom_prefilter(
    df: DataFrame, lookup: DataFrame, key: str, also: Column | bool = False
) -> DataFrame:
    """Keep rows whose `key` may be in `lookup` or that satisfy `also`, without shuffling `df`.

    Uses a Bloom filter of at most `FILTER_BLOCKS` 64-bit blocks, regardless of the size of `lookup`.
    False positives are possible and increase beyond about ten million keys, so an exact join must
    follow.
    """
    key_hash = F.xxhash64(key)
    block = F.pmod(key_hash, F.lit(FILTER_BLOCKS))
    mask = reduce(
        Column.bitwiseOR,
        (
            F.expr(f"shiftleft(1L, int((xxhash64({key}) >>> {shift}) & 63))")
            for shift in (40, 46, 52)
        ),
    )
    bloom_filter = lookup.groupBy(block.alias("_block")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom_filter), block == F.col("_block"), "left")
    return probed.filter((F.col("_bits").bitwiseAND(mask) == mask) | also).select(
        df.columns
    )
