"""Join helpers for cases where Spark's default strategy falls short.

Adaptive query execution (AQE) splits a skewed join key across tasks, unless the join shares its
partitioning with an aggregation before or after it. `join_summary` and `join_for_grouping`
preserve that skew handling.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.scratch import materialize

BROADCAST_BYTES = 128 * 2**20
# Estimated size of a hash table row with a few numeric columns.
ROW_BYTES = 64


def with_join_hint(
    rows: DataFrame, row_count: int, text_bytes: int | None = 0
) -> DataFrame:
    """Hint a broadcast join if the estimated size fits `BROADCAST_BYTES`, else a sort-merge join."""
    fits_broadcast = row_count * ROW_BYTES + (text_bytes or 0) <= BROADCAST_BYTES
    return rows.hint("broadcast" if fits_broadcast else "merge")


class Lookup:
    """A dimension table whose size is estimated once, for joins with a much larger table.

    A sort-merge join would sort the large table, holding all rows of a hot key in one task. A hash
    join is used instead: broadcast if the dimension fits `BROADCAST_BYTES` and the session allows
    it, otherwise shuffle hash. Sort-merge is the fallback if the shuffle partitions do not fit.
    """

    def __init__(self, rows: DataFrame, key: str):
        string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
        self._bytes = (
            F.octet_length(F.concat_ws("", *string_cols))
            + ROW_BYTES
            + 8 * len(rows.columns)
        )
        size_bytes = rows.agg(F.sum(self._bytes)).first()[0] or 0
        get_conf = rows.sparkSession.conf.get
        self._may_broadcast = not get_conf(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        partitions_fit = size_bytes <= BROADCAST_BYTES * int(
            get_conf("spark.sql.shuffle.partitions")
        )
        self.is_broadcast = self._may_broadcast and size_bytes <= BROADCAST_BYTES
        strategy = (
            "broadcast"
            if self.is_broadcast
            else "shuffle_hash" if partitions_fit else "merge"
        )
        self.rows, self.key = rows.hint(strategy), key

    def join_around(
        self, rows: DataFrame, shuffle: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Join `rows` to the dimension and apply `shuffle`, minimizing the dimension data shuffled.

        If the dimension is too large to broadcast, its most referenced rows are still broadcast
        and joined after the shuffle.
        """
        key = self.key
        if self.is_broadcast:
            return shuffle(rows).join(self.rows, key)
        if not self._may_broadcast:
            return shuffle(rows.join(self.rows, key))
        hot_rows = self._most_used(rows)
        hot_keys = F.broadcast(hot_rows.select(key))
        cold_joined = rows.join(hot_keys, key, "anti").join(self.rows, key)
        shuffled = shuffle(
            cold_joined.unionByName(
                rows.join(hot_keys, key, "semi"), allowMissingColumns=True
            )
        )
        dimension_cols = [name for name in self.rows.columns if name != key]
        hot_lookup = F.broadcast(
            hot_rows.select(key, F.struct(*dimension_cols).alias("_late"))
        )
        coalesced_cols = {
            name: F.coalesce(name, f"_late.{name}") for name in dimension_cols
        }
        return (
            shuffled.join(hot_lookup, key, "left")
            .withColumns(coalesced_cols)
            .drop("_late")
        )

    def _most_used(self, rows: DataFrame) -> DataFrame:
        """Return the dimension rows most often referenced by `rows`, up to `BROADCAST_BYTES`."""
        key_frequencies = rows.groupBy(self.key).agg(
            F.floor(4 * F.log2(F.count("*"))).alias("_level")
        )
        referenced = materialize(key_frequencies.join(self.rows, self.key), "used")
        levels = sorted(
            referenced.groupBy("_level").agg(F.sum(self._bytes)).collect(), reverse=True
        )
        totals = accumulate(size for _, size in levels)
        hot_levels = [
            level
            for (level, _), total in zip(levels, totals)
            if total <= BROADCAST_BYTES
        ]
        return referenced.filter(F.col("_level").isin(hot_levels)).drop("_level")


def join_lookups(rows: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Inner join `rows` to each of `lookups`.

    Broadcast lookups are joined last so that their columns are not shuffled.
    """
    for lookup in sorted(lookups, key=lambda lookup: lookup.is_broadcast):
        rows = rows.join(lookup.rows, lookup.key)
    return rows


def join_summary(
    rows: DataFrame, summary: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a `summary` that was aggregated by the same `key`.

    The summary, one row per key, is rebalanced so that the join does not reuse its partitioning.
    """
    return rows.join(summary.hint("rebalance"), list(key), how)


def join_for_grouping(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe join on a `key` that the result will be grouped by.

    The join key is wrapped in a struct so that Spark does not match it to the grouping columns.
    """
    join_key = F.struct(*key).alias("_key")
    joined = rows.select("*", join_key).join(
        other.select("*", join_key).drop(*key), "_key", how
    )
    return joined.drop("_key")
