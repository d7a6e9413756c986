"""Partitioning for rows that are small but expensive to process."""

from __future__ import annotations

from pyspark.sql import DataFrame


def repartition_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Repartition `df` by `key` into the configured number of shuffle partitions.

    Adaptive query execution coalesces partitions by their size in bytes. An explicit partition
    count prevents that, which preserves parallelism for rows that are about to fan out.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )
