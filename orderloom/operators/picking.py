"""Deduplication and ranking by key. Rows are reduced map-side first, so hot keys stay cheap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row by `order_by` for each `key`, with any `aggregates` of the group."""
    return _deduplicate_by_key("min_by", df, key, order_by, aggregates)


def keep_last(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row by `order_by` for each `key`, with any `aggregates` of the group."""
    return _deduplicate_by_key("max_by", df, key, order_by, aggregates)


def rank_within_group(
    df: DataFrame, group: Sequence[str], measure: str, best: int | None = None
) -> DataFrame:
    """Add `rank` within each `group`, ordered by `measure` descending.

    If `best` is set, keep only ranks up to it, including ties. Spark then prunes the other rows
    before the shuffle, so no task receives a whole group.
    """
    ranked = df.withColumn(
        "rank", F.rank().over(Window.partitionBy(*group).orderBy(F.desc(measure)))
    )
    if best is not None:
        ranked = ranked.filter(F.col("rank") <= best)
    return ranked.withColumn("rank", F.col("rank").cast("bigint"))


def _deduplicate_by_key(
    agg_func: str,
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in key]
    selected_row = F.expr(
        f"{agg_func}({_struct_expr(value_cols)}, {_struct_expr(order_by)}) AS _kept"
    )
    return (
        df.groupBy(*key)
        .agg(selected_row, *aggregates)
        .select("*", "_kept.*")
        .drop("_kept")
    )


def _struct_expr(columns: Sequence[str]) -> str:
    return "struct(" + ", ".join(f"`{column}`" for column in columns) + ")"
