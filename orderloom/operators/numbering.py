"""Global row numbers and running totals without a single-partition window.

Rows are sorted into range partitions of about equal size. Each partition is processed on its own
and then shifted by an offset. A hot value in the first sort column simply spans several partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.scratch import materialize_with_metrics

_RANGE = "_range"
_POSITION_COL = "_place"


def add_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, group: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each `group`, sorted by `order_by`, as `output_col`.

    `order_by` must be unique within each group for the numbering to be deterministic.
    """
    partitioned, is_single_partition = _range_partition_and_sort(
        df, [*group, *order_by]
    )
    if is_single_partition and not group:
        return partitioned.withColumn(output_col, F.expr(f"{_POSITION_COL} + 1")).drop(
            _RANGE, _POSITION_COL
        )
    partition_stats = partitioned.groupBy(*group, _RANGE).agg(
        F.count("*").alias("rows"), F.max(_POSITION_COL).alias("last_place")
    )
    running_count = F.sum("rows").over(Window.partitionBy(*group).orderBy(_RANGE))
    # Join on a struct so that null group values match.
    join_key = F.struct(*group, _RANGE).alias("_stretch")
    offsets = partition_stats.select(
        join_key, (running_count - F.col("last_place")).alias("_shift")
    )
    # Without groups there is only one offset per shuffle partition, so broadcasting is always safe.
    joined = partitioned.select("*", join_key).join(
        offsets if group else F.broadcast(offsets), "_stretch"
    )
    return joined.select(
        *df.columns, F.expr(f"{_POSITION_COL} + _shift").alias(output_col)
    )


def add_exclusive_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of `value_col` over preceding rows as `output_col`. `order_by` must be unique."""
    partitioned, is_single_partition = _range_partition_and_sort(df, order_by)
    window = (
        Window.partitionBy(_RANGE)
        .orderBy(_POSITION_COL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.sum(value_col).over(window) - F.col(value_col)
    if is_single_partition:
        return partitioned.select(*df.columns, prefix_sum.alias(output_col))
    partition_totals = partitioned.groupBy(_RANGE).agg(F.sum(value_col).alias("weight"))
    offset = F.sum("weight").over(Window.orderBy(_RANGE)) - F.col("weight")
    joined = partitioned.join(
        partition_totals.select(_RANGE, offset.alias("_start")), _RANGE
    )
    return joined.select(*df.columns, (F.col("_start") + prefix_sum).alias(output_col))


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, bool]:
    """Return the rows with their partition id and position, and whether all are in partition 0.

    Range boundaries are sampled and differ between runs, so the result is materialized to give
    every downstream step and task retry the same ranges.
    """
    partitioned = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            f"spark_partition_id() AS {_RANGE}",
            f"monotonically_increasing_id() AS {_POSITION_COL}",
        )
    )
    materialized, metrics = materialize_with_metrics(
        partitioned, "ranges", last_range=F.max(_RANGE)
    )
    return materialized, not metrics["last_range"]
