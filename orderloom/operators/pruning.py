"""Data skipping on sorted tables using id range predicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 128


def prune_by_key_ranges(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Filter `df` to a few ranges covering every id in `keys`. An exact join must follow.

    Unlike a join, the ranges are pushed down to the Parquet scan, which skips files and pages by
    their min/max statistics. They are as tight as `MAX_RANGES` allows: one per id for few ids, and
    one per cluster for many.
    """
    shifts = keys.selectExpr(column, "explode(sequence(0, 60, 4)) AS shift")
    counts = shifts.groupBy("shift").agg(
        F.approx_count_distinct(F.expr(f"{column} >> shift"))
    )
    shift = min(
        (shift for shift, count in counts.collect() if count <= MAX_RANGES), default=0
    )
    clusters = keys.dropna(subset=column).groupBy(F.shiftright(column, shift))
    bounds = clusters.agg(F.min(column), F.max(column)).collect()
    predicates = (
        f"{column} >= {low}L AND {column} <= {high}L" for _, low, high in bounds
    )
    return df.filter(" OR ".join(predicates) or "false")
