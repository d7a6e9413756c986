"""Gaps between each customer's consecutive order dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_gaps(lines: DataFrame) -> DataFrame:
    """Return `previous_order_date` and `gap_days` for each customer and order date.

    Both are null on a customer's first date, unless it has several lines, which are 0 days apart.
    Lines are aggregated by date before the window, so each window partition is bounded by the
    number of calendar days regardless of order volume.
    """
    daily_counts = lines.groupBy("customer_id", "order_date").agg(
        F.count("*").alias("lines")
    )
    lagged_date = F.lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    previous_date = F.coalesce(lagged_date, F.expr("IF(lines > 1, order_date, NULL)"))
    return daily_counts.withColumn("previous_order_date", previous_date).selectExpr(
        "customer_id",
        "previous_order_date",
        "order_date",
        "bigint(datediff(order_date, previous_order_date)) AS gap_days",
    )


def longest_gaps(lines: DataFrame) -> DataFrame:
    """Return the longest gap (earliest on ties) for each customer with at least two lines."""
    window = Window.partitionBy("customer_id").orderBy(F.desc("gap_days"), "order_date")
    gaps = order_gaps(lines).filter("gap_days IS NOT NULL")
    ranked = gaps.withColumn("place", F.row_number().over(window))
    return ranked.filter("place = 1").drop("place")
