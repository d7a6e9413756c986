"""Approximate dashboard metrics from sketches that use fixed memory per group and merge across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import quarter_start, year_number
from orderloom.functions.money import to_report_amount
from orderloom.model import SalesModel
from orderloom.scratch import materialize_with_metrics

# 2^14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def customer_sketches(model: SalesModel) -> DataFrame:
    """Return the line count and a mergeable HLL `sketch` of buyers per country and quarter."""
    line_counts = model.lines.groupBy(
        "customer_id", quarter_start("order_date")
    ).count()
    return (
        line_counts.join(model.customers, "customer_id")
        .groupBy("country_id", "quarter_start")
        .agg(
            F.sum("count").alias("order_lines"),
            F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"),
        )
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per country and quarter; all-time rows have a null `quarter_start`."""
    key_columns = ["country_id", "quarter_start"]
    return sketches.groupingSets([key_columns, ["country_id"]], *key_columns).agg(
        F.sum("order_lines").alias("order_lines"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_customers"),
    )


def line_amount_quantiles(model: SalesModel) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of line amounts per category and year."""
    quantiles = F.percentile_approx(
        to_report_amount("amount"), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    year = year_number("order_date").alias("order_year")
    return (
        model.priced_lines.groupBy("product_category_id", year)
        .agg(F.count("*").alias("order_lines"), quantiles.alias("quantiles"))
        .withColumns(
            {name: F.get("quantiles", index) for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )


def best_sellers(lines: DataFrame, support_denominator: int = 200) -> DataFrame:
    """Return line counts for products on at least 1 / `support_denominator` of all order lines.

    The lines are scanned once, with partial aggregation before the shuffle. Counts are exact.
    """
    counts = lines.groupBy("product_id").agg(F.count("*").alias("estimated_lines"))
    counts, metrics = materialize_with_metrics(
        counts, "product-lines", lines=F.sum("estimated_lines")
    )
    counts_with_total = counts.withColumn(
        "all_lines", F.lit(metrics["lines"]).cast("bigint")
    )
    return counts_with_total.filter(
        f"estimated_lines * {support_denominator} >= all_lines"
    )
