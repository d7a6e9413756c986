"""Product reports: ABC classification and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import line_amount, to_report_amount
from orderloom.model import SalesModel
from orderloom.operators.baskets import Baskets
from orderloom.operators.centrality import basket_pagerank
from orderloom.operators.numbering import add_exclusive_running_total
from orderloom.scratch import materialize_with_metrics

# Upper bound of each class, as a cumulative percentage of sales.
_CLASS_LIMITS = {"A": 80, "B": 95, "C": 100}


def abc_classes(model: SalesModel) -> DataFrame:
    """Classify each product by the cumulative sales share of products with strictly higher sales.

    Products without positive sales get the class `none`. The running total is only used to find
    each class's minimum sales threshold, which also keeps ties in the same class.
    """
    units = model.lines.groupBy("product_id").agg(
        F.sum("quantity_ordered").alias("quantity_ordered")
    )
    totals, metrics = materialize_with_metrics(
        model.products.join(units, "product_id", "left").select(
            "product_id",
            "product_name",
            F.coalesce(line_amount(), F.lit(0)).alias("total"),
        ),
        "product-totals",
        sales=F.expr("sum(greatest(total, 0))"),
    )
    positive_totals = totals.filter("total > 0").select("product_id", "total")
    running_totals = add_exclusive_running_total(
        positive_totals, [F.desc("total"), "product_id"], "total", "before"
    )
    scaled_running_total = F.col("before") * 100
    total_sales = F.lit(metrics["sales"])
    threshold_exprs = [
        F.min(F.when(scaled_running_total < total_sales * limit, F.col("total"))).alias(
            name
        )
        for name, limit in _CLASS_LIMITS.items()
    ]
    thresholds = running_totals.agg(*threshold_exprs).first()
    class_exprs = [
        F.when(F.col("total") >= thresholds[name], name) for name in _CLASS_LIMITS
    ]
    return totals.select(
        "product_id",
        "product_name",
        to_report_amount("total").alias("total_sales"),
        F.coalesce(*class_exprs, F.lit("none")).alias("sales_class"),
    )


def bought_together(lines: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` baskets, with their lift."""
    baskets = _build_daily_baskets(lines)
    pairs = baskets.frequent_pairs(min_baskets)
    for side in "ab":
        counts = baskets.items.selectExpr(f"item AS {side}", f"baskets AS of_{side}")
        pairs = pairs.join(counts, side)
    return pairs.selectExpr(
        "a AS product_a",
        "b AS product_b",
        "shared AS baskets",
        f"double(shared) * {baskets.count} / (double(of_a) * of_b) AS lift",
    )


def affinity_rank(lines: DataFrame) -> DataFrame:
    """Return each product's degree and PageRank in the co-purchase graph."""
    baskets = _build_daily_baskets(lines)
    ranked = baskets.partner_counts().join(basket_pagerank(baskets), "item")
    return ranked.withColumnRenamed("item", "product_id")


def _build_daily_baskets(lines: DataFrame) -> Baskets:
    """Group purchases into one basket per customer and day, excluding returns."""
    purchases = lines.filter("quantity_ordered > 0")
    return Baskets(purchases, ["customer_id", "order_date"], "product_id")
