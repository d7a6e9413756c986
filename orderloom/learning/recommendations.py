"""Recommend products based on the purchases of customers in the same taste cluster.

Every step is linear in the number of purchases. There are no pairwise customer or product
comparisons, so even a customer who buys the whole catalogue adds work only in proportion to
their order lines.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.joins import join_summary
from orderloom.operators.numbering import add_row_number
from orderloom.operators.partitioning import repartition_by_key
from orderloom.scratch import materialize, materialize_with_metrics
from orderloom.session import run_concurrently

_LIST_KEY = ["general", "taste"]
# Long candidate lists are split into pages and distributed across tasks to limit skew.
_PAGE_SIZE = 256


def recommend(lines_df: DataFrame, cutoff_date: date, top_k: int = 10) -> DataFrame:
    """Return each customer's `top_k` unpurchased products, using orders before `cutoff_date`.

    A product's score is its order line count within the customer's taste cluster, plus a fraction
    that increases with its overall buyer count. Products the cluster never bought rank last.
    """
    purchases, metrics = materialize_with_metrics(
        lines_df.filter(
            (F.col("quantity_ordered") > 0) & (F.col("order_date") < cutoff_date)
        )
        .groupBy("customer_id", "product_id")
        .agg(F.count("*").alias("lines")),
        "purchases",
        lines=F.sum("lines"),
    )
    summary_jobs = [
        partial(_summarize_purchases, purchases, side)
        for side in ("customer", "product")
    ]
    customers_df, products_df = run_concurrently(lines_df.sparkSession, summary_jobs)
    clusters_df = materialize(
        _assign_taste_clusters(purchases, customers_df, products_df, metrics["lines"]),
        "tastes",
    )
    rankings_df = _rank_products(purchases, clusters_df, products_df)
    candidates_df = _generate_candidates(clusters_df, rankings_df, top_k)
    unpurchased_df = candidates_df.join(
        purchases, ["customer_id", "product_id"], "anti"
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        unpurchased_df.withColumn("offer_rank", F.row_number().over(rank_window))
        .filter(F.col("offer_rank") <= top_k)
        .selectExpr(
            "customer_id", "bigint(offer_rank) AS offer_rank", "product_id", "score"
        )
    )


def _summarize_purchases(purchases: DataFrame, side: str) -> DataFrame:
    """Count order lines and `reach` (distinct products or buyers) per customer or product."""
    aggregations = F.sum("lines").alias(f"{side}_lines"), F.count("*").alias(
        f"{side}_reach"
    )
    return materialize(purchases.groupBy(f"{side}_id").agg(*aggregations), f"{side}s")


def _assign_taste_clusters(
    purchases: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    total_lines: int | None,
) -> DataFrame:
    """Assign each customer to a `taste` cluster, identified by its exemplar's customer id.

    A product's exemplar is the customer whose purchases of it most exceed the expected count.
    Each customer votes for the exemplars of the products they bought, weighted by order lines and
    inverse document frequency (IDF), because widely bought products say little about preferences.
    """
    expected_lines = F.expr("double(customer_lines) * product_lines") / F.lit(
        total_lines
    )
    affinity = F.col("lines") * F.log(F.col("lines") / expected_lines)
    exemplars_df = (
        purchases.join(products_df, "product_id")
        .join(customers_df, "customer_id")
        .groupBy("product_id", "product_reach")
        .agg(F.max(F.struct(affinity, "customer_id")).customer_id.alias("taste"))
    )
    idf = F.log(customers_df.agg(F.count("*")).scalar() / F.col("product_reach"))
    # Use integer weights so the result does not depend on summation order.
    weighted_df = exemplars_df.select(
        "product_id", "taste", F.ceil(idf * 1000).alias("weight")
    )
    votes_df = (
        purchases.join(materialize(weighted_df, "champions"), "product_id")
        .groupBy("customer_id", "taste")
        .agg(F.expr("sum(lines * weight) AS votes"), F.count("*").alias("owned"))
    )
    return votes_df.groupBy("customer_id").agg(
        F.max(F.struct("votes", "taste")).taste.alias("taste"),
        F.sum("owned").alias("owned"),
    )


def _rank_products(
    purchases: DataFrame, clusters_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Compute each product's `score` and rank (`place`) per cluster and globally (`general`)."""
    cluster_products_df = (
        purchases.join(clusters_df, "customer_id")
        .groupBy("taste", "product_id")
        .agg(F.sum("lines").alias("lines"))
        .join(products_df, "product_id")
    )
    popularity = "product_reach / (product_reach + 1)"
    scored_df = cluster_products_df.selectExpr(
        "false AS general", "taste", "product_id", f"lines + {popularity} AS score"
    ).union(products_df.selectExpr("true", "0L", "product_id", popularity))
    with_sort_key_df = scored_df.withColumn("best_first", -F.col("score"))
    return add_row_number(
        with_sort_key_df, ["best_first", "product_id"], "place", group=_LIST_KEY
    )


def _generate_candidates(
    clusters_df: DataFrame, rankings_df: DataFrame, top_k: int
) -> DataFrame:
    """Return every product that could be among a customer's `top_k` recommendations.

    For a customer who has bought n products, the best unpurchased ones are within the first
    n + `top_k` positions of a ranking, so lower positions cannot change the result. The global
    ranking is used only when the customer's cluster ranking is shorter than that.
    """
    ranking_sizes_df = rankings_df.filter("NOT general").groupBy("taste").count()
    customer_rankings_df = (
        join_summary(clusters_df, ranking_sizes_df, ["taste"])
        .selectExpr("customer_id", "owned", "count", "stack(2, false, taste, true, 0L)")
        .toDF("customer_id", "owned", "length", *_LIST_KEY)
        .filter(f"NOT general OR length < owned + {top_k}")
    )
    pages_df = customer_rankings_df.withColumn(
        "page", F.expr(f"explode(sequence(1, owned + {top_k}, {_PAGE_SIZE}))")
    )
    page_positions = F.expr(
        f"explode(sequence(page, least(page + {_PAGE_SIZE - 1}, owned + {top_k})))"
    )
    positions_df = repartition_by_key(pages_df, "customer_id", "page").withColumn(
        "place", page_positions
    )
    return (
        positions_df.join(rankings_df.hint("merge"), [*_LIST_KEY, "place"])
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
    )
