"""Weighted PageRank over the item co-occurrence graph of a set of baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.baskets import Baskets
from orderloom.scratch import drop_materialized, materialize_with_metrics

_MAX_ITERATIONS = 200


def basket_pagerank(
    baskets: Baskets, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return the PageRank `score` of each `item` that has an edge. Scores average 1.

    Edges are undirected, so the PageRank system is symmetric when inner products are scaled by
    each item's inverse weighted degree. The conjugate gradient method then solves it in about a
    third of the iterations that power iteration needs. It stops once no residual exceeds
    `tolerance` times the base score, which bounds each score's relative error by `tolerance`.
    """
    try:
        return _solve(baskets, damping, tolerance)
    finally:
        baskets.release()


def _solve(baskets: Baskets, damping: float, tolerance: float) -> DataFrame:
    base_score = 1 - damping
    items = baskets.items.filter("meetings > 0")
    # Scores proportional to weighted degree are stationary, so the initial residual needs no
    # matrix-vector product.
    initial_score = F.col("meetings") / items.agg(F.avg("meetings")).scalar()
    state = items.withColumn("score", initial_score).withColumn(
        "residual", base_score * (1 - F.col("score"))
    )
    direction = F.lit(0.0)
    previous_norm = 1.0
    previous_states = []
    for _ in range(_MAX_ITERATIONS):
        norm, max_residual = state.selectExpr(
            "sum(residual * residual / meetings)", "max(abs(residual))"
        ).first()
        if max_residual is None or max_residual <= tolerance * base_score:
            return state.select("item", "score")
        state = state.withColumn(
            "direction", F.col("residual") + norm / previous_norm * direction
        )
        state, metrics = materialize_with_metrics(
            _with_matvec_product(state, baskets, damping),
            "pagerank",
            curvature=F.expr("sum(direction * effect / meetings)"),
        )
        drop_materialized(*previous_states)
        previous_states = [state]
        step_size = norm / metrics["curvature"]
        direction = F.col("direction")
        previous_norm = norm
        state = state.withColumns(
            {
                "score": F.col("score") + step_size * direction,
                "residual": F.col("residual") - step_size * F.col("effect"),
            }
        )
    raise ArithmeticError(f"PageRank did not converge in {_MAX_ITERATIONS} passes")


def _with_matvec_product(
    state: DataFrame, baskets: Baskets, damping: float
) -> DataFrame:
    """Add `effect`: an item's `direction` minus the damped contributions of its neighbours.

    Edges are never materialized. Each basket sums its items' contributions, and each item receives
    its baskets' sums minus its own contribution, so the cost is linear in the total basket size.
    """
    basket_sums = baskets.pooled(
        state.selectExpr("item", "direction / meetings AS value")
    )
    contributions = F.expr("pooled - baskets * direction / meetings")
    matvec_product = F.col("direction") - damping * contributions
    return (
        state.join(basket_sums, "item")
        .withColumn("effect", matvec_product)
        .drop("pooled")
    )
