"""Connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.scratch import drop_materialized, materialize, materialize_with_metrics


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return the `component` of each `node` connected to another; `edge_list` has two id columns.

    A component is labelled with one of its node ids. Each iteration maps every node to the minimum
    of itself and its neighbours, and keeps only edges between different representatives. The first
    two iterations order by id, which resolves star graphs of any size. Later ones order by a hash
    reseeded each time, so the graph shrinks by a constant factor whatever its shape: a chain of n
    nodes takes about log n iterations, and resolved components add no further cost.
    """
    edges = edge_list.toDF("a", "b").filter("a != b")
    mappings: list[DataFrame] = []
    has_edges = True
    while has_edges:
        mapping = materialize(_assign_components(edges, seed=len(mappings)), "moves")
        contracted, metrics = materialize_with_metrics(
            _contract_edges(edges, mapping), "edges", edges=F.count("*")
        )
        if mappings:
            drop_materialized(edges)
        mappings.append(mapping)
        edges = contracted
        has_edges = metrics["edges"] > 0
    drop_materialized(edges)
    if len(mappings) == 1:
        return mappings[0]
    components = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        next_mapping = components.toDF("component", "later")
        components = mapping.join(next_mapping, "component", "left").selectExpr(
            "node", "coalesce(later, component) AS component"
        )
    components = materialize(components, "components")
    drop_materialized(*mappings)
    return components


def _assign_components(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, target)")
    sort_key = "target" if seed < 2 else f"xxhash64({seed}, target)"
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(target, {sort_key}) AS component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("a", "to_a"), "a")
        .join(mapping.toDF("b", "to_b"), "b")
        .filter("to_a != to_b")
        .selectExpr("least(to_a, to_b) AS a", "greatest(to_a, to_b) AS b")
        .distinct()
    )
