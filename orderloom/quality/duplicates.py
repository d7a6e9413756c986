"""Detect likely duplicate customers that exact name matching misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import normalize_text
from orderloom.operators.components import connected_components
from orderloom.operators.joins import join_summary
from orderloom.operators.similar import find_one_edit_pairs
from orderloom.scratch import materialize

_LOCATION_COLUMNS = ["country", "city"]


def find_near_duplicate_names(records: DataFrame) -> DataFrame:
    """Return pairs of distinct names in the same city within edit distance 1 after normalization."""
    names = materialize(
        records.filter("country != '' AND city != '' AND customer_name != ''")
        .select(*_LOCATION_COLUMNS, "customer_name")
        .distinct()
        .withColumn("plain", normalize_text("customer_name")),
        "names",
    )
    normalized_names = names.groupBy(*_LOCATION_COLUMNS, "plain").count()
    exact_matches = normalized_names.filter("count > 1").selectExpr(
        *_LOCATION_COLUMNS, "plain AS text_a", "plain AS text_b"
    )
    pairs = find_one_edit_pairs(
        normalized_names, "plain", _LOCATION_COLUMNS
    ).unionByName(exact_matches)
    for side in "ab":
        name_variants = names.selectExpr(
            *_LOCATION_COLUMNS, f"plain AS text_{side}", f"customer_name AS {side}"
        )
        pairs = pairs.join(name_variants, [*_LOCATION_COLUMNS, f"text_{side}"])
    return pairs.filter("text_a != text_b OR a < b").selectExpr(
        *_LOCATION_COLUMNS,
        "least(a, b) AS name_a",
        "greatest(a, b) AS name_b",
        "bigint(text_a != text_b) AS edits",
    )


def resolve_identity_groups(records: DataFrame) -> DataFrame:
    """Group records that are transitively connected by shared names or full addresses.

    Avoids pairwise comparison: each name and address is a node identified by its first record, and
    each record is one edge between the two, so cost is linear in the number of records per name.
    """
    normalized = records.select(
        "record_no",
        *(
            normalize_text(field).alias(field)
            for field in ("customer_name", "address", *_LOCATION_COLUMNS)
        ),
    )
    linked = _with_first_record(normalized, normalized, ["customer_name"], "by_name")
    linked = _with_first_record(
        linked, normalized, ["address", *_LOCATION_COLUMNS], "by_address"
    )
    node = F.coalesce("by_name", "record_no").alias("node")
    edges = materialize(linked.select("record_no", node, "by_address"), "links")
    components = connected_components(edges.select("node", "by_address"))
    members = materialize(
        edges.join(components, "node", "left").selectExpr(
            "record_no", "coalesce(component, node) AS component"
        ),
        "members",
    )
    groups = members.groupBy("component").agg(
        F.min("record_no").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_summary(members, groups, ["component"]).drop("component")


def _with_first_record(
    df: DataFrame, normalized: DataFrame, key_columns: list[str], output_column: str
) -> DataFrame:
    """Add the lowest `record_no` per duplicated key as `output_column`, ignoring keys with empty fields."""
    with_complete_key = normalized.filter(
        " AND ".join(f"{column} != ''" for column in key_columns)
    )
    first_records = with_complete_key.groupBy(*key_columns).agg(
        F.min("record_no").alias(output_column), F.count("*").alias("records")
    )
    return join_summary(
        df, first_records.filter("records > 1").drop("records"), key_columns, "left"
    )
