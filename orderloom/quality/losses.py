"""Measure the export data lost to the model's deduplication rules.

The model keeps the first value of each attribute and the latest record for each customer name.
Every function takes validated records with a `record_no` and no null fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import line_amount, to_report_amount
from orderloom.functions.packed import typed_element
from orderloom.operators.combine import union_all
from orderloom.operators.joins import join_summary
from orderloom.operators.picking import keep_first, keep_last
from orderloom.operators.unnest import unnest_typed, zip_lists
from orderloom.schemas import RECORD_FIELDS

_OCCURRENCE_ORDER = ("record_no", "list_position")

_LIST_ATTRIBUTES = {
    "product_price": ("product_name", "product_unit_price"),
    "product_category": ("product_name", "product_category"),
    "category_description": ("product_category", "product_category_description"),
}


def find_attribute_conflicts(records: DataFrame) -> DataFrame:
    """Find natural keys with conflicting attribute values and count the overridden occurrences."""
    regions = records.selectExpr(
        "'country_region' AS conflict_kind",
        "country AS natural_key",
        "region AS value",
        "record_no",
        "1L AS list_position",
    )
    list_attribute_dfs = [
        unnest_typed(records, [key, attribute], ["record_no"]).selectExpr(
            f"'{kind}' AS conflict_kind",
            f"{key} AS natural_key",
            f"string({attribute}) AS value",
            *_OCCURRENCE_ORDER,
        )
        for kind, (key, attribute) in _LIST_ATTRIBUTES.items()
    ]
    key_columns = ["conflict_kind", "natural_key"]
    value_counts = (
        union_all([regions, *list_attribute_dfs])
        .groupBy(*key_columns, "value")
        .agg(
            F.count("*").alias("mentions"),
            F.min(F.struct(*_OCCURRENCE_ORDER)).alias("first_seen"),
        )
    )
    agg_exprs = F.count("*").alias("distinct_values"), F.sum("mentions").alias(
        "occurrences"
    )
    return (
        keep_first(value_counts, key_columns, ["first_seen"], *agg_exprs)
        .filter("distinct_values > 1")
        .selectExpr(
            *key_columns,
            "value AS kept_value",
            "distinct_values",
            "occurrences",
            "occurrences - mentions AS overridden",
        )
    )


def find_superseded_records(records: DataFrame) -> DataFrame:
    """Find records whose orders are dropped because a later record has the same customer name.

    Each record is reduced to its metrics and a SHA-256 digest before the shuffle. This avoids
    shuffling packed lists and copying the full latest record to every duplicate of a hot key.
    """
    hashed_records = records.withColumn(
        "digest", F.sha2(F.to_json(F.array(*RECORD_FIELDS)), 256)
    )
    list_columns = [
        "product_name",
        "product_unit_price",
        "quantity_ordered",
        "order_date",
    ]
    sales = F.aggregate(
        "places",
        F.lit(0).cast("decimal(38,4)"),
        lambda acc, item: acc
        + typed_element("product_unit_price", item.product_unit_price)
        * typed_element("quantity_ordered", item.quantity_ordered),
    )
    record_metrics = zip_lists(
        hashed_records, list_columns, ["record_no", "customer_name", "digest"]
    ).withColumns(
        {
            "dropped_lines": F.size("places").cast("bigint"),
            "dropped_sales": to_report_amount(sales),
        }
    )
    versions = hashed_records.selectExpr(
        "customer_name", "record_no AS kept_record_no", "digest AS kept_digest"
    )
    latest_versions = keep_last(versions, ["customer_name"], ["kept_record_no"])
    return (
        join_summary(record_metrics.drop("places"), latest_versions, ["customer_name"])
        .filter("record_no < kept_record_no")
        .selectExpr(
            "record_no",
            "customer_name",
            "kept_record_no",
            "dropped_lines",
            "dropped_sales",
            "digest = kept_digest AS identical",
        )
    )


def reconcile_flat_and_model(records: DataFrame) -> DataFrame:
    """Compare regional sales in the flat table with the totals after each of the three model rules.

    `kept_total` keeps the latest record per customer name, `repriced_total` also applies each
    product's first price, and `model_total` also assigns each country to its first region.
    """
    location_sales = _aggregate_sales_by_location(records)
    first_regions = records.groupBy("country").agg(
        F.expr("min_by(region, record_no) AS home")
    )
    total_columns = ["flat_total", "kept_total", "repriced_total", "model_total"]
    region_amounts = join_summary(
        location_sales, first_regions, ["country"]
    ).selectExpr(
        "stack(2, region, flat, kept, repriced, NULL, home, NULL, NULL, NULL, repriced)"
    )
    return (
        region_amounts.toDF("region", *total_columns)
        .groupBy("region")
        .agg(
            *(
                to_report_amount(F.expr(f"coalesce(sum({column}), 0)")).alias(column)
                for column in total_columns
            )
        )
    )


def _aggregate_sales_by_location(records: DataFrame) -> DataFrame:
    """Aggregate `flat`, `kept` and `repriced` sales by source region and country."""
    latest_records = records.groupBy("customer_name").agg(
        F.max("record_no").alias("record_no")
    )
    flagged_records = records.join(
        latest_records.selectExpr("record_no", "true AS kept"), "record_no", "left"
    )
    list_columns = ["product_name", "product_unit_price", "quantity_ordered"]
    product_sales = (
        unnest_typed(flagged_records, list_columns, ["region", "country", "kept"])
        .withColumn("amount", line_amount())
        .groupBy("region", "country", "product_name")
        .agg(
            F.expr("sum(amount) AS flat"),
            F.expr("sum(IF(kept, amount, 0)) AS kept"),
            F.expr("sum(IF(kept, quantity_ordered, 0)) AS quantity_ordered"),
        )
    )
    prices = unnest_typed(records, list_columns[:2], ["record_no"])
    first_prices = keep_first(prices, ["product_name"], _OCCURRENCE_ORDER)
    return (
        join_summary(product_sales, first_prices, ["product_name"])
        .groupBy("region", "country")
        .agg(
            F.sum("flat").alias("flat"),
            F.sum("kept").alias("kept"),
            F.sum(line_amount()).alias("repriced"),
        )
    )
