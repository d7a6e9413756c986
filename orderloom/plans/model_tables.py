"""Transform valid records into the six tables of the model.

Surrogate keys start at 1 and follow name order. A country, category or product takes its attributes
from its first occurrence. Every record produces a customer row, but only the last record per
customer name produces order lines.

Key assignment is independent for each table, so it runs concurrently for all six. The natural keys
of parent tables are then resolved to foreign keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.packed import SEPARATOR, element_count, typed_element
from orderloom.functions.text import name_parts
from orderloom.operators.joins import with_join_hint
from orderloom.operators.numbering import add_row_number, add_exclusive_running_total
from orderloom.operators.picking import keep_first, keep_last
from orderloom.operators.unnest import unnest_typed, zip_lists
from orderloom.plans.lookups import NATURAL_KEYS
from orderloom.schemas import (
    CATEGORY,
    COUNTRY,
    CUSTOMER,
    ORDER_DETAIL,
    PRODUCT,
    REGION,
    ModelTable,
)
from orderloom.session import run_concurrently
from orderloom.sources.stored_model import to_stored

LINE_LISTS = ("product_name", "quantity_ordered", "order_date")

_NAME_ORDER = ("first_name", "last_name")


def assign_surrogate_keys(
    tables: Iterable[ModelTable], records: DataFrame, order: Sequence[str]
) -> dict[ModelTable, DataFrame]:
    """Assign surrogate keys to `tables` and their parent tables concurrently."""
    required_tables = list(
        dict.fromkeys(
            required for table in tables for required in (table, *table.parents)
        )
    )
    jobs = [
        partial(_assign_table_keys, table, records, order) for table in required_tables
    ]
    return dict(zip(required_tables, run_concurrently(records.sparkSession, jobs)))


def build_table_rows(
    table: ModelTable,
    keyed_tables: Mapping[ModelTable, DataFrame],
    records: DataFrame,
    order: Sequence[str],
) -> DataFrame:
    """Build the rows of `table` in its storage schema from the result of `assign_surrogate_keys`."""
    if table is ORDER_DETAIL:
        offsets = with_parent_id(
            keyed_tables[table], keyed_tables[CUSTOMER], order, CUSTOMER
        )
        return to_stored(
            order_lines(records, offsets, keyed_tables[PRODUCT], order), table.columns
        )
    df = keyed_tables[table]
    for parent in table.parents:
        df = with_parent_id(df, keyed_tables[parent], [NATURAL_KEYS[parent]], parent)
    return to_stored(df, table.columns)


def with_parent_id(
    df: DataFrame, parent_df: DataFrame, join_keys: Sequence[str], parent: ModelTable
) -> DataFrame:
    """Add the foreign key to `parent`. Unmatched rows fail the job instead of being dropped."""
    error_message = F.concat(
        F.lit(f"no {parent.name} for "), F.to_json(F.struct(*join_keys))
    )
    joined = df.join(parent_df.select(*join_keys, parent.key), list(join_keys), "left")
    return joined.withColumn(
        parent.key, F.coalesce(parent.key, F.raise_error(error_message))
    )


def extract_dimension_rows(
    table: ModelTable, records: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Extract distinct regions, countries, categories or products, keeping each first occurrence."""
    extractors = {
        REGION: _extract_regions,
        COUNTRY: _countries,
        CATEGORY: _extract_categories,
        PRODUCT: _extract_products,
    }
    return extractors[table](records, order)


def line_count() -> Column:
    """Return an expression for the number of order lines in a valid record."""
    return F.least(*map(element_count, LINE_LISTS)).alias("line_count")


def order_lines(
    records: DataFrame, offsets: DataFrame, products: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Build order lines for the records in `offsets`, which supplies `customer_id` and `lines_before`.

    Order ids are contiguous, so they can be range-partitioned without sampling. They also follow
    customer order, so a filter on `order_id` or `customer_id` skips nearly all files.
    """
    key_bytes_expr = F.sum(F.octet_length(F.concat_ws("", *order)))
    stats = offsets.agg(
        F.count("*"), key_bytes_expr, F.min("lines_before"), F.sum("line_count")
    )
    record_count, key_bytes, min_offset, total_lines = (
        value or 0 for value in stats.first()
    )
    # Packed lists compress so well that Spark might underestimate them and choose the wrong build side.
    latest_records = records.join(
        with_join_hint(offsets, record_count, key_bytes), list(order)
    )
    lines = unnest_typed(latest_records, LINE_LISTS, ["customer_id", "lines_before"])
    with_product_id = with_parent_id(lines, products, ["product_name"], PRODUCT)
    with_order_id = with_product_id.withColumn(
        "order_id", F.expr("lines_before + list_position")
    )
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.expr(
        f"int((order_id - 1 - {min_offset}L) DIV {total_lines // num_partitions + 1})"
    )
    projected = with_order_id.select(*ORDER_DETAIL.columns)
    return projected.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "order_id"
    )


def _assign_table_keys(
    table: ModelTable, records: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return dimension rows with surrogate keys, still referencing parents by natural key.

    For the fact table, return one row per contributing record with its line offset. The offsets
    determine every line's id before lists are unnested, which avoids a global sort of the lines.
    """
    if table is ORDER_DETAIL:
        return _compute_line_offsets(records, order)
    if table is CUSTOMER:
        customers = records.withColumns(name_parts())
        projected = customers.select(*_NAME_ORDER, *order, "address", "city", "country")
        return add_row_number(projected, [*_NAME_ORDER, *order], table.key)
    return add_row_number(
        extract_dimension_rows(table, records, order), [NATURAL_KEYS[table]], table.key
    )


def _extract_regions(records: DataFrame, order: Sequence[str]) -> DataFrame:
    return records.select("region").distinct()


def _countries(records: DataFrame, order: Sequence[str]) -> DataFrame:
    return keep_first(
        records.select("country", "region", *order), ["country"], order
    ).drop(*order)


def _extract_categories(records: DataFrame, order: Sequence[str]) -> DataFrame:
    return _get_first_occurrences(
        records, ["product_category", "product_category_description"], order
    )


def _extract_products(records: DataFrame, order: Sequence[str]) -> DataFrame:
    list_columns = ["product_name", "product_category", "product_unit_price"]
    return _get_first_occurrences(records, list_columns, order).select(
        *map(typed_element, list_columns)
    )


def _get_first_occurrences(
    records: DataFrame, list_columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Explode aligned lists and keep the first occurrence of each value in the first list.

    Entries are deduplicated within each record before they are exploded.
    """
    fields_sql = ", ".join(f"place.{name}" for name in list_columns)
    distinct_sql = f"array_distinct(transform(places, place -> concat_ws('{SEPARATOR}', {fields_sql})))"
    occurrences = (
        zip_lists(records, list_columns, order)
        .selectExpr(*order, f"posexplode({distinct_sql}) AS (place, mention)")
        .withColumn("name", F.substring_index("mention", SEPARATOR, 1))
    )
    columns = (
        F.split("mention", SEPARATOR)[index].alias(name)
        for index, name in enumerate(list_columns)
    )
    return keep_first(occurrences, ["name"], [*order, "place"]).select(*columns)


def _compute_line_offsets(records: DataFrame, order: Sequence[str]) -> DataFrame:
    line_counts = records.select("customer_name", *order, line_count())
    latest_records = keep_last(line_counts, ["customer_name"], order).withColumns(
        name_parts()
    )
    offsets = add_exclusive_running_total(
        latest_records.drop("customer_name"), _NAME_ORDER, "line_count", "lines_before"
    )
    return offsets.select(*order, "line_count", "lines_before")
