"""Denormalize the model into the flat table and into packed export records."""

from __future__ import annotations

from collections.abc import Collection
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.packed import SEPARATOR, to_packed_element
from orderloom.model import SalesModel
from orderloom.operators.joins import Lookup, join_lookups
from orderloom.operators.numbering import add_row_number
from orderloom.schemas import (
    CATEGORY,
    COUNTRY,
    CUSTOMER,
    LIST_FIELDS,
    ORDER_DETAIL,
    PRODUCT,
    RECORD_FIELDS,
    REGION,
    SCALAR_FIELDS,
)
from orderloom.scratch import materialize
from orderloom.sources.exports import with_header_names
from orderloom.sources.store import Store
from orderloom.sources.stored_model import to_stored

EXPORT_FILES = "export_tsv"
LINES_PER_RECORD = 10_000
# Number of lines, including their text columns, that one task can aggregate without spilling.
LINES_PER_TASK = 500_000


def denormalize(model: SalesModel) -> DataFrame:
    """Return `order_id` and the eleven flat columns for lines that match all five dimensions."""
    return _join_dimensions(model, RECORD_FIELDS).select("order_id", *RECORD_FIELDS)


def denormalize_with_keys(model: SalesModel) -> DataFrame:
    """Join the model into one table with all fact and dimension columns, including keys."""
    columns = {"order_id": "bigint"}
    for table in (CUSTOMER, COUNTRY, REGION, PRODUCT, CATEGORY, ORDER_DETAIL):
        columns.update(table.columns)
    return to_stored(_join_dimensions(model, columns), columns)


def pack_records(
    model: SalesModel, lines_per_record: int = LINES_PER_RECORD
) -> DataFrame:
    """Pack each customer's lines, sorted by `order_id`, into records with six aligned lists.

    A customer with more than `lines_per_record` lines gets several records, numbered by
    `chunk_no`, so no task has to hold more than that many lines for one record.

    Packed records are much larger than their source lines, so they are never shuffled. Lines and
    customers are co-partitioned first, and product lookups run after the shuffle where possible.
    """
    record_key = ["customer_id", "chunk_no"]
    products = _format_list_elements(model.products, PRODUCT.columns)
    lookups = _build_product_lookups(
        products, _format_list_elements(model.categories, CATEGORY.columns)
    )
    single_chunk_lines, multi_chunk_lines = _assign_chunks(
        model.lines, lookups, lines_per_record
    )
    parallelism = model.lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, ceil(model.lines.count() / LINES_PER_TASK))

    def repartition_by_record(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, *record_key)

    product_lookup, *category_lookups = lookups
    lines = product_lookup.join_around(
        single_chunk_lines.unionByName(multi_chunk_lines), repartition_by_record
    )
    lines = join_lookups(
        _format_list_elements(lines, ORDER_DETAIL.columns), category_lookups
    )
    line_struct = F.struct("order_id", *LIST_FIELDS)
    grouped = lines.groupBy(*record_key).agg(
        F.sort_array(F.collect_list(line_struct)).alias("lines")
    )
    list_columns = [
        F.array_join(f"lines.{name}", SEPARATOR).alias(name) for name in LIST_FIELDS
    ]

    customers = _join_customer_geography(model)
    extra_chunks = customers.join(
        multi_chunk_lines.filter("chunk_no > 1").select(*record_key).distinct(),
        "customer_id",
    )
    customer_chunks = customers.selectExpr("*", "1L AS chunk_no").unionByName(
        extra_chunks
    )
    records = grouped.select(*record_key, *list_columns).join(
        repartition_by_record(customer_chunks), record_key
    )
    return records.select(*record_key, *SCALAR_FIELDS, *LIST_FIELDS)


def export_model(
    model: SalesModel, store: Store, lines_per_record: int = LINES_PER_RECORD
) -> DataFrame:
    """Overwrite the `export_tsv` files with the output of `pack_records` and return the records."""
    packed = with_header_names(pack_records(model, lines_per_record))
    records = materialize(packed, "packed", compression="zstd")
    store.write(EXPORT_FILES, records.drop("customer_id", "chunk_no"), "tsv")
    return records


def _assign_chunks(
    lines: DataFrame, lookups: list[Lookup], chunk_size: int
) -> tuple[DataFrame, DataFrame]:
    """Add `chunk_no` and return the lines of single-chunk and multi-chunk customers separately.

    Only the lines of multi-chunk customers are sorted.
    """
    counts = lines.groupBy("customer_id").count()
    large_customers = materialize(
        counts.filter(F.col("count") > chunk_size).select("customer_id"), "large"
    )
    lines_to_chunk = join_lookups(
        lines.join(large_customers, "customer_id", "semi"), lookups
    )
    projected = lines_to_chunk.select(*ORDER_DETAIL.columns)
    numbered = add_row_number(projected, ["order_id"], "place", group=["customer_id"])
    multi_chunk_lines = numbered.withColumn(
        "chunk_no", F.expr(f"(place - 1) DIV {chunk_size} + 1")
    ).drop("place")
    single_chunk_lines = lines.join(large_customers, "customer_id", "anti").selectExpr(
        "*", "1L AS chunk_no"
    )
    return single_chunk_lines, multi_chunk_lines


def _format_list_elements(df: DataFrame, columns: Collection[str]) -> DataFrame:
    return df.withColumns(
        {name: to_packed_element(name) for name in LIST_FIELDS if name in columns}
    )


def _build_product_lookups(products: DataFrame, categories: DataFrame) -> list[Lookup]:
    """Build lookups, pre-joining non-broadcast categories to products to avoid a fact table shuffle."""
    category_lookup = Lookup(categories, CATEGORY.key)
    if category_lookup.is_broadcast:
        return [Lookup(products, PRODUCT.key), category_lookup]
    return [Lookup(products.join(categories, CATEGORY.key), PRODUCT.key)]


def _join_customer_geography(model: SalesModel) -> DataFrame:
    with_country = model.named_customers.join(model.countries, "country_id")
    return with_country.join(model.regions, "region_id")


def _join_dimensions(model: SalesModel, columns: Collection[str]) -> DataFrame:
    """Inner join the lines to all five dimensions, adding the attributes needed for `columns`."""
    customers = _join_customer_geography(model)
    customer_columns = [
        name for name in customers.columns if name == CUSTOMER.key or name in columns
    ]
    customer_lookup = Lookup(customers.select(customer_columns), CUSTOMER.key)
    return join_lookups(
        model.lines,
        [*_build_product_lookups(model.products, model.categories), customer_lookup],
    )
