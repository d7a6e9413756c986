"""Incremental load of an export into the stored model, preserving all existing ids."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.packed import SEPARATOR, element_count, split_elements
from orderloom.functions.text import or_empty
from orderloom.model import SalesModel
from orderloom.operators.joins import join_summary
from orderloom.operators.numbering import add_row_number, add_exclusive_running_total
from orderloom.plans.lookups import NATURAL_KEYS, highest_id, lookup
from orderloom.plans.merge_customers import customer_changes, match_customers
from orderloom.plans.model_tables import extract_dimension_rows, line_count, order_lines
from orderloom.plans.normalize import validate_and_fingerprint
from orderloom.quality import faults
from orderloom.schemas import (
    CATEGORY,
    COUNTRY,
    CUSTOMER,
    ORDER_DETAIL,
    PRODUCT,
    RECORD_FIELDS,
    REGION,
    ModelTable,
)
from orderloom.scratch import materialize
from orderloom.session import run_concurrently
from orderloom.sources.store import Store
from orderloom.sources.stored_model import (
    APPENDED_EXPORTS,
    QUARTERLY_SALES,
    open_model,
    to_stored,
)
from orderloom.sources.upsert import stage_upsert

QUARANTINE = "append_quarantine"

_RECORD_ORDER = ("record_no",)


def append_export(records: DataFrame, store: Store) -> DataFrame:
    """Load the valid `records` into all six tables in one commit and return their stored lines.

    New regions, countries, categories and products are inserted from their first occurrence. The
    last record for each customer name upserts the customer and appends its order lines. New ids
    continue from each table's maximum id. Rejected records go to `append_quarantine`.

    The load is idempotent: the `appended_exports` table tracks each export's fingerprint and line
    id range, so reloading an export is a no-op. Stored quarterly totals are invalidated.
    """
    validated, fingerprint = validate_and_fingerprint(records, _RECORD_ORDER)
    is_current_export = F.col("export") == fingerprint
    if (
        APPENDED_EXPORTS not in store
        or store.read(APPENDED_EXPORTS).filter(is_current_export).isEmpty()
    ):
        valid_records = faults.filter_accepted(validated).select(
            *_RECORD_ORDER, *map(or_empty, RECORD_FIELDS)
        )
        changes = _build_table_changes(valid_records, open_model(store))
        log_entry = changes[ORDER_DETAIL].select(
            F.lit(fingerprint).alias("export"),
            F.min("order_id").alias("first_line"),
            F.max("order_id").alias("last_line"),
        )
        writes = {
            QUARANTINE: partial(
                store.stage, QUARANTINE, faults.filter_rejected(validated)
            ),
            APPENDED_EXPORTS: partial(
                stage_upsert, store, APPENDED_EXPORTS, log_entry, ["export"]
            ),
        }
        for table, df in changes.items():
            df = to_stored(df, table.columns)
            writes[table.name] = partial(
                stage_upsert, store, table.name, df, df.columns[:1]
            )
        store.publish(store.stage_together(writes), withdraw=[QUARTERLY_SALES])
    _, first_id, last_id = (
        store.read(APPENDED_EXPORTS).filter(is_current_export).first()
    )
    return _get_enriched_lines(open_model(store), first_id, last_id)


def _build_table_changes(
    valid_records: DataFrame, stored: SalesModel
) -> dict[ModelTable, DataFrame]:
    """Return the rows to upsert into each table."""
    changes: dict[ModelTable, DataFrame] = {}
    extended = SalesModel(
        lambda table: stored.table(table).unionByName(
            changes[table].select(*table.columns)
        )
    )
    trimmed_categories = F.slice(
        split_elements("product_category"), 1, element_count("product_name")
    )
    records = valid_records.withColumn(
        "product_category", F.array_join(trimmed_categories, SEPARATOR)
    )

    def build_inserts(*tables: ModelTable) -> None:
        for table in tables:
            natural_key = NATURAL_KEYS[table]
            new_rows = extract_dimension_rows(table, records, _RECORD_ORDER).join(
                lookup(stored, table), natural_key, "anti"
            )
            df = add_row_number(new_rows, [natural_key], "place")
            for parent in table.parents:
                df = join_summary(df, lookup(extended, parent), [NATURAL_KEYS[parent]])
            changes[table] = df.withColumn(
                table.key, highest_id(stored, table) + F.col("place")
            )

    branches = [
        partial(build_inserts, REGION, COUNTRY),
        partial(build_inserts, CATEGORY, PRODUCT),
    ]
    run_concurrently(valid_records.sparkSession, branches)
    matched = materialize(
        match_customers(records, stored, lookup(extended, COUNTRY)), "matched"
    )
    changes[CUSTOMER] = materialize(customer_changes(matched, stored), "customers")
    new_customers = changes[CUSTOMER].filter("outcome = 'inserted'")
    line_counts = (
        matched.filter("customer_id IS NOT NULL")
        .select(*_RECORD_ORDER, "customer_id")
        .unionByName(new_customers.select(*_RECORD_ORDER, "customer_id"))
        .join(records.select(*_RECORD_ORDER, line_count()), list(_RECORD_ORDER))
    )
    offsets = add_exclusive_running_total(
        line_counts, ["customer_id"], "line_count", "earlier"
    ).withColumn("lines_before", highest_id(stored, ORDER_DETAIL) + F.col("earlier"))
    lines = order_lines(
        records, offsets, lookup(extended, PRODUCT).hint("rebalance"), _RECORD_ORDER
    )
    return changes | {ORDER_DETAIL: materialize(lines, "lines")}


def _get_enriched_lines(
    model: SalesModel, first_id: int | None, last_id: int | None
) -> DataFrame:
    """Return order lines `first_id` through `last_id`, with customer and product attributes."""
    return (
        model.lines.filter(F.col("order_id").between(F.lit(first_id), F.lit(last_id)))
        .join(model.customers, "customer_id")
        .join(model.countries, "country_id")
        .join(model.products, "product_id")
        .select(
            "order_id",
            *CUSTOMER.columns,
            "region_id",
            *PRODUCT.columns,
            "order_date",
            "quantity_ordered",
        )
    )
