"""Normalize packed records into six validated tables and publish them atomically.

Each table is checkpointed in the store as a draft as soon as it is written. A run reuses drafts of
the same input, so an interrupted load resumes where it stopped. Readers see the previous model
until all drafts have passed the integrity check.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.text import or_empty
from orderloom.model import SalesModel
from orderloom.operators.combine import union_all
from orderloom.plans.model_tables import build_table_rows, assign_surrogate_keys
from orderloom.quality import faults
from orderloom.quality.integrity import require_integrity
from orderloom.schemas import MODEL_TABLES, RECORD_FIELDS, ModelTable, with_parents
from orderloom.scratch import materialize_with_metrics
from orderloom.session import run_concurrently
from orderloom.sources.exports import FILE_ORDER, parse_literal_records
from orderloom.sources.store import Store, TableVersion
from orderloom.sources.stored_model import MODEL_ENTRIES, open_model
from orderloom.sources.text_lines import open_data_lines

QUARANTINE = "model_quarantine"


def normalize_export_files(
    spark: SparkSession, input_path: str, store_path: str, *, strict: bool = False
) -> SalesModel:
    """Load the export files at `input_path`, in name order, into the store at `store_path`."""
    store = Store(spark, store_path)
    with open_data_lines(spark, input_path) as lines:
        return build_model(
            parse_literal_records(lines), store, order=FILE_ORDER, strict=strict
        )


def build_model(
    records: DataFrame,
    store: Store,
    *,
    tables: Iterable[ModelTable] = MODEL_TABLES,
    order: Sequence[str] = ("record_no",),
    strict: bool = False,
) -> SalesModel:
    """Build `tables` and the tables they reference from `records`, replacing the stored model.

    `order` names the columns that uniquely identify records and sort them in export order. Invalid
    records are written to `model_quarantine`, or fail the load if `strict` is set. Surrogate keys
    change between loads, so no table from the previous model is retained.
    """
    required_tables = with_parents(tables)
    write_draft_tables(records, store, required_tables, order=order, strict=strict)
    names = [QUARANTINE, *(table.name for table in required_tables)]
    versions = {name: store.tables[_draft_name(name)] for name in names}
    require_integrity(open_model(store, versions), required_tables)
    store.publish(versions, withdraw=[*MODEL_ENTRIES, *_get_drafts(store)])
    return open_model(store)


def ensure_model(records: DataFrame, store: Store) -> SalesModel:
    """Return the stored model, building it from `records` first if any table is missing."""
    if all(table.name in store for table in MODEL_TABLES):
        return open_model(store)
    return build_model(records, store)


def write_draft_tables(
    records: DataFrame,
    store: Store,
    tables: Iterable[ModelTable],
    *,
    order: Sequence[str] = ("record_no",),
    strict: bool = False,
) -> None:
    """Write any drafts of `tables` missing for this input, leaving the published model unchanged."""
    validated, fingerprint = validate_and_fingerprint(records, order)
    if strict:
        faults.require_no_rejects(validated, order)
    drafts = _get_drafts(store).items()
    completed = {
        name: draft for name, draft in drafts if draft.notes["input"] == fingerprint
    }
    run_number = 1 + max(
        (draft.notes["run"] for draft in completed.values()), default=0
    )
    missing = {
        table.name: table
        for table in tables
        if _draft_name(table.name) not in completed
    }

    valid_records = faults.filter_accepted(validated).select(
        *order, *map(or_empty, RECORD_FIELDS)
    )
    keyed_tables = assign_surrogate_keys(missing.values(), valid_records, order)

    def write_draft(name: str) -> None:
        if name == QUARANTINE:
            df = faults.filter_rejected(validated)
        else:
            df = build_table_rows(missing[name], keyed_tables, valid_records, order)
        store.publish(
            {
                _draft_name(name): store.stage(name, df).noting(
                    input=fingerprint, run=run_number
                )
            }
        )

    names = (
        list(missing)
        if _draft_name(QUARANTINE) in completed
        else [*missing, QUARANTINE]
    )
    run_concurrently(store.spark, [partial(write_draft, name) for name in names])


def summarize_build(store: Store) -> DataFrame:
    """Return each published model table's row count, maximum id and the run that wrote it."""
    model = open_model(store)
    return union_all(
        model.table(table).select(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.max(table.key).alias("max_id"),
            F.lit(store.tables[table.name].notes.get("run"))
            .cast("bigint")
            .alias("built_in_run"),
        )
        for table in MODEL_TABLES
    )


def validate_and_fingerprint(
    records: DataFrame, order: Sequence[str]
) -> tuple[DataFrame, str]:
    """Parse and validate once for all tables, and fingerprint the input in the same pass."""
    validated, metrics = materialize_with_metrics(
        faults.validate_records(records, faults.MODEL_RULES),
        "screened",
        records=F.count("*"),
        checksum=F.bit_xor(F.xxhash64(*order, *map(or_empty, RECORD_FIELDS))),
    )
    return validated, f"{metrics['records']}:{metrics['checksum']}"


def _draft_name(name: str) -> str:
    return f"draft:{name}"


def _get_drafts(store: Store) -> dict[str, TableVersion]:
    return {
        name: version
        for name, version in store.tables.items()
        if name.startswith(_draft_name(""))
    }
