"""Data quality queries over a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.text import or_empty
from orderloom.model import SalesModel
from orderloom.quality import duplicates, faults, losses
from orderloom.quality.integrity import audit_model
from orderloom.schemas import ORDER_DETAIL, RECORD_FIELDS
from orderloom.scratch import materialize, scratch_store
from orderloom.sources.folder import read_model, read_table, read_text_table


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid export records and list each violation with the load it would block."""
    validated_records = faults.validate_records(
        read_text_table(spark, data_dir, "export_records")
    )
    return faults.list_violations(
        scratch_store(spark).write(
            "quarantine", faults.filter_rejected(validated_records)
        )
    )


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the model as if the order feed had been appended without validation."""
    model = read_model(spark, data_dir)
    feed = read_table(spark, data_dir, "order_feed").select(*ORDER_DETAIL.columns)
    lines = model.lines.unionByName(feed)
    return audit_model(
        SalesModel(lambda table: lines if table is ORDER_DETAIL else model.table(table))
    )


def attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries, products and categories with conflicting attributes among valid records."""
    return losses.find_attribute_conflicts(
        _load_valid_records(faults.MODEL_RULES, spark, data_dir)
    )


def superseded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid records superseded by a later record with the same customer name."""
    return losses.find_superseded_records(
        _load_valid_records(faults.MODEL_RULES, spark, data_dir)
    )


def reconcile_flat_and_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales between the flat table and the model for records that are valid for both."""
    return losses.reconcile_flat_and_model(
        _load_valid_records(faults.VALIDATION_RULES, spark, data_dir)
    )


def near_duplicate_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer names in the same city that are likely misspellings of each other."""
    return duplicates.find_near_duplicate_names(
        read_table(spark, data_dir, "export_records")
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each export record to a customer or household."""
    return duplicates.resolve_identity_groups(
        read_table(spark, data_dir, "export_records")
    )


def _load_valid_records(
    blocking: Sequence[faults.ValidationRule], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Validate once and materialize the valid records so that later scans can prune columns."""
    validated_records = faults.validate_records(
        read_text_table(spark, data_dir, "export_records"), blocking
    )
    accepted_records = faults.filter_accepted(validated_records).select(
        "record_no", *map(or_empty, RECORD_FIELDS)
    )
    return materialize(accepted_records, "records")
