"""Build the flat table: one typed row per order line, with line-level prices and no surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.text import empty_to_null
from orderloom.operators.unnest import unnest_typed
from orderloom.quality import faults
from orderloom.schemas import FLAT_ORDERS, LIST_FIELDS, SCALAR_FIELDS, to_ddl
from orderloom.scratch import materialize
from orderloom.sources.csv_files import read_csv
from orderloom.sources.exports import FILE_ORDER, parse_quoted_records
from orderloom.sources.store import Store
from orderloom.sources.text_lines import open_data_lines

FLAT_TABLE = "orders"
FLAT_FILES = "orders_csv"
QUARANTINE = "orders_quarantine"


def flatten(valid_records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode valid records into the `keep` columns, `list_position` and the eleven flat columns.

    Empty strings become null, as they would in a CSV round trip.
    """
    lines = unnest_typed(valid_records, LIST_FIELDS, [*keep, *SCALAR_FIELDS])
    columns = [
        empty_to_null(name) if dtype == "string" else name
        for name, dtype in FLAT_ORDERS.items()
    ]
    return lines.select(*keep, "list_position", *columns)


def flatten_records(records: DataFrame, store: Store, *, strict: bool = False) -> int:
    """Overwrite the `orders` table with the flattened `records` and return the row count.

    Invalid records are written to `orders_quarantine`, or fail the job if `strict` is set.
    """
    validated = faults.validate_records(records, faults.FLAT_RULES)
    if strict:
        faults.require_no_rejects(validated, ["record_no"])
    return _publish_lines(validated, store, FLAT_TABLE, "parquet")


def flatten_export_files(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    *,
    strict: bool = False,
    quoted_header: bool = False,
) -> int:
    """Overwrite the `orders_csv` files with the flattened export and return the row count.

    Malformed lines and invalid records are written to `orders_quarantine` with their file,
    line number and reason, or fail the job if `strict` is set.
    """
    with open_data_lines(spark, input_path) as lines:
        records = parse_quoted_records(lines, quoted_header=quoted_header)
        reason = F.expr("IF(malformed, 'malformed_quoting', reason)")
        validated = faults.validate_records(records, faults.FLAT_RULES).withColumn(
            "reason", reason
        )
        validated = materialize(validated, "screened")
    if strict:
        faults.require_no_rejects(validated, FILE_ORDER)
    return _publish_lines(validated, Store(spark, store_path), FLAT_FILES, "csv")


def load_flat_files(paths: Sequence[str], store: Store) -> DataFrame:
    """Read flat CSV files with the declared schema and overwrite the `orders` table."""
    return store.write(FLAT_TABLE, read_csv(store.spark, paths, to_ddl(FLAT_ORDERS)))


def _publish_lines(
    validated: DataFrame, store: Store, name: str, file_format: str
) -> int:
    observation = Observation()
    lines = flatten(faults.filter_accepted(validated)).drop("list_position")
    observed_lines = lines.observe(observation, F.count("*").alias("rows"))
    writes = {
        name: partial(store.stage, name, observed_lines, file_format),
        QUARANTINE: partial(store.stage, QUARANTINE, faults.filter_rejected(validated)),
    }
    store.publish(store.stage_together(writes))
    return observation.get["rows"]
