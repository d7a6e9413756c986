"""Streaming jobs for packed export records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderloom.functions.packed import typed_element
from orderloom.operators.unnest import zip_lists
from orderloom.plans.flatten import FLAT_TABLE, flatten
from orderloom.plans.model_tables import LINE_LISTS
from orderloom.quality import faults
from orderloom.schemas import EXPORT_RECORDS, FLAT_ORDERS, to_ddl
from orderloom.sources.store import Store, TableVersion
from orderloom.streaming.changelog import ChangeLog
from orderloom.streaming.runner import append_writer, store_writer

QUARANTINE = "quarantine"

_CUSTOMER_LINES_LOG = ChangeLog.latest_wins(
    "customer_lines", ["customer_name"], ["record_no"]
)


@dataclass(frozen=True)
class _RecordJob:
    location: str

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Return the quarantined records with their rejection `reason`."""
        schema = to_ddl(EXPORT_RECORDS | {"reason": "string"})
        return spark.read.schema(schema).parquet(f"{self.location}/{QUARANTINE}")


class FlatOrders(_RecordJob):
    """Append the lines of complete records to the flat table, and quarantine the others."""

    def writers(self, records: DataFrame) -> list[DataStreamWriter]:
        validated = faults.validate_records(records, faults.FLAT_RULES)
        lines = flatten(faults.filter_accepted(validated), keep=["record_no"])
        return [
            append_writer(lines, self.location, FLAT_TABLE),
            append_writer(faults.filter_rejected(validated), self.location, QUARANTINE),
        ]

    def read(self, spark: SparkSession) -> DataFrame:
        schema = to_ddl(
            {"record_no": "bigint", "list_position": "bigint"} | FLAT_ORDERS
        )
        return spark.read.schema(schema).parquet(f"{self.location}/{FLAT_TABLE}")


class CustomerOrders(_RecordJob):
    """Upsert order lines by customer name, keeping the valid record with the highest `record_no`.

    A record's lines are stored as an array in one row, so a newer record replaces all of them
    atomically, even if it has fewer lines.
    """

    def writers(self, records: DataFrame) -> list[DataStreamWriter]:
        validated = faults.validate_records(records, faults.MODEL_RULES)
        accepted = faults.filter_accepted(validated).select(
            "customer_name", "record_no", *LINE_LISTS
        )
        return [
            store_writer(accepted, self.location, _upsert_customer_lines),
            append_writer(faults.filter_rejected(validated), self.location, QUARANTINE),
        ]

    def read(self, spark: SparkSession) -> DataFrame:
        latest_records = _CUSTOMER_LINES_LOG.read(Store(spark, self.location))
        lines = latest_records.select("customer_name", "record_no", F.inline("lines"))
        return lines.select(
            "customer_name",
            "list_position",
            "record_no",
            "product_name",
            "order_date",
            "quantity_ordered",
        )


def _upsert_customer_lines(store: Store, records: DataFrame) -> dict[str, TableVersion]:
    def build_line_struct(element: Column, index: Column) -> Column:
        position = (index + 1).cast("bigint").alias("list_position")
        return F.struct(
            position, *(typed_element(name, element[name]) for name in LINE_LISTS)
        )

    zipped = zip_lists(
        _CUSTOMER_LINES_LOG.combine(records), LINE_LISTS, ["customer_name", "record_no"]
    )
    typed = zipped.withColumn("lines", F.transform("places", build_line_struct)).drop(
        "places"
    )
    return _CUSTOMER_LINES_LOG.stage(store, typed)
