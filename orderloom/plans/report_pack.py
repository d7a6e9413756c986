"""Publish all eleven sales reports from one snapshot of the model as CSV, with a manifest."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import to_report_amount
from orderloom.model import SalesModel
from orderloom.operators.combine import union_all
from orderloom.reports.sales import SalesReports
from orderloom.schemas import PRICE_TYPE
from orderloom.sources.store import Store, TableVersion

MANIFEST_TABLE = "manifest"

_VALUE_COLUMNS = ("Total", "CountryTotal", "MaxDaysWithoutOrder")


def publish_report_pack(
    model: SalesModel, store: Store, customers: Sequence[str]
) -> DataFrame:
    """Replace the report pack in `store` and return its manifest, computed from the written files.

    `customers` lists the customers whose lines and totals are reported. Each report is written to
    its own directory, preserving row order. Readers see the previous pack until all writes finish.
    """
    reports = SalesReports(model, share_totals=True).all(customers)
    writes = {
        name: partial(stage_report, store, name, make_report)
        for name, make_report in reports.items()
    }
    staged = store.stage_together(writes)
    manifest = union_all(
        _build_manifest_entry(name, store.load(version))
        for name, version in staged.items()
    )
    store.publish(
        staged
        | {MANIFEST_TABLE: store.stage(MANIFEST_TABLE, manifest.repartition(1), "csv")}
    )
    return store.read(MANIFEST_TABLE).withColumn(
        "value_sum", to_report_amount("value_sum")
    )


def stage_report(
    store: Store, name: str, make_report: Callable[[], DataFrame]
) -> TableVersion:
    """Stage a report as CSV, casting doubles to decimals to avoid scientific notation."""
    report = make_report()
    decimal_columns = {
        column: F.col(column).cast(
            "decimal(38,2)" if column in _VALUE_COLUMNS else PRICE_TYPE
        )
        for column, dtype in report.dtypes
        if dtype == "double"
    }
    return store.stage(name, report.withColumns(decimal_columns), "csv")


def _build_manifest_entry(name: str, report: DataFrame) -> DataFrame:
    [value_column] = set(_VALUE_COLUMNS) & set(report.columns)
    return report.selectExpr(
        f"'{name}' AS report",
        "count(*) AS row_count",
        f"sum({value_column}) AS value_sum",
    )
