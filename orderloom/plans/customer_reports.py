"""On-demand customer reports for a single customer name or a table of names."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import to_report_amount
from orderloom.model import SalesModel
from orderloom.operators.combine import union_all
from orderloom.plans.lookups import lookup
from orderloom.plans.report_pack import stage_report
from orderloom.reports.sales import CUSTOMER_REPORTS
from orderloom.schemas import CUSTOMER
from orderloom.scratch import materialize_with_metrics
from orderloom.sources.store import Store, TableVersion

OUTCOMES_TABLE = "requests"

# Up to this many customer ids are pushed down to the order line scan, which then skips most rows.
_MAX_PUSHDOWN_IDS = 100
_SUMMARY_SCHEMA = (
    "report string, customer_name string, row_count bigint, total_sum double"
)


def serve_reports(model: SalesModel, requests: DataFrame, store: Store) -> DataFrame:
    """Write the reports in `requests` (`report`, `customer_name`) and return each outcome.

    Each requested report becomes one CSV table in `store`, replacing the previous output. A name
    resolves to the matching customer with the highest id, and requests are deduplicated.
    `status` is `unknown_name`, `empty` or `written`. `row_count` and `total_sum` are read back from
    the written files. The outcomes are also published as the `requests` table.
    """
    distinct_requests = requests.select("report", "customer_name").dropna().distinct()
    is_known_report = F.col("report").isin(*CUSTOMER_REPORTS)
    resolved, metrics = materialize_with_metrics(
        distinct_requests.join(lookup(model, CUSTOMER), "customer_name", "left"),
        "requests",
        reports=F.collect_set(F.when(is_known_report, F.col("report"))),
        unknown=F.max(F.when(~is_known_report, F.col("report"))),
        customers=F.count("customer_id"),
    )
    if metrics["unknown"] is not None:
        raise ValueError(f"there is no customer report {metrics['unknown']!r}")

    def write_report(report: str) -> TableVersion:
        requested = resolved.filter(F.col("report") == report).dropna()
        requested, lines = (
            requested.selectExpr("customer_id", "customer_name AS Name"),
            model.lines,
        )
        if metrics["customers"] <= _MAX_PUSHDOWN_IDS:
            lines = lines.filter(
                F.col("customer_id").isin([row[0] for row in requested.collect()])
            )
        priced_lines = model.price(lines.join(requested, "customer_id"))
        return stage_report(
            store, report, partial(CUSTOMER_REPORTS[report], priced_lines)
        )

    staged = store.stage_together(
        {report: partial(write_report, report) for report in metrics["reports"]}
    )
    summaries = [
        _summarize_report(report, store.load(version))
        for report, version in staged.items()
    ]
    summary_df = union_all(
        [store.spark.createDataFrame([], _SUMMARY_SCHEMA), *summaries]
    )
    outcomes = resolved.join(
        summary_df, ["report", "customer_name"], "left"
    ).selectExpr(
        "report",
        "customer_name",
        "customer_id",
        """CASE WHEN customer_id IS NULL THEN 'unknown_name'
            WHEN row_count IS NULL THEN 'empty' ELSE 'written' END AS status""",
        "coalesce(row_count, 0) AS row_count",
        "total_sum",
    )
    store.publish(
        staged | {OUTCOMES_TABLE: store.stage(OUTCOMES_TABLE, outcomes)},
        withdraw=CUSTOMER_REPORTS,
    )
    return store.read(OUTCOMES_TABLE)


def _summarize_report(report: str, df: DataFrame) -> DataFrame:
    return df.groupBy(
        F.lit(report).alias("report"), F.col("Name").alias("customer_name")
    ).agg(
        F.count("*").alias("row_count"),
        to_report_amount(F.sum("Total")).alias("total_sum"),
    )
