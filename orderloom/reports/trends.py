"""Sales trend reports: running totals and actuals versus targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import quarter_label, year_number
from orderloom.functions.money import to_report_amount
from orderloom.model import SalesModel
from orderloom.reports.sales import SalesReports


def rolling_country_sales(model: SalesModel, trailing_days: int = 28) -> DataFrame:
    """Return daily, trailing and year-to-date totals for each country and day with sales."""
    daily_sales = (
        model.priced_lines.groupBy("customer_id", "order_date")
        .agg(F.sum("amount").alias("amount"))
        .join(model.customers, "customer_id")
        .groupBy("country_id", "order_date")
        .agg(F.sum("amount").alias("amount"))
    )
    trailing_window = (
        Window.partitionBy("country_id")
        .orderBy(F.unix_date("order_date"))
        .rangeBetween(1 - trailing_days, 0)
    )
    ytd_window = Window.partitionBy("country_id", F.year("order_date")).orderBy(
        "order_date"
    )
    return daily_sales.join(model.countries, "country_id").select(
        "country_id",
        "country",
        "order_date",
        to_report_amount("amount").alias("day_total"),
        to_report_amount(F.sum("amount").over(trailing_window)).alias("trailing_total"),
        to_report_amount(F.sum("amount").over(ytd_window)).alias("year_to_date"),
    )


def sales_vs_targets(model: SalesModel, targets: DataFrame) -> DataFrame:
    """Compare quarterly customer sales, in whole units, with targets; an unmatched side is null.

    `targets` must have `line_no`, `Quarter`, `Year`, `CustomerID` and `Total`. Targets are
    deduplicated per customer and quarter, keeping the one with the highest `line_no`.
    """
    join_keys = ["Year", "Quarter", "CustomerID"]
    latest_targets = (
        targets.filter(F.col("Quarter").isin("Q1", "Q2", "Q3", "Q4"))
        .groupBy(*join_keys)
        .agg(F.max_by("Total", "line_no").alias("planned"))
    )
    quarterly_sales = SalesReports(model).quarterly_amounts()
    actuals = quarterly_sales.select(
        year_number("quarter_start"),
        quarter_label("quarter_start"),
        "customer_id",
        F.round("amount"),
    ).toDF(*join_keys, "sold")
    return actuals.join(latest_targets, join_keys, "full").select(
        *join_keys,
        to_report_amount("sold").alias("Total"),
        to_report_amount("planned").alias("Target"),
        to_report_amount(F.expr("sold - planned")).alias("Difference"),
    )
