"""Customer behaviour reports: inactivity, RFM scores and cohort retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import date_literal, month_index, quarter_start
from orderloom.functions.money import to_report_amount
from orderloom.model import SalesModel
from orderloom.operators.gaps import order_gaps
from orderloom.operators.numbering import add_exclusive_running_total
from orderloom.scratch import materialize_with_metrics

SCORE_LEVELS = 5

# The measure ranked for each score, negated where needed so that higher is better.
_SCORE_EXPRESSIONS = {
    "recency_score": "-recency_days",
    "frequency_score": "order_days",
    "monetary_score": "total_sales",
}


def overdue_customers(lines: DataFrame) -> DataFrame:
    """Find customers inactive beyond their longest order gap, as of the table's latest date."""
    as_of_date = lines.agg(F.max("order_date")).scalar()
    gaps_by_customer = order_gaps(lines).groupBy("customer_id")
    return (
        gaps_by_customer.agg(
            F.count("*").alias("order_days"),
            F.max("order_date").alias("last_order_date"),
            F.max("gap_days").alias("longest_gap"),
        )
        .withColumn(
            "days_silent", F.datediff(as_of_date, "last_order_date").cast("bigint")
        )
        .filter("order_days > 1 AND days_silent > longest_gap")
    )


def customer_activity(model: SalesModel) -> tuple[DataFrame, int]:
    """Return per-buyer `recency_days`, `order_days` and exact `total_sales`, and the buyer count."""
    buyers = model.priced_lines.groupBy("customer_id").agg(
        F.max("order_date").alias("last_day"),
        F.count_distinct("order_date").alias("order_days"),
        F.sum("amount").alias("total_sales"),
    )
    buyers, metrics = materialize_with_metrics(
        buyers, "activity", count=F.count("*"), today=F.max("last_day")
    )
    recency = F.datediff(date_literal(metrics["today"]), "last_day").cast("bigint")
    measures = recency.alias("recency_days"), "order_days", "total_sales"
    return buyers.select("customer_id", *measures), metrics["count"]


def rfm_scores(model: SalesModel) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores from 1 to 5 for each customer.

    A score is based on the share of customers ranked strictly lower, so ties score the same.
    Ranking only has to find the minimum value for each score, at most 15 thresholds in total.
    Customers are then compared against these thresholds, which avoids a join.
    """
    activity, customer_count = customer_activity(model)
    measure_values = activity.selectExpr(
        f"posexplode(array({', '.join(_SCORE_EXPRESSIONS.values())})) AS (measure, value)"
    )
    histogram = measure_values.groupBy("measure", "value").count()
    # The running total counts every customer once per preceding measure; the modulo removes that.
    score = F.expr(
        f"1 + {SCORE_LEVELS} * (before % {customer_count}) DIV {customer_count} AS score"
    )
    ranked = add_exclusive_running_total(
        histogram, ["measure", "value"], "count", "before"
    )
    thresholds = ranked.groupBy("measure", score).min("value").collect()

    def build_score_column(measure_index: int, measure_sql: str) -> Column:
        score_column = F.lit(1)
        for _, level, threshold in sorted(
            row for row in thresholds if row.measure == measure_index
        ):
            score_column = F.when(F.expr(measure_sql) >= threshold, level).otherwise(
                score_column
            )
        return score_column.cast("bigint")

    scores = {
        name: build_score_column(index, _SCORE_EXPRESSIONS[name])
        for index, name in enumerate(_SCORE_EXPRESSIONS)
    }
    return activity.withColumns(
        scores | {"total_sales": to_report_amount("total_sales")}
    )


def cohort_retention(model: SalesModel) -> DataFrame:
    """Compute quarterly retention and sales for customer cohorts based on first order quarter."""
    quarterly_sales = model.priced_lines.groupBy(
        "customer_id", quarter_start("order_date")
    ).agg(F.sum("amount").alias("amount"))
    first_quarter = F.min("quarter_start").over(Window.partitionBy("customer_id"))
    quarters_since = (
        (month_index("quarter_start") - month_index("cohort_start")) / 3
    ).cast("bigint")
    cohorts = (
        quarterly_sales.withColumn("cohort_start", first_quarter)
        .groupBy("cohort_start", quarters_since.alias("quarters_since"))
        .agg(
            F.count("*").alias("active_customers"),
            to_report_amount(F.sum("amount")).alias("total_sales"),
        )
    )
    cohort_size = (
        F.max("active_customers")
        .over(Window.partitionBy("cohort_start"))
        .alias("cohort_size")
    )
    return cohorts.select(
        "cohort_start", "quarters_since", cohort_size, "active_customers", "total_sales"
    )
