"""Forecast monthly demand per product category using a linear trend and a seasonal factor."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.functions.dates import month_index
from orderloom.model import SalesModel
from orderloom.scratch import materialize

_CATEGORY = "product_category_id"
# Weight of the pooled seasonal factor, expressed in years of a category's own history.
_SEASONAL_PRIOR_YEARS = 3


def forecast_demand(model: SalesModel, first_month: date, months: int = 6) -> DataFrame:
    """Forecast units per category for `months` months from `first_month`, using earlier months.

    Each row also includes `actual_units` and the mean of the last twelve months as a baseline.
    Small categories are noisy, so per-category seasonal factors are shrunk towards the factors
    pooled across all categories.
    """
    first_month = first_month.replace(day=1)
    series_df = materialize(
        _with_trend(_monthly_units(model, first_month, months)), "demand"
    )
    pooled_df = series_df.groupBy("season").agg(
        F.coalesce(_seasonal_factor(), F.lit(1.0)).alias("shared")
    )
    season_window = Window.partitionBy(_CATEGORY, "season")
    seasonal_df = series_df.withColumns(
        {
            "own": _seasonal_factor(season_window),
            "years": F.count("past_units").over(season_window),
        }
    )
    smoothed_factor = F.expr(
        f"""(years * coalesce(own, shared) + {_SEASONAL_PRIOR_YEARS} * shared)
        / (years + {_SEASONAL_PRIOR_YEARS})"""
    )
    return (
        seasonal_df.filter("step >= 0")
        .join(pooled_df, "season")
        .select(
            _CATEGORY,
            F.add_months(F.lit(first_month), "step").alias("month_start"),
            F.col("units").alias("actual_units"),
            "baseline_units",
            (F.col("trend") * F.greatest(smoothed_factor, F.lit(0.0))).alias(
                "forecast_units"
            ),
        )
    )


def _monthly_units(model: SalesModel, first_month: date, months: int) -> DataFrame:
    """Sum `units` by category and `step` (month offset from `first_month`), filling gaps with 0.

    Each series starts at the category's first order. Categories with no orders before
    `first_month` are excluded.
    """
    month_offset = (month_index("order_date") - month_index(F.lit(first_month))).alias(
        "step"
    )
    monthly_df = (
        model.lines.join(model.products, "product_id")
        .groupBy(_CATEGORY, month_offset)
        .agg(F.sum("quantity_ordered").alias("units"))
    )
    category_series_df = monthly_df.groupBy(_CATEGORY).agg(
        F.min("step").alias("first_step"),
        F.expr("map_from_entries(collect_list(struct(step, units))) AS by_step"),
    )
    return (
        category_series_df.filter("first_step < 0")
        .withColumn("step", F.expr(f"explode(sequence(first_step, {months - 1}))"))
        .selectExpr(_CATEGORY, "step", "coalesce(by_step[step], 0) AS units")
    )


def _with_trend(series_df: DataFrame) -> DataFrame:
    category_window = Window.partitionBy(_CATEGORY)
    with_history_df = series_df.selectExpr(
        "*", "pmod(step, 12) AS season", "IF(step < 0, units, NULL) AS past_units"
    )
    slope = F.regr_slope("past_units", "step").over(category_window)
    trend = F.regr_intercept("past_units", "step").over(
        category_window
    ) + slope * F.col("step")
    mean_units = F.avg("past_units").over(category_window)
    last_year_units = F.expr("sum(IF(step >= -12, past_units, NULL))").over(
        category_window
    )
    return with_history_df.withColumns(
        {
            "trend": F.greatest(F.coalesce(trend, mean_units), F.lit(0.0)),
            "baseline_units": last_year_units / 12,
        }
    )


def _seasonal_factor(window: WindowSpec | None = None) -> Column:
    """Return the ratio of historical units to the fitted trend, over a group or a window."""
    sums = F.sum("past_units"), F.expr("sum(IF(step < 0, trend, NULL))")
    return F.try_divide(*(total.over(window) if window else total for total in sums))
