"""Predict customer lapse (churn) risk with logistic regression."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.scratch import materialize_with_metrics

# Number of historical periods used for training. Four 90-day periods cover every season.
_LOOKBACKS = 4
_FEATURES = (
    "days_silent",
    "days_known",
    "order_days",
    "recent_days",
    "days_in_year",
    "days_silent * order_days / days_known",
)


def predict_lapse_risk(
    lines_df: DataFrame, as_of: date, horizon_days: int = 90
) -> DataFrame:
    """Predict each customer's `risk` of placing no order in the `horizon_days` from `as_of`.

    Only customers with an order before `as_of` are scored. The model trains on earlier periods of
    the same length, whose labels were all known by `as_of`. The output column `lapsed` is the
    actual outcome in `lines_df` and never leaks into `risk`.
    """
    snapshots_df, metrics = materialize_with_metrics(
        _build_snapshots(lines_df, as_of, horizon_days),
        "snapshots",
        examples=F.expr("count_if(lookback > 0)"),
        lapses=F.expr("count_if(lookback > 0 AND lapsed)"),
    )
    if 0 < metrics["lapses"] < metrics["examples"]:
        risk = _fit_risk_expression(snapshots_df.filter("lookback > 0"))
    else:
        # Fitting a classifier requires both classes, so fall back to the smoothed base rate.
        risk = F.lit((metrics["lapses"] + 1) / (metrics["examples"] + 2))
    current_df = snapshots_df.filter("lookback = 0")
    return current_df.select("customer_id", "days_silent", "lapsed", risk.alias("risk"))


def _fit_risk_expression(examples_df: DataFrame) -> Column:
    """Fit the regression and return it as a column expression, so scoring needs no model object."""
    features = [F.log1p(F.expr(feature)) for feature in _FEATURES]
    training_df = examples_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.expr("double(lapsed) AS label"),
    )
    lr_model = LogisticRegression(regParam=0.005, maxIter=30, tol=1e-3).fit(training_df)
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, lr_model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(lr_model.intercept))))


def _build_snapshots(lines_df: DataFrame, as_of: date, horizon_days: int) -> DataFrame:
    """Build each customer's point-in-time features and label, `lookback` periods before `as_of`."""
    order_days_df = (
        lines_df.select(
            "customer_id", F.datediff(F.lit(as_of), "order_date").alias("age")
        )
        .filter(F.col("age") > -horizon_days)
        .distinct()
        .withColumn("lookback", F.expr(f"explode(sequence(0, {_LOOKBACKS}))"))
        .withColumn("age", F.expr(f"bigint(age - lookback * {horizon_days})"))
    )
    return (
        order_days_df.groupBy("customer_id", "lookback")
        .agg(
            F.expr("min(age) FILTER (WHERE age > 0) AS days_silent"),
            F.expr("max(age) AS days_known"),
            F.expr("count_if(age > 0) AS order_days"),
            F.expr(f"count_if(age BETWEEN 1 AND {horizon_days}) AS recent_days"),
            F.expr("count_if(age BETWEEN 1 AND 365) AS days_in_year"),
            F.expr(f"count_if(age BETWEEN {1 - horizon_days} AND 0) = 0 AS lapsed"),
        )
        .filter("order_days > 0")
    )
