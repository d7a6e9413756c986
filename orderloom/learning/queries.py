"""Run the ML models on a data folder, with cutoffs that hold out later orders for evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.learning.forecast import forecast_demand
from orderloom.learning.lapse import predict_lapse_risk
from orderloom.learning.recommendations import recommend
from orderloom.learning.segments import segment_customers
from orderloom.sources.folder import read_model, read_table

SECOND_HALF = date(2023, 7, 1)
LAST_QUARTER = date(2023, 10, 1)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(read_model(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten not-yet-purchased products per customer for the second half of 2023."""
    return recommend(read_table(spark, data_dir, "order_details"), SECOND_HALF)


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual units per category for the second half of 2023."""
    return forecast_demand(read_model(spark, data_dir), SECOND_HALF)


def customer_lapse_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's risk of placing no order in the 90 days from 1 October 2023."""
    return predict_lapse_risk(
        read_table(spark, data_dir, "order_details"), LAST_QUARTER
    )
