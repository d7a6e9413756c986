"""Segment customers with k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import to_report_amount
from orderloom.model import SalesModel
from orderloom.reports.customers import customer_activity

_MEASURES = ("recency_days", "order_days", "total_sales")
_MAX_ITERATIONS = 50
# Fitting converges once no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.01


def segment_customers(
    model: SalesModel, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each buyer's RFM measures and `segment`, numbered by ascending centroid sales.

    The measures are heavy-tailed, so they are log-transformed and standardized before clustering.
    """
    activity_df, _ = customer_activity(model)
    activity_df = activity_df.withColumn("total_sales", to_report_amount("total_sales"))
    scaled_features = _standardize_measures(activity_df)
    if not scaled_features:
        return activity_df.withColumn("segment", F.lit(1).cast("bigint"))
    features_df = activity_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    kmeans_model = KMeans(
        k=num_segments, seed=seed, maxIter=_MAX_ITERATIONS, tol=_CONVERGENCE_TOLERANCE
    ).fit(features_df)
    centroids = kmeans_model.clusterCenters()
    clusters_by_sales = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    segment = F.array_position(F.lit(clusters_by_sales), F.col("prediction")).alias(
        "segment"
    )
    return kmeans_model.transform(features_df).select(*activity_df.columns, segment)


def _standardize_measures(activity_df: DataFrame) -> list[Column]:
    """Return z-scores of the log-transformed measures, excluding any with zero variance."""
    log_cols = [F.expr(f"log1p(greatest({measure}, 0))") for measure in _MEASURES]
    stat_exprs = [
        F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
        for col in log_cols
    ]
    column_stats = zip(log_cols, activity_df.agg(*stat_exprs).first())
    return [
        (col - mean) / stddev
        for col, (mean, stddev, has_variance) in column_stats
        if has_variance
    ]
