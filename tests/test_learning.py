"""Check that ML outputs are valid on any dataset and beat naive baselines on held-out orders."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom import SalesModel
from orderloom.learning import queries
from orderloom.learning.forecast import forecast_demand
from orderloom.learning.lapse import predict_lapse_risk
from orderloom.learning.queries import LAST_QUARTER, SECOND_HALF
from orderloom.learning.recommendations import recommend
from orderloom.learning.segments import segment_customers
from orderloom.reports.queries import customer_rfm_scores
from orderloom.schemas import ORDER_DETAIL, PRODUCT
from orderloom.sources.folder import read_model
from orderloom.sqlfiles import sql_for
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    connect_duckdb,
    make_model,
    collect_rows,
)

TEA_PRODUCT_ROWS = [(1, "Tea", Decimal("0.1"), 7)]


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def build_model_before(spark, data_dir, cutoff_date):
    model = read_model(spark, data_dir)
    train_df = model.lines.filter(F.col("order_date") < cutoff_date)
    return SalesModel({ORDER_DETAIL: train_df, PRODUCT: model.products}.get)


def test_segmentation_converges_to_compact_clusters(spark, data_dir, medium_dir):
    result_df = queries.customer_segments(spark, data_dir)
    rfm_columns = "customer_id, recency_days, order_days, total_sales"
    reference_sql = f"SELECT {rfm_columns} FROM ({sql_for(customer_rfm_scores)})"
    assert_matches_sql(result_df.drop("segment"), reference_sql, data_dir)

    values = np.array(collect_rows(result_df.drop("customer_id")))
    log_features = np.log1p(values[:, :3].clip(0))
    labels = values[:, 3].astype(int) - 1
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    centroids = np.array(
        [scaled_features[labels == label].mean(axis=0) for label in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() > 0.97
    assert (np.diff(centroids[:, 2]) >= 0).all()
    if data_dir == medium_dir:
        assert ((scaled_features - centroids[labels]) ** 2).sum() < 0.3 * (
            scaled_features**2
        ).sum()


@pytest.mark.parametrize("customers", [1, 7])
def test_identical_customers_form_one_segment(spark, customers):
    lines = [
        (customer_id, customer_id, 1, date(2020, 1, 1), 1)
        for customer_id in range(customers)
    ]
    model = make_model(
        spark, {"order_details": lines, "model_products": TEA_PRODUCT_ROWS}
    )
    assert collect_multiset(segment_customers(model), "segment") == {(1,): customers}


def test_recommendations_rank_unpurchased_products_and_beat_popularity_baseline(
    spark, data_dir, medium_dir
):
    train_purchases = defaultdict(set)
    holdout_purchases = set()
    purchases_sql = """
        SELECT customer_id, product_id, order_date FROM order_details WHERE quantity_ordered > 0"""
    for customer, product, order_date in (
        connect_duckdb(data_dir).sql(purchases_sql).fetchall()
    ):
        if order_date < SECOND_HALF:
            train_purchases[customer].add(product)
        else:
            holdout_purchases.add((customer, product))
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    result = sorted(collect_rows(queries.product_recommendations(spark, data_dir)))
    recommendations = defaultdict(list)
    hits = 0
    baseline_hits = 0
    for customer, *recommendation in result:
        recommendations[customer].append(recommendation)
    assert set(recommendations) <= set(train_purchases)
    for customer, products in train_purchases.items():
        eligible = [product for product in popular_products if product not in products]
        ranks, recommended, scores = (
            [row[i] for row in recommendations[customer]] for i in range(3)
        )
        assert ranks == list(range(1, min(10, len(eligible)) + 1))
        assert len(set(recommended) & set(eligible)) == len(ranks)
        assert scores == sorted(scores, reverse=True)
        hits += sum((customer, product) in holdout_purchases for product in recommended)
        baseline_hits += sum(
            (customer, product) in holdout_purchases for product in eligible[:10]
        )
    if data_dir == medium_dir:
        assert hits > 1.15 * baseline_hits
        train_df = build_model_before(spark, data_dir, SECOND_HALF).lines.repartition(3)
        assert sorted(collect_rows(recommend(train_df, SECOND_HALF))) == result


def test_forecast_beats_trailing_year_mean_baseline(spark, data_dir, medium_dir):
    result_df = queries.category_demand_forecast(spark, data_dir)
    reference_sql = """
        SELECT product_category_id, month::DATE AS month_start,
               coalesce(sum(quantity_ordered) FILTER (date_trunc('month', order_date) = month), 0)
                   AS actual_units,
               coalesce(sum(quantity_ordered)
                   FILTER (order_date BETWEEN '2022-07-01' AND '2023-06-30'), 0) / 12
                   AS baseline_units
        FROM order_details JOIN model_products USING (product_id),
             range(DATE '2023-07-01', DATE '2024-01-01', INTERVAL 1 MONTH) months (month)
        GROUP BY product_category_id, month
        HAVING min(order_date) < '2023-07-01'"""
    assert_matches_sql(result_df.drop("forecast_units"), reference_sql, data_dir)
    actual, baseline, forecast = np.array(
        [row[2:] for row in sorted(collect_rows(result_df))]
    ).T
    without_holdout_df = forecast_demand(
        build_model_before(spark, data_dir, SECOND_HALF), SECOND_HALF
    )
    assert [
        row[-1] for row in sorted(collect_rows(without_holdout_df))
    ] == pytest.approx(forecast)
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    if data_dir == medium_dir:
        assert abs(forecast - actual).sum() < 0.7 * abs(baseline - actual).sum()


@pytest.mark.parametrize(
    "history, expected",
    [([10, 20, 30], [40, 50]), ([5], [5, 5]), ([9, 5, 1], [0, 0]), ([-4], [0, 0])],
)
def test_forecast_extrapolates_linear_trend_and_clips_at_zero(spark, history, expected):
    first_month = 13 - len(history)
    lines = [
        (month, 1, 1, date(2020, month, 9), units)
        for month, units in enumerate(history, first_month)
    ]
    model = make_model(
        spark, {"order_details": lines, "model_products": TEA_PRODUCT_ROWS}
    )
    forecast_df = forecast_demand(model, date(2021, 1, 1), months=2).orderBy(
        "month_start"
    )
    assert [row.forecast_units for row in forecast_df.collect()] == pytest.approx(
        expected
    )


def test_lapse_risk_separates_lapsed_from_active_customers(spark, data_dir, medium_dir):
    result_df = queries.customer_lapse_risk(spark, data_dir)
    reference_sql = """
        SELECT customer_id,
               DATE '2023-10-01' - max(order_date) FILTER (order_date < '2023-10-01')
                   AS days_silent,
               NOT bool_or(order_date BETWEEN '2023-10-01' AND '2023-12-29') AS lapsed
        FROM order_details
        GROUP BY customer_id
        HAVING days_silent IS NOT NULL"""
    assert_matches_sql(result_df.drop("risk"), reference_sql, data_dir)
    lapsed, risk = np.array([row[2:] for row in sorted(collect_rows(result_df))]).T
    without_holdout_df = predict_lapse_risk(
        build_model_before(spark, data_dir, LAST_QUARTER).lines, LAST_QUARTER
    )
    assert [
        row[-1] for row in sorted(collect_rows(without_holdout_df))
    ] == pytest.approx(risk, abs=1e-9)
    assert ((0 <= risk) & (risk <= 1)).all()
    if data_dir == medium_dir:
        assert (risk[lapsed == 1, None] > risk[lapsed == 0]).mean() > 0.85
        assert ((risk - lapsed) ** 2).mean() < 0.7 * lapsed.var()


def test_lapse_risk_is_one_half_without_training_history(spark):
    lines_df = make_model(
        spark, {"order_details": [(1, 1, 1, date(2020, 1, 1), 1)]}
    ).lines
    assert collect_rows(predict_lapse_risk(lines_df, date(2020, 1, 3))) == [
        (1, 2, True, 0.5)
    ]
