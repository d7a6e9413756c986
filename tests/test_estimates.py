from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from orderloom import SalesModel
from orderloom.reports import estimates, queries
from orderloom.schemas import CUSTOMER, ORDER_DETAIL
from tests.support import connect_duckdb, collect_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_customers_are_close_to_exact_counts(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT country_id, date_trunc('quarter', order_date)::DATE AS quarter_start,
               count(*), count(DISTINCT customer_id)
        FROM order_details JOIN model_customers USING (customer_id)
        GROUP BY GROUPING SETS ((country_id, quarter_start), (country_id))""")
    expected = {
        (country, quarter): (num_lines, pytest.approx(num_customers, rel=0.03))
        for country, quarter, num_lines, num_customers in exact.fetchall()
    }
    actual = collect_rows(queries.approx_active_customers(spark, data_dir))
    assert {row[:2]: row[2:] for row in actual} == expected and len(actual) == len(
        expected
    )


def test_sketches_are_accurate_at_high_cardinality(spark):
    tables = {
        CUSTOMER: spark.range(200_000).selectExpr(
            "id AS customer_id", "1 AS country_id"
        ),
        ORDER_DETAIL: spark.range(400_000).selectExpr(
            "id DIV 2 AS customer_id",
            "make_date(2020, 1 + int(id % 4) * 3, 1) AS order_date",
        ),
    }
    result_df = estimates.active_customers(
        estimates.customer_sketches(SalesModel(tables.get))
    )
    counts = sorted(row.active_customers for row in result_df.collect())
    assert counts == pytest.approx([100_000] * 4 + [200_000], rel=0.03)


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT product_category_id, year(order_date),
               list_sort(list((product_unit_price * quantity_ordered)::DOUBLE))
        FROM order_details JOIN model_products USING (product_id)
        GROUP BY ALL""")
    groups = {row[:2]: row[2] for row in exact.fetchall()}
    for row in collect_rows(queries.approx_line_amount_quantiles(spark, data_dir)):
        amounts, num_lines = groups.pop(row[:2]), row[2]
        assert num_lines == len(amounts)
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert value in amounts
            assert bisect_left(amounts, value) <= (quantile + 0.001) * num_lines + 1
            assert bisect_right(amounts, value) >= (quantile - 0.001) * num_lines - 1
    assert not groups


def test_best_sellers_finds_heavy_hitters_in_long_tailed_data(spark):
    lines_df = spark.range(100_000, numPartitions=40).selectExpr(
        "CASE WHEN id < 500 THEN -1 WHEN id < 999 THEN -2 WHEN id % 100 = 0 THEN -3 ELSE id END"
        " AS product_id"
    )
    result_df = estimates.best_sellers(lines_df)
    assert sorted(collect_rows(result_df)) == [(-3, 990, 100_000), (-1, 500, 100_000)]


def test_affinity_matches_pagerank_of_copurchase_graph(spark, data_dir):
    edges = connect_duckdb(data_dir).sql("""
        WITH items AS (
            SELECT DISTINCT customer_id, order_date, product_id
            FROM order_details WHERE quantity_ordered > 0)
        SELECT a.product_id AS a, b.product_id AS b, count(*) AS weight
        FROM items a JOIN items b USING (customer_id, order_date)
        WHERE a.product_id <> b.product_id
        GROUP BY ALL""")
    weights = (
        edges.df()
        .pivot(index="a", columns="b", values="weight")
        .fillna(0)
        .astype(float)
    )
    coefficients = np.eye(len(weights)) - 0.85 * (weights / weights.sum()).to_numpy()
    exact = np.linalg.solve(coefficients, np.full(len(weights), 0.15))
    result_df = queries.product_affinity_rank(spark, data_dir)
    products, degrees, scores = zip(*sorted(collect_rows(result_df)))
    assert list(zip(products, degrees)) == list((weights > 0).sum().items())
    assert scores == pytest.approx(exact, rel=0.01)
