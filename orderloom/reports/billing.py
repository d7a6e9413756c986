"""Reports on the flat table, where each order line has its actual billed price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import month_index, month_start
from orderloom.functions.money import line_amount, to_report_amount
from orderloom.operators.picking import rank_within_group

_PRICING_COLUMNS = ["product_unit_price", "quantity_ordered"]


def geography_rollup(orders: DataFrame) -> DataFrame:
    """Roll up lines, buyers and sales by city (depth 3), country (2), region (1) and overall (0)."""
    geo_columns = ["region", "country", "city"]
    # Pre-aggregate by buyer so the rollup expands one row per buyer rather than every order line.
    buyer_totals = orders.groupBy(*geo_columns, "customer_name").agg(
        F.count("*").alias("lines"), F.sum(line_amount()).alias("amount")
    )
    totals = buyer_totals.rollup(*geo_columns).agg(
        F.expr(f"bigint({len(geo_columns)} - bit_count(grouping_id())) AS depth"),
        F.sum("lines").alias("order_lines"),
        F.count_distinct("customer_name").alias("buyers"),
        to_report_amount(F.sum("amount")).alias("total_sales"),
    )
    return totals.select("depth", *geo_columns, "order_lines", "buyers", "total_sales")


def top_products(orders: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` products by billed sales in each category, including ties."""
    key_columns = ["product_category", "product_name"]
    totals = (
        orders.dropna(subset=key_columns + _PRICING_COLUMNS)
        .groupBy(*key_columns)
        .agg(
            F.sum("quantity_ordered").alias("units"),
            F.sum(line_amount()).alias("amount"),
        )
    )
    return rank_within_group(totals, ["product_category"], "amount", top_n).select(
        *key_columns,
        "units",
        to_report_amount("amount").alias("total_sales"),
        F.col("rank").alias("sales_rank"),
    )


def monthly_growth(orders: DataFrame) -> DataFrame:
    """Return monthly sales per country with month-over-month and year-over-year changes.

    A change is null if the comparison month had no sales; there is no fallback to an earlier month.
    """
    monthly_sales = (
        orders.dropna(subset=["country", "order_date", *_PRICING_COLUMNS])
        .groupBy("country", month_start("order_date"))
        .agg(F.sum(line_amount()).alias("amount"))
        .withColumn("month_index", month_index("month_start"))
    )
    country_window = Window.partitionBy("country").orderBy("month_index")

    def compute_change(months_back: int) -> Column:
        prior_amount = F.max("amount").over(
            country_window.rangeBetween(-months_back, -months_back)
        )
        return to_report_amount(F.col("amount") - prior_amount)

    return monthly_sales.select(
        "country",
        "month_start",
        to_report_amount("amount").alias("total_sales"),
        compute_change(1).alias("month_change"),
        compute_change(12).alias("year_change"),
    )


def price_periods(orders: DataFrame) -> DataFrame:
    """Group each product's consecutive sales days into periods with the same maximum billed price.

    Using the daily maximum ignores discounts. Lines are aggregated by day first, so each window
    partition has at most one row per date.
    """
    daily_prices = (
        orders.dropna(subset=["product_name", "product_unit_price", "order_date"])
        .groupBy("product_name", "order_date")
        .agg(F.max("product_unit_price").alias("product_unit_price"))
    )
    product_window = Window.partitionBy("product_name").orderBy("order_date")
    is_new_period = (
        ~F.lag("product_unit_price")
        .over(product_window)
        .eqNullSafe(F.col("product_unit_price"))
    )
    return (
        daily_prices.withColumn("is_new", is_new_period)
        .withColumn("period_no", F.count_if("is_new").over(product_window))
        .groupBy("product_name", "period_no", "product_unit_price")
        .agg(
            F.min("order_date").alias("first_day"),
            F.max("order_date").alias("last_day"),
            F.count("*").alias("days_sold"),
        )
    )
