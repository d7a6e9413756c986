"""Report queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.reports import billing, customers, estimates, products, trends
from orderloom.reports.sales import SalesReports
from orderloom.schemas import QUARTERLY_FIGURES
from orderloom.sources.folder import read_model, read_table
from orderloom.sources.text_lines import extract_data_lines
from orderloom.sources.typed_csv import parse_typed_lines

# Names of the customers covered by the standard per-customer reports.
KEY_ACCOUNTS = ("Orvane Teskwholt", "Ilveth dul Marrowisk")


def customer_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key accounts' order lines with product, price and line total."""
    return _load_sales_reports(spark, data_dir).customer_order_lines(*KEY_ACCOUNTS)


def customer_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales for each key account."""
    return _load_sales_reports(spark, data_dir).customer_total(*KEY_ACCOUNTS)


def sales_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per customer, in descending order."""
    return _load_sales_reports(spark, data_dir).sales_by_customer()


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per region, in descending order."""
    return _load_sales_reports(spark, data_dir).sales_by_region()


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per country, rounded to whole units, in descending order."""
    return _load_sales_reports(spark, data_dir).sales_by_country()


def country_rank_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by sales within each region."""
    return _load_sales_reports(spark, data_dir).country_rank_in_region()


def top_country_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country with the highest sales in each region."""
    return _load_sales_reports(spark, data_dir).top_country_per_region()


def quarterly_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per customer and calendar quarter."""
    return _load_sales_reports(spark, data_dir).quarterly_customer_sales()


def top_customers_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best customers of each calendar quarter."""
    return _load_sales_reports(spark, data_dir).top_customers_per_quarter()


def month_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank calendar months by total sales across all years."""
    return _load_sales_reports(spark, data_dir).month_sales_rank()


def longest_order_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's longest gap in days between consecutive orders."""
    return _load_sales_reports(spark, data_dir).longest_order_gap()


def sales_rollup_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed sales and buyer counts by region, country and city, with subtotals."""
    return billing.geography_rollup(read_table(spark, data_dir, "flat_orders"))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by billed sales in each category."""
    return billing.top_products(read_table(spark, data_dir, "flat_orders"))


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly billed sales per country with month-over-month and year-over-year changes."""
    return billing.monthly_growth(read_table(spark, data_dir, "flat_orders"))


def product_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history from the flat table; the model stores only one price."""
    return billing.price_periods(read_table(spark, data_dir, "flat_orders"))


def rolling_country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per country with rolling 28-day and year-to-date totals."""
    return trends.rolling_country_sales(read_model(spark, data_dir))


def quarterly_sales_vs_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quarterly customer sales with targets."""
    lines = extract_data_lines(read_table(spark, data_dir, "target_lines"))
    targets = parse_typed_lines(lines, QUARTERLY_FIGURES).filter("reason IS NULL")
    return trends.sales_vs_targets(read_model(spark, data_dir), targets)


def overdue_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who have been inactive for longer than their longest previous order gap."""
    return customers.overdue_customers(read_table(spark, data_dir, "order_details"))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores from 1 to 5 for each customer."""
    return customers.rfm_scores(read_model(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and sales for each quarterly cohort of new customers."""
    return customers.cohort_retention(read_model(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A (top 80% of sales), B (next 15%) or C (the rest)."""
    return products.abc_classes(read_model(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs ordered by the same customer on the same day, with their lift."""
    return products.bought_together(read_table(spark, data_dir, "order_details"))


def product_affinity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return products.affinity_rank(read_table(spark, data_dir, "order_details"))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers per country and quarter, and per country overall."""
    return estimates.active_customers(
        estimates.customer_sketches(read_model(spark, data_dir))
    )


def approx_line_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of line amounts per product category and year."""
    return estimates.line_amount_quantiles(read_model(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that appear on at least 0.5% of all order lines."""
    return estimates.best_sellers(read_table(spark, data_dir, "order_details"))


def _load_sales_reports(spark: SparkSession, data_dir: str) -> SalesReports:
    return SalesReports(read_model(spark, data_dir))
