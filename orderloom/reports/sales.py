"""The eleven standard sales reports.

Rounding order matters: most reports round after aggregating, while the month ranking rounds each
line. Ranks are always computed before totals are rounded. Entities without order lines are omitted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import (
    month_start,
    quarter_label,
    quarter_start,
    year_number,
)
from orderloom.functions.money import to_report_amount
from orderloom.model import SalesModel
from orderloom.operators.gaps import longest_gaps
from orderloom.operators.picking import rank_within_group
from orderloom.scratch import materialize

TOP_CUSTOMERS = 5

# A customer ID or full name. A name shared by several customers resolves to the highest ID.
Customer = int | str


class SalesReports:
    """Sales reports for one model. Order lines are aggregated by customer before joining names.

    With `share_totals`, lines are priced and aggregated once and the totals are materialized, so
    running several reports does not repeat the expensive scan.
    """

    def __init__(self, model: SalesModel, *, share_totals: bool = False):
        self._model = model
        self._share_totals = share_totals
        self._written: dict[str, DataFrame] = {}
        self._lock = Lock()

    def all(self, customers: Sequence[Customer]) -> dict[str, Callable[[], DataFrame]]:
        """Map report names to callables, binding `customers` to the two per-customer reports."""
        return {
            "customer_order_lines": partial(self.customer_order_lines, *customers),
            "customer_total": partial(self.customer_total, *customers),
            "sales_by_customer": self.sales_by_customer,
            "sales_by_region": self.sales_by_region,
            "sales_by_country": self.sales_by_country,
            "country_rank_in_region": self.country_rank_in_region,
            "top_country_per_region": self.top_country_per_region,
            "quarterly_customer_sales": self.quarterly_customer_sales,
            "top_customers_per_quarter": self.top_customers_per_quarter,
            "month_sales_rank": self.month_sales_rank,
            "longest_order_gap": self.longest_order_gap,
        }

    def customer_order_lines(self, *customers: Customer) -> DataFrame:
        """Return each given customer's lines sorted by order ID, with totals rounded to cents."""
        return _build_order_lines_report(self._lines_of(customers))

    def customer_total(self, *customers: Customer) -> DataFrame:
        """Return total sales for each given customer, rounded to cents."""
        return _build_customer_totals_report(self._lines_of(customers))

    def sales_by_customer(self) -> DataFrame:
        """Return total sales per customer ID (not name), rounded to cents, in descending order."""
        totals = _sum_by(self._sales, "customer_id")
        named_totals = totals.join(self._model.named_customers, "customer_id")
        return _sort_totals_desc(
            named_totals, "customer_name AS Name", "customer_id", places=2
        )

    def sales_by_region(self) -> DataFrame:
        """Return total sales per region, rounded to cents, in descending order."""
        named_totals = _sum_by(self._countries, "region_id").join(
            self._model.regions, "region_id"
        )
        return _sort_totals_desc(
            named_totals, "region AS Region", "region_id", places=2
        )

    def sales_by_country(self) -> DataFrame:
        """Return total sales per country, rounded to whole units, in descending order."""
        return _sort_totals_desc(
            self._countries, "country AS Country", "country_id", places=0
        )

    def country_rank_in_region(self, best: int | None = None) -> DataFrame:
        """Rank countries by sales, partitioned by region name, up to rank `best`."""
        country_totals = self._countries.join(self._model.regions, "region_id")
        return (
            rank_within_group(country_totals, ["region"], "amount", best)
            .orderBy("region", "rank", "country_id")
            .select("region", "country", to_report_amount("amount", 0), "rank")
            .toDF("Region", "Country", "CountryTotal", "TotalRank")
        )

    def top_country_per_region(self) -> DataFrame:
        """Return the country with the highest sales in each region, including ties."""
        top_countries = self.country_rank_in_region(best=1)
        return top_countries.withColumnRenamed("TotalRank", "CountryRegionalRank")

    def quarterly_customer_sales(self) -> DataFrame:
        """Return total sales per customer and calendar quarter, rounded to whole units."""
        sorted_totals = self.quarterly_amounts().orderBy("quarter_start", "customer_id")
        return sorted_totals.select(*_quarterly_columns())

    def top_customers_per_quarter(self, best: int = TOP_CUSTOMERS) -> DataFrame:
        """Return customers up to sales rank `best` in each calendar quarter, including ties."""
        return format_quarterly_ranking(
            rank_within_group(
                self.quarterly_amounts(), ["quarter_start"], "amount", best
            )
        )

    def month_sales_rank(self) -> DataFrame:
        """Rank calendar months by sales across all years, rounding each line to whole units."""
        monthly_sales = self._sales.groupBy(
            F.month("order_date").alias("month_no")
        ).agg(F.sum("rounded_amount").alias("amount"))
        month_name = F.expr("date_format(make_date(2000, month_no, 1), 'MMMM')")
        return (
            rank_within_group(monthly_sales, [], "amount")
            .orderBy("rank", "month_no")
            .select(month_name, to_report_amount("amount"), "rank")
            .toDF("Month", "Total", "TotalRank")
        )

    def longest_order_gap(self) -> DataFrame:
        """Return each customer's longest gap between consecutive orders, in descending order."""
        return (
            longest_gaps(self._model.lines)
            .join(self._model.customers, "customer_id")
            .join(self._model.countries, "country_id")
            .orderBy(F.desc("gap_days"), F.desc("customer_id"))
            .selectExpr(
                "customer_id AS CustomerID",
                "first_name AS FirstName",
                "last_name AS LastName",
                "country AS Country",
                "order_date AS OrderDate",
                "previous_order_date AS PreviousOrderDate",
                "double(gap_days) AS MaxDaysWithoutOrder",
            )
        )

    def quarterly_amounts(self) -> DataFrame:
        """Return the unrounded `amount` per `customer_id` and `quarter_start`."""
        return _sum_by(self._sales, "customer_id", quarter_start("order_date"))

    @property
    def _sales(self) -> DataFrame:
        """Amounts by customer and date, at line grain or, with `share_totals`, at monthly grain."""
        lines = self._model.priced_lines.withColumn("rounded_amount", F.round("amount"))
        if not self._share_totals:
            return lines
        by_customer_month = lines.groupBy(
            "customer_id", month_start("order_date").alias("order_date")
        )
        agg_exprs = [
            F.sum(column).alias(column) for column in ("amount", "rounded_amount")
        ]
        return self._shared(by_customer_month.agg(*agg_exprs), "monthly-sales")

    @property
    def _countries(self) -> DataFrame:
        customer_totals = _sum_by(self._sales, "customer_id").join(
            self._model.customers, "customer_id"
        )
        country_totals = _sum_by(customer_totals, "country_id").join(
            self._model.countries, "country_id"
        )
        return (
            self._shared(country_totals, "country-sales")
            if self._share_totals
            else country_totals
        )

    def _shared(self, totals: DataFrame, label: str) -> DataFrame:
        """Materialize `totals` once per `label` and reuse the result. Thread-safe."""
        with self._lock:
            if label not in self._written:
                self._written[label] = materialize(totals, label)
            return self._written[label]

    def _lines_of(self, customers: Sequence[Customer]) -> DataFrame:
        """Return the priced order lines for `customers`, with a `Name` column.

        One ID per requested customer is collected first so the filter pushes down to the Parquet scan.
        """
        names = [customer for customer in customers if isinstance(customer, str)]
        ids = [customer for customer in customers if not isinstance(customer, str)]
        customer_lookup = self._model.named_customers.select(
            "customer_name", "customer_id"
        )
        name_matches = (
            customer_lookup.filter(F.col("customer_name").isin(names))
            .groupBy("customer_name")
            .max()
        )
        id_matches = customer_lookup.filter(F.col("customer_id").isin(ids))
        names_by_id = {
            customer_id: name
            for name, customer_id in name_matches.union(id_matches).collect()
        }
        name_map = F.map_from_arrays(
            F.lit(list(names_by_id)).cast("array<bigint>"),
            F.lit(list(names_by_id.values())).cast("array<string>"),
        )
        lines = self._model.lines.filter(F.col("customer_id").isin(list(names_by_id)))
        return self._model.price(lines).withColumn(
            "Name", name_map[F.col("customer_id")]
        )


def format_quarterly_ranking(ranked_totals: DataFrame) -> DataFrame:
    """Sort and format quarterly customer totals that have a `rank` column."""
    sorted_totals = ranked_totals.orderBy("quarter_start", "rank", "customer_id")
    return sorted_totals.select(
        *_quarterly_columns(), F.col("rank").alias("CustomerRank")
    )


def _build_order_lines_report(named: DataFrame) -> DataFrame:
    return named.orderBy("Name", "customer_id", "order_id").select(
        "Name",
        F.col("product_name").alias("ProductName"),
        F.col("order_date").alias("OrderDate"),
        to_report_amount("product_unit_price").alias("ProductUnitPrice"),
        F.col("quantity_ordered").alias("QuantityOrdered"),
        to_report_amount("amount", 2).alias("Total"),
    )


def _build_customer_totals_report(named: DataFrame) -> DataFrame:
    return _sum_by(named, "customer_id", "Name").select(
        "Name", to_report_amount("amount", 2).alias("Total")
    )


# Per-customer report builders. Each takes priced order lines with a `Name` column.
CUSTOMER_REPORTS = {
    "customer_order_lines": _build_order_lines_report,
    "customer_total": _build_customer_totals_report,
}


def _sum_by(df: DataFrame, *key_columns: Column | str) -> DataFrame:
    return df.groupBy(*key_columns).agg(F.sum("amount").alias("amount"))


def _sort_totals_desc(
    totals: DataFrame, label_sql: str, tiebreaker: str, places: int
) -> DataFrame:
    sorted_totals = totals.orderBy(F.round("amount", places).desc(), tiebreaker)
    return sorted_totals.select(
        F.expr(label_sql), to_report_amount("amount", places).alias("Total")
    )


def _quarterly_columns() -> list[Column]:
    return [
        quarter_label("quarter_start").alias("Quarter"),
        year_number("quarter_start").alias("Year"),
        F.col("customer_id").alias("CustomerID"),
        to_report_amount("amount", 0).alias("Total"),
    ]
