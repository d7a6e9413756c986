"""The sales model: an order-line fact table and five dimension tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from orderloom.functions.money import line_amount
from orderloom.functions.text import full_name
from orderloom.schemas import (
    CATEGORY,
    COUNTRY,
    CUSTOMER,
    ORDER_DETAIL,
    PRODUCT,
    REGION,
    ModelTable,
)


class SalesModel:
    """The six sales tables with snake_case columns, each loaded by `load_table` on first use.

    No dimension is assumed to be small: joins carry no broadcast hint, so Spark broadcasts a
    side only after checking its size, and otherwise shuffles with adaptive skew handling.
    """

    def __init__(self, load_table: Callable[[ModelTable], DataFrame]):
        self.table = cache(load_table)

    @property
    def regions(self) -> DataFrame:
        return self.table(REGION)

    @property
    def countries(self) -> DataFrame:
        return self.table(COUNTRY)

    @property
    def customers(self) -> DataFrame:
        return self.table(CUSTOMER)

    @property
    def categories(self) -> DataFrame:
        return self.table(CATEGORY)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCT)

    @property
    def lines(self) -> DataFrame:
        return self.table(ORDER_DETAIL)

    @property
    def named_customers(self) -> DataFrame:
        """Customers with their full name as `customer_name`."""
        return self.customers.withColumn("customer_name", full_name())

    @property
    def priced_lines(self) -> DataFrame:
        """Order lines inner-joined to products, with each line's `amount`."""
        return self.price(self.lines)

    def price(self, lines: DataFrame) -> DataFrame:
        """Join `lines` to products and add the exact `amount`. Unmatched lines are dropped."""
        return lines.join(self.products, "product_id").withColumn(
            "amount", line_amount()
        )
