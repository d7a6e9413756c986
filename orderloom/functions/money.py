"""Monetary expressions. Sums use exact decimals, so totals never depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount() -> Column:
    """Return the order line amount: unit price times quantity."""
    return F.expr("product_unit_price * quantity_ordered")


def to_report_amount(amount: Column | str, scale: int | None = None) -> Column:
    """Cast an exact amount to double for reporting, first rounding to `scale` places if given.

    Rounding is HALF_UP: ties round away from zero.
    """
    if scale is not None:
        return F.round(amount, scale).cast("double")
    return (F.col(amount) if isinstance(amount, str) else amount).cast("double")
