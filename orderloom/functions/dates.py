"""Column expressions for dates and calendar periods."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_literal(value: date | None) -> Column:
    """Return a date literal column. Unlike `lit`, this supports any year from 1 to 9999."""
    return F.lit(value and value.isoformat()).cast("date")


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month, aliased as `month_start`."""
    return F.trunc(date_col, "month").alias("month_start")


def quarter_start(date_col: Column | str) -> Column:
    """Return the first day of the calendar quarter, aliased as `quarter_start`."""
    return F.trunc(date_col, "quarter").alias("quarter_start")


def quarter_label(date_col: Column | str) -> Column:
    """Return the quarter as a label from `Q1` to `Q4`."""
    return F.concat(F.lit("Q"), F.quarter(date_col).cast("string"))


def year_number(date_col: Column | str) -> Column:
    """Return the year as a bigint, the type used for all integer report columns."""
    return F.year(date_col).cast("bigint")


def month_index(date_col: Column | str) -> Column:
    """Return months since year 0, so consecutive months differ by one across year boundaries."""
    return F.year(date_col) * 12 + F.month(date_col) - 1
