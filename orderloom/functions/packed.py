"""Parse and format packed lists: semicolon-delimited values with no escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.schemas import FLAT_ORDERS

SEPARATOR = ";"

_DAY_OF_ANY_YEAR = (
    "(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])"
    "|(?:0[13-9]|1[0-2])(?:29|30)"
    "|(?:0[13578]|1[02])31"
)
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = f"(?:[0-9]{{2}}{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"

# Element validation patterns. A date must be a valid YYYYMMDD date and may have any suffix.
VALID_QUANTITY_PATTERN = " *+[+-]?[0-9]{1,9} *+"
VALID_PRICE_PATTERN = " *+[+-]?[0-9]{1,9}(?:[.][0-9]{1,4})? *+"
VALID_DATE_PATTERN = (
    f"(?:(?!0000)[0-9]{{4}}(?:{_DAY_OF_ANY_YEAR})|{_LEAP_YEAR}0229)[^;]*+"
)


def split_elements(field: str) -> Column:
    """Split the field into an array, keeping empty elements. Null yields one empty element."""
    return F.expr(f"split(coalesce(`{field}`, ''), '{SEPARATOR}')")


def element_count(field: str) -> Column:
    """Return the size of `split_elements(field)` without building the array."""
    separator_count = (
        f"octet_length(`{field}`) - octet_length(replace(`{field}`, '{SEPARATOR}'))"
    )
    return F.expr(f"coalesce({separator_count}, 0) + 1")


def count_leading_valid_elements(field: str, pattern: str) -> Column:
    """Count the elements that match `pattern` before the first mismatch.

    A possessive regex scans the packed text once, with no backtracking regardless of list length.
    """
    terminated = f"concat(coalesce(`{field}`, ''), '{SEPARATOR}')"
    valid_prefix = f"regexp_extract({terminated}, r'^(?:{pattern}{SEPARATOR})*+', 0)"
    return F.expr(f"size(split({valid_prefix}, '{SEPARATOR}')) - 1")


def typed_element(field: str, text: Column | None = None) -> Column:
    """Cast a validated list element to its schema type. `text` defaults to the `field` column."""
    text = F.col(field) if text is None else text
    if FLAT_ORDERS[field] == "date":
        date_parts = [
            F.substring(text, *span).cast("int") for span in ((1, 4), (5, 2), (7, 2))
        ]
        return F.make_date(*date_parts).alias(field)
    return text.cast(FLAT_ORDERS[field]).alias(field)


def to_packed_element(field: str) -> Column:
    """Format a typed column as a list element, replacing embedded separators with commas."""
    if FLAT_ORDERS[field] == "date":
        return F.date_format(field, "yyyyMMdd").alias(field)
    return F.expr(
        f"replace(CAST(`{field}` AS string), '{SEPARATOR}', ',') AS `{field}`"
    )
