"""Column expressions for names and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, plus the information separators U+001C to U+001F.
WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1C-\x1F"


def full_name() -> Column:
    """Concatenate `first_name` and `last_name`, separated by a space."""
    return F.expr("concat(first_name, ' ', last_name)")


def name_parts() -> dict[str, Column]:
    """Split `customer_name` at the first space into `first_name` and `last_name`."""
    return {
        "first_name": F.expr("substring_index(customer_name, ' ', 1)"),
        "last_name": F.expr("substring(customer_name, instr(customer_name, ' ') + 1)"),
    }


def or_empty(column: str) -> Column:
    """Replace nulls with empty strings, keeping the column name."""
    return F.expr(f"coalesce(`{column}`, '') AS `{column}`")


def empty_to_null(column: str) -> Column:
    """Replace empty strings with nulls, keeping the column name."""
    return F.expr(f"nullif(`{column}`, '') AS `{column}`")


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, trim surrounding spaces and collapse repeated spaces."""
    return F.regexp_replace(F.trim(F.lower(text)), " {2,}", " ")


def strip_whitespace(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace. Spark's `trim` only removes U+0020."""
    return F.regexp_extract(
        text, rf"(?s)\A[{WHITESPACE_CHARS}]*+(.*[^{WHITESPACE_CHARS}])?", 1
    )
