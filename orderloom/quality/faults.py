"""Validation of packed records.

Lists are validated up to the length of the record's product list; extra elements are ignored.
A record is valid for the model (*loadable*) or for the flat table (*complete*) unless it violates
a rule that blocks that target.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import packed
from orderloom.functions.evaluation import evaluate_once


class RejectedInputError(ValueError):
    """Raised when a strict load encounters records that would otherwise be quarantined."""


@dataclass(frozen=True)
class ValidationRule:
    """A record-level validation rule. Its expressions use the counts from `_with_list_counts`."""

    reason: str
    condition: str
    first_position: str = "NULL"
    blocks_model: bool = True
    blocks_flat: bool = True


def _list_length_rule(list_name: str, blocks_model: bool = True) -> ValidationRule:
    count = f"counts.{list_name}"
    return ValidationRule(
        f"short_{list_name}", f"{count} < counts.product", f"{count} + 1", blocks_model
    )


def _element_format_rule(list_name: str) -> ValidationRule:
    valid_count = f"counts.good_{list_name}"
    return ValidationRule(
        f"bad_{list_name}",
        f"{valid_count} < least(counts.{list_name}, counts.product)",
        f"{valid_count} + 1",
    )


VALIDATION_RULES = (
    ValidationRule(
        "name_without_space",
        "instr(coalesce(customer_name, ''), ' ') = 0",
        blocks_flat=False,
    ),
    _list_length_rule("category"),
    _list_length_rule("description"),
    _list_length_rule("price"),
    _list_length_rule("quantity", blocks_model=False),
    _list_length_rule("date", blocks_model=False),
    _element_format_rule("price"),
    _element_format_rule("quantity"),
    _element_format_rule("date"),
)
MODEL_RULES = tuple(rule for rule in VALIDATION_RULES if rule.blocks_model)
FLAT_RULES = tuple(rule for rule in VALIDATION_RULES if rule.blocks_flat)

_LIST_COLUMNS = {
    "product": "product_name",
    "category": "product_category",
    "description": "product_category_description",
    "price": "product_unit_price",
    "quantity": "quantity_ordered",
    "date": "order_date",
}
_PATTERNS = {
    "price": packed.VALID_PRICE_PATTERN,
    "quantity": packed.VALID_QUANTITY_PATTERN,
    "date": packed.VALID_DATE_PATTERN,
}


def validate_records(
    records: DataFrame, rules: Sequence[ValidationRule] = VALIDATION_RULES
) -> DataFrame:
    """Add `reason`: a comma-separated list of the violated `rules`, or null for a valid record."""
    reasons = ", ".join(
        f"IF({rule.condition}, '{rule.reason}', NULL)" for rule in rules
    )
    is_invalid = " OR ".join(rule.condition for rule in rules)
    reason = F.expr(f"IF({is_invalid}, concat_ws(',', {reasons}), NULL)")
    return _with_list_counts(records).withColumn("reason", reason).drop("counts")


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the records that passed `validate_records`."""
    return validated.filter("reason IS NULL").drop("reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the records that failed `validate_records`, with their `reason`."""
    return validated.filter("reason IS NOT NULL")


def require_no_rejects(validated: DataFrame, order: Sequence[str]) -> None:
    """Raise `RejectedInputError` identifying the first rejected record, if there is one."""
    first_rejected = (
        filter_rejected(validated).select(*order, "reason").orderBy(*order).first()
    )
    if first_rejected:
        location = ", ".join(f"{column} {first_rejected[column]}" for column in order)
        raise RejectedInputError(f"{location}: {first_rejected.reason}")


def list_violations(
    records: DataFrame, keep: Sequence[str] = ("record_no",)
) -> DataFrame:
    """Return one row per record and violated rule, with the first invalid position and blocked targets."""
    checks = ", ".join(
        f"""named_struct(
            'applies', {rule.condition}, 'reason', '{rule.reason}',
            'first_position', bigint({rule.first_position}),
            'blocks_model', {rule.blocks_model}, 'blocks_flat', {rule.blocks_flat})"""
        for rule in VALIDATION_RULES
    )
    results = _with_list_counts(records).selectExpr(*keep, f"inline(array({checks}))")
    return results.filter("applies").drop("applies")


def _with_list_counts(records: DataFrame) -> DataFrame:
    """Add `counts`: each list's length and, for typed lists, the number of leading valid elements."""
    sizes = [
        packed.element_count(column).alias(list_name)
        for list_name, column in _LIST_COLUMNS.items()
    ]
    valid_counts = [
        packed.count_leading_valid_elements(_LIST_COLUMNS[list_name], pattern).alias(
            f"good_{list_name}"
        )
        for list_name, pattern in _PATTERNS.items()
    ]
    return records.withColumn("counts", evaluate_once(F.struct(*sizes, *valid_counts)))
