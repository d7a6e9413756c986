"""Primary key, foreign key and not-null checks for the model. Parquet enforces none of them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.model import SalesModel
from orderloom.operators.combine import union_all
from orderloom.schemas import MODEL_TABLES, ORDER_DETAIL, ModelTable, with_parents


class IntegrityError(ValueError):
    """Raised when tables about to be published violate a constraint."""


def audit_model(
    model: SalesModel, tables: Iterable[ModelTable] = MODEL_TABLES
) -> DataFrame:
    """Return one row per constraint on `tables` and their parents, with its `violations` count.

    All constraints are checked in one aggregation instead of a join each. Primary keys emit
    definitions and foreign keys emit references; a null emits a reference that can never match.
    A violation is then a duplicate definition or an unmatched reference. Partial aggregation
    reduces hot keys before the shuffle.
    """
    tables = with_parents(tables)
    topic_ids = _assign_topic_ids(tables)
    violations_by_value = (
        union_all(
            _build_audit_entries(model.table(table), table, topic_ids)
            for table in tables
        )
        .groupBy("topic", "value")
        .agg(
            F.expr("count_if(defines != 0) - bit_count(bit_or(defines)) AS repeated"),
            F.expr("IF(bit_or(defines) = 0, count(*), 0) AS unmet"),
        )
    )
    checks_sql = ", ".join(
        f"""named_struct(
            'table_name', '{table.source}', 'column_name', '{column}', 'check_kind', '{kind}',
            'violations', coalesce(by_topic[{topic_ids[topic]}].{metric}, 0))"""
        for table in tables
        for column, kind, topic, metric in _iter_constraints(table)
    )
    violations_by_topic = violations_by_value.groupBy("topic").agg(
        F.expr("struct(sum(repeated) AS repeated, sum(unmet) AS unmet) AS figures")
    )
    summary = violations_by_topic.selectExpr(
        "map_from_entries(collect_list((topic, figures))) AS by_topic"
    )
    return summary.selectExpr(f"inline(array({checks_sql}))")


def require_integrity(
    model: SalesModel, tables: Iterable[ModelTable] = MODEL_TABLES
) -> None:
    """Raise `IntegrityError` listing all violated constraints, if any."""
    failures = [
        f"{check.table_name}.{check.column_name}: {check.violations} against {check.check_kind}"
        for check in audit_model(model, tables).collect()
        if check.violations
    ]
    if failures:
        raise IntegrityError("; ".join(failures))


def _iter_constraints(table: ModelTable) -> Iterator[tuple[str, str, str, str]]:
    """Yield each constraint's column, kind, topic (grouping key) and violation metric."""
    yield table.key, "primary_key", table.key, "repeated"
    for parent in table.parents:
        yield parent.key, "foreign_key", parent.key, "unmet"
    for column in table.columns:
        yield column, "not_null", _required_column_topic(table, column), "unmet"


def _assign_topic_ids(tables: Iterable[ModelTable]) -> dict[str, int]:
    """Map each key and required column to an integer ID that is cheaper to shuffle than its name."""
    topics = (topic for table in tables for _, _, topic, _ in _iter_constraints(table))
    return {topic: topic_id for topic_id, topic in enumerate(dict.fromkeys(topics))}


def _build_audit_entries(
    df: DataFrame, table: ModelTable, topic_ids: Mapping[str, int]
) -> DataFrame:
    """Build a (`topic`, `value`, `defines`) entry for every key value and every null.

    `defines` is a single-bit mask for a primary key and 0 for a reference.
    """
    primary_key_sql = f"{table.key}, 1L"
    if table is ORDER_DETAIL:
        # No foreign key references line IDs, so pack 64 consecutive IDs per bitmap for the shuffle.
        primary_key_sql = (
            f"shiftright({table.key}, 6), shiftleft(1L, int({table.key} & 63))"
        )
    key_exprs = [f"{topic_ids[table.key]}, {primary_key_sql}"]
    key_exprs += [
        f"{topic_ids[parent.key]}, {parent.key}, 0L" for parent in table.parents
    ]
    null_exprs = [
        f"{topic_ids[_required_column_topic(table, column)]}, IF({column} IS NULL, 0L, bigint(NULL)), 0L"
        for column in table.columns
    ]
    # Parquet statistics let this second scan skip row groups that contain no nulls.
    rows_with_nulls = df.filter(
        " OR ".join(f"{column} IS NULL" for column in table.columns)
    )
    return (
        _stack_audit_entries(df, key_exprs)
        .union(_stack_audit_entries(rows_with_nulls, null_exprs))
        .filter("value IS NOT NULL")
    )


def _required_column_topic(table: ModelTable, column: str) -> str:
    return f"{table.name}.{column}"


def _stack_audit_entries(df: DataFrame, entry_exprs: list[str]) -> DataFrame:
    return df.selectExpr(
        f"stack({len(entry_exprs)}, {', '.join(entry_exprs)}) AS (topic, value, defines)"
    )
