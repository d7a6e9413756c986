"""Execute logged LLM-generated SQL replies against the flat table and record each outcome."""

from __future__ import annotations

from functools import partial
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    CalendarIntervalType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    NullType,
    NumericType,
    SpatialType,
    StructField,
    StructType,
)

from orderloom.assistant.console import SqlConsole, create_flat_console
from orderloom.assistant.replies import clean_sql
from orderloom.assistant.statements import statement_id, try_statements
from orderloom.functions.text import strip_whitespace
from orderloom.scratch import materialize
from orderloom.session import deadline
from orderloom.sources.store import Store

OUTCOMES = "reply_outcomes"
RESULTS = "results"

_RESULT_FIELDS = {
    "row_count": pa.int64(),
    "column_count": pa.int64(),
    "measure_sum": pa.float64(),
    "result_path": pa.string(),
}


def execute_replies(
    replies_df: DataFrame,
    orders_df: DataFrame,
    store: Store,
    time_limit: float | None = None,
) -> DataFrame:
    """Execute the replies, overwrite `reply_outcomes` with one row per reply, and return it.

    `status` is `skipped` if the question or reply is missing, `ok` if the cleaned reply is a single
    read-only query that succeeds, and `failed` otherwise, with the message in `error`. Each distinct
    statement runs once, and its full result is written as Parquet to `result_path`.
    `measure_sum` is the sum of the first numeric column, which a chart of the result would plot.
    If a statement exceeds `time_limit` seconds, `TimeoutError` is raised and nothing is
    published, because a timeout does not indicate whether the statement is correct.
    """
    has_question = strip_whitespace("question") != ""
    cleaned_df = replies_df.select(
        "reply_id", F.when(has_question, clean_sql("reply")).alias("sql_text")
    )
    cleaned_df = materialize(cleaned_df, "cleaned")
    executions_df = try_statements(
        cleaned_df,
        partial(_execute_statement, create_flat_console(orders_df), store, time_limit),
        _RESULT_FIELDS,
    )
    status_expr = """CASE WHEN sql_text IS NULL THEN 'skipped'
        WHEN error IS NULL THEN 'ok' ELSE 'failed' END AS status"""
    outcomes_df = cleaned_df.select("*", statement_id("sql_text")).join(
        executions_df, "statement_id", "left"
    )
    return store.write(
        OUTCOMES,
        outcomes_df.selectExpr("reply_id", status_expr, *_RESULT_FIELDS, "error"),
    )


def _execute_statement(
    console: SqlConsole, store: Store, time_limit: float | None, text: str
) -> dict[str, Any]:
    """Execute a statement and write its result to Parquet, collecting metrics during the write."""
    result_df = _to_parquet_compatible(console.query(text))
    observation = Observation()
    numeric_fields = [
        field for field in result_df.schema if isinstance(field.dataType, NumericType)
    ]
    measure_sum = _sum_column(numeric_fields[0]) if numeric_fields else F.lit(None)
    metrics = F.count("*").alias("row_count"), measure_sum.cast("double").alias(
        "measure_sum"
    )
    path = f"{store.root}/{RESULTS}/result-{uuid4().hex}"
    with deadline(store.spark, time_limit):
        result_df.observe(observation, *metrics).write.parquet(path)
    return {
        **observation.get,
        "column_count": len(result_df.columns),
        "result_path": path,
    }


def _to_parquet_compatible(df: DataFrame) -> DataFrame:
    """Make column names unique and cast columns that Parquet cannot store to string."""
    unique_names: dict[str, str] = {}
    for name in df.columns:
        while name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    df = df.toDF(*unique_names.values())
    string_casts = {
        field.name: _quoted_column(field).cast("string")
        for field in df.schema
        if not _is_parquet_compatible(field.dataType)
    }
    return df.withColumns(string_casts)


def _is_parquet_compatible(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        unique_names = {name.lower() for name in data_type.names}
        return 0 < len(unique_names) == len(data_type) and all(
            _is_parquet_compatible(field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return _is_parquet_compatible(data_type.elementType)
    if isinstance(data_type, MapType):
        return _is_parquet_compatible(data_type.keyType) and _is_parquet_compatible(
            data_type.valueType
        )
    return not isinstance(data_type, (NullType, CalendarIntervalType, SpatialType))


def _sum_column(field: StructField) -> Column:
    """Sum integers and decimals exactly, falling back to double on overflow or for other types."""
    column = _quoted_column(field)
    data_type = field.dataType
    approx_sum = F.sum(column.cast("double"))
    if not isinstance(data_type, (IntegralType, DecimalType)):
        return approx_sum
    exact_sum = F.try_sum(column.cast(DecimalType(38, getattr(data_type, "scale", 0))))
    return F.coalesce(exact_sum.cast("double"), approx_sum)


def _quoted_column(field: StructField) -> Column:
    return F.col("`" + field.name.replace("`", "``") + "`")
