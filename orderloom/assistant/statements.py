"""Run a handler on each distinct SQL statement in a DataFrame and capture errors.

Only the driver can submit SQL, so statement texts must be fetched to it. Spark first deduplicates
them and filters out those that cannot be queries; the rest are fetched in chunks. Logs and query
results are never collected.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from itertools import islice
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.assistant.console import NOT_A_QUERY, StatementRejected
from orderloom.scratch import scratch_folder
from orderloom.session import run_concurrently

CHUNK_SIZE = 500

# A query starts with one of these keywords, a comment or a parenthesis.
_MAY_BE_QUERY = r"(?i)\A(?:select|with|from|values|table|map|reduce|[^a-z])"


def statement_id(sql_text: Column | str) -> Column:
    """Return the SHA-256 hash of a statement as a fixed-length key."""
    return F.sha2(sql_text, 256).alias("statement_id")


def try_statements(
    df: DataFrame,
    handler: Callable[[str], Mapping[str, Any]],
    result_fields: Mapping[str, pa.DataType],
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Call `handler` concurrently, once per distinct `sql_text` in `df`.

    Returns `statement_id`, `error` and the `result_fields` produced by `handler`. A failed
    statement records its message in `error` without stopping the others.
    """
    spark = df.sparkSession
    schema = pa.schema(
        {"statement_id": pa.string(), "error": pa.string(), **result_fields}
    )
    statements_df = df.select("sql_text").dropna().distinct()
    id_col = statement_id("sql_text")
    may_be_query = F.col("sql_text").rlike(_MAY_BE_QUERY)
    rejected_df = statements_df.filter(~may_be_query).select(
        id_col, F.lit(NOT_A_QUERY).alias("error")
    )
    pending = (
        statements_df.filter(may_be_query).select(id_col, "sql_text").toLocalIterator()
    )

    def try_statement(key: str, sql_text: str) -> dict[str, Any]:
        try:
            return {"statement_id": key, **handler(sql_text)}
        except (StatementRejected, PySparkException, Py4JJavaError) as error:
            return {"statement_id": key, "error": str(error).strip()}

    output_dir = scratch_folder(spark, "statements")
    while True:
        chunk = [
            partial(try_statement, *statement)
            for statement in islice(pending, chunk_size)
        ]
        chunk_df = spark.createDataFrame(
            pa.Table.from_pylist(run_concurrently(spark, chunk), schema)
        )
        chunk_df.coalesce(1).write.mode("append").parquet(output_dir)
        if len(chunk) < chunk_size:
            outcomes_df = spark.read.schema(chunk_df.schema).parquet(output_dir)
            return outcomes_df.unionByName(rejected_df, allowMissingColumns=True)
