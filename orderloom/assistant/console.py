"""Run caller-supplied SQL against a fixed set of tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any
from uuid import uuid4

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.model import SalesModel
from orderloom.operators.combine import union_all
from orderloom.schemas import MODEL_TABLES
from orderloom.sources.stored_model import to_stored

NOT_A_QUERY = "not a single query"

_RESTRICTIONS = {
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
}
# Built-in functions that call arbitrary Java methods.
_DISABLED_FUNCTIONS = ("reflect", "try_reflect", "java_method")


class StatementRejected(ValueError):
    """Raised when the SQL is not exactly one read-only query on the console's tables."""


class SqlConsole:
    """An isolated Spark session that exposes only `tables`, as temp views with the given names.

    Spark's parser checks that a statement is a query before anything runs. This guards against
    mistakes and faulty generated SQL; for malicious input, also use read-only storage credentials.
    """

    def __init__(self, tables: Mapping[str, DataFrame]):
        spark = next(iter(tables.values())).sparkSession
        self._session = _create_restricted_session(spark)
        self._own_sources: set[str] = set()
        for name, df in tables.items():
            session_df = _transfer_to_session(df, self._session)
            session_df.createTempView(name)
            self._own_sources |= _catalog_tables(session_df)

    def query(self, sql_text: str, args: Mapping[str, Any] | None = None) -> DataFrame:
        """Return a lazy DataFrame for `sql_text`, binding `:name` parameters from `args`.

        Comments and a trailing semicolon are allowed. Commands, multiple statements and references
        to other tables raise `StatementRejected`; all other Spark errors propagate unchanged.
        """
        params = dict(args) if args else None
        self._require_query(sql_text, params)
        result_df = self._session.sql(sql_text, params)
        if disallowed_tables := _catalog_tables(result_df) - self._own_sources:
            raise StatementRejected(
                f"not open to this console: {', '.join(sorted(disallowed_tables))}"
            )
        return result_df

    def _require_query(self, sql_text: str, params: dict[str, Any] | None) -> None:
        """Require a single query, using `DESCRIBE QUERY` to analyze it without executing it."""
        try:
            self._session.sql(f"DESCRIBE QUERY {sql_text}", params)
        except ParseException as error:
            raise StatementRejected(f"{NOT_A_QUERY}: {error.getMessage()}") from error
        except AnalysisException as error:
            # Spark parses a single word as a column of a table named QUERY.
            if (error.getMessageParameters() or {}).get("relationName") == "`QUERY`":
                raise StatementRejected(NOT_A_QUERY) from None
            raise


def create_flat_console(orders_df: DataFrame) -> SqlConsole:
    """Create a console that exposes only the flat table, as `orders`."""
    return SqlConsole({"orders": orders_df})


def create_model_console(model: SalesModel) -> SqlConsole:
    """Create a console over Region, Country, Customer, ProductCategory, Product and OrderDetail."""
    return SqlConsole(
        {
            table.name: to_stored(model.table(table), table.columns)
            for table in MODEL_TABLES
        }
    )


def preview(df: DataFrame, sort_key: str, limit: int = 1000) -> DataFrame:
    """Return the first `limit` rows by `sort_key`, using a per-partition top-N, not a full sort."""
    return df.orderBy(sort_key).limit(limit)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def _create_restricted_session(spark: SparkSession) -> SparkSession:
    def reject_java_call(*_: object) -> None:
        raise PermissionError("calling Java methods is disabled in this console")

    session = spark.newSession()
    for key, value in (spark.conf.getAll | _RESTRICTIONS).items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    for name in _DISABLED_FUNCTIONS:
        session.udf.register(name, reject_java_call)
    return session


def _transfer_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Bind a DataFrame's plan to another session through a short-lived global temp view."""
    view_name = f"orderloom_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def _catalog_tables(df: DataFrame) -> set[str]:
    """Return the catalog tables and global views in the analyzed plan, including subqueries.

    These are the only relations whose aliases have a qualifier.
    """
    table_names = set()
    stack = [df._jdf.queryExecution().analyzed()]
    while stack:
        node = stack.pop()
        if (
            node.nodeName() == "SubqueryAlias"
            and node.identifier().qualifier().nonEmpty()
        ):
            table_names.add(node.identifier().toString())
        for plans in (node.children(), node.subqueries()):
            stack += [plans.apply(i) for i in range(plans.size())]
    return table_names
