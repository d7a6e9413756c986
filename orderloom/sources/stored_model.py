"""Save and load the sales model in a store, using SQL-facing table and column names."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from orderloom.model import SalesModel
from orderloom.operators.combine import union_all
from orderloom.schemas import MODEL_TABLES, ModelTable, to_ddl, to_stored_name
from orderloom.sources.store import MissingTableError, Store, TableVersion

# Auxiliary tables that depend on the model. They are dropped whenever model tables are replaced.
QUARTERLY_SALES = "quarterly_sales"
APPENDED_EXPORTS = "appended_exports"
MODEL_ENTRIES = (
    *(table.name for table in MODEL_TABLES),
    QUARTERLY_SALES,
    APPENDED_EXPORTS,
)


def to_stored(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select `columns` from `df`, cast to their declared types and aliased to their stored names."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {to_stored_name(name)}"
            for name, data_type in columns.items()
        )
    )


def from_stored(
    store: Store, version: TableVersion, columns: Mapping[str, str]
) -> DataFrame:
    """Read a stored version with model column names. Columns missing from older files are null."""
    schema = StructType.fromDDL(
        to_ddl({to_stored_name(name): data_type for name, data_type in columns.items()})
    )
    return store.load(replace(version, schema=schema.jsonValue())).toDF(*columns)


def save_model(
    model: SalesModel, store: Store, tables: Iterable[ModelTable] = MODEL_TABLES
) -> None:
    """Stage the tables concurrently, then atomically replace their previous versions."""
    staging_jobs = {
        table.name: partial(
            store.stage, table.name, to_stored(model.table(table), table.columns)
        )
        for table in tables
    }
    store.publish(
        store.stage_together(staging_jobs), withdraw=[QUARTERLY_SALES, APPENDED_EXPORTS]
    )


def open_model(
    store: Store, versions: Mapping[str, TableVersion] | None = None
) -> SalesModel:
    """Open a snapshot of the published model, or of `versions`. Later loads do not affect it."""
    versions = dict(store.tables if versions is None else versions)

    def load_table(table: ModelTable) -> DataFrame:
        if table.name not in versions:
            raise MissingTableError(store.root, table.name)
        return from_stored(store, versions[table.name], table.columns)

    return SalesModel(load_table)


def profile_model(model: SalesModel) -> DataFrame:
    """Compute the row count, min and max of every column, to reconcile two copies of a model."""
    return union_all(
        _profile_columns(model.table(table), table) for table in MODEL_TABLES
    )


def _profile_columns(df: DataFrame, table: ModelTable) -> DataFrame:
    stats_exprs = ", ".join(
        f"""named_struct(
            'column_name', '{name}', 'row_count', count(*),
            'min_value', CAST(min({name}) AS string), 'max_value', CAST(max({name}) AS string))"""
        for name in table.columns
    )
    stats_df = df.selectExpr(f"array({stats_exprs}) AS ranges")
    return stats_df.selectExpr(f"'{table.source}' AS table_name", "inline(ranges)")
