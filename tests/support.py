"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from orderloom import SalesModel
from orderloom.schemas import EXPORT_RECORDS, PRICE_TYPE
from orderloom.sources.folder import TABLE_SCHEMAS

# Disable auto-broadcast joins and partition coalescing so small data is planned like large data.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    PRICE_TYPE: pa.decimal128(18, 4),
}


def make_arrow_table(columns, rows):
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_df(spark, columns, rows):
    schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    return spark.createDataFrame(make_arrow_table(columns, rows), schema)


def make_record(record_no, name="Al Ng", **overrides):
    """Build a valid export record with one order line, then apply any field overrides."""
    defaults = (
        "1 Elm",
        "Austin",
        "USA",
        "Americas",
        "Tea",
        "Drinks",
        "Hot",
        "2.5",
        "1",
        "20200105",
    )
    return tuple(
        (dict(zip(EXPORT_RECORDS, (record_no, name, *defaults))) | overrides).values()
    )


def make_model(spark, tables):
    """Build a SalesModel from rows keyed by table name. Omitted tables are empty."""
    return SalesModel(
        lambda table: make_df(spark, table.columns, tables.get(table.source, ()))
    )


def write_data_folder(data_dir, tables):
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_rows(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_multiset(df, *columns):
    return Counter(collect_rows(df, *columns))


@contextmanager
def rows_moved(spark):
    """Collect input and shuffle metrics for the stages run inside a `with` block.

    The yielded Counter is populated on exit with `read` (input rows), `shuffled`
    (shuffle write rows) and `shuffled_bytes` (shuffle write bytes).
    """
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, jvm_context.dagScheduler().nextStageId())
    # In a long session, skipped stages are evicted from the status store immediately.
    for stage_id in filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids):
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
        metrics.update(shuffled_bytes=stage.shuffleWriteBytes())


def connect_duckdb(data_dir):
    """Return a DuckDB connection with each table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def assert_matches_sql(df, statement, data_dir):
    """Assert that `df` has the same columns and rows as the DuckDB result, and return the rows.

    Row order is checked only if the statement's last line starts with ORDER BY.
    """
    connection = connect_duckdb(data_dir)
    expected = connection.sql(statement)
    assert df.columns == list(expected.columns)
    actual_rows = _round_doubles(df.collect())
    expected_rows = _round_doubles(expected.fetchall())
    if statement.strip().splitlines()[-1].startswith("ORDER BY"):
        assert actual_rows == expected_rows
    else:
        assert Counter(actual_rows) == Counter(expected_rows)
    return actual_rows


def _round_doubles(rows):
    """Round doubles to 14 significant digits.

    Two engines may convert the same large decimal to adjacent double values.
    """
    return [
        tuple(
            float(f"{value:.14g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    ]
