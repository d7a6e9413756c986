"""Readers for a data folder: one Parquet file or directory per table, named `<table>.parquet`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from orderloom import schemas
from orderloom.model import SalesModel

TABLE_SCHEMAS = {table.source: table.columns for table in schemas.MODEL_TABLES} | {
    "export_records": schemas.EXPORT_RECORDS,
    "export_lines": schemas.TEXT_LINES,
    "flat_orders": schemas.FLAT_ORDERS,
    "order_feed": schemas.ORDER_FEED,
    "target_lines": schemas.TEXT_LINES,
    "sql_replies": schemas.SQL_REPLIES,
    "sales_questions": schemas.SALES_QUESTIONS,
}

# Approximate micro-batch size when processing a backlog.
BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(schemas.to_ddl(TABLE_SCHEMAS[table_name])).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_text_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a text-heavy table, repartitioning by its ID column if needed to use all cores.

    Text compresses well, so a few small files can hold too much work for a single task.
    The shuffle is skipped if the table already has enough partitions.
    """
    df = read_table(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, df.columns[0])


def read_model(spark: SparkSession, data_dir: str) -> SalesModel:
    """Return the sales model backed by the six model tables in a data folder."""
    return SalesModel(lambda table: read_table(spark, data_dir, table.source))


def fingerprint_table_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Hash a table's file metadata to detect changes without reading the file contents."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    fingerprint_expr = (
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    )
    return (
        reader.load(f"{data_dir}/{table_name}.parquet")
        .selectExpr(fingerprint_expr)
        .first()[0]
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table as a stream, processing existing files first and new files as they arrive."""
    # The file source requires a directory or glob; the braces let a single file match too.
    return stream_files(
        spark,
        f"{data_dir}/{{{table_name}}}.parquet",
        TABLE_SCHEMAS[table_name],
        batch_bytes,
    )


def stream_files(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a folder, using `columns` as the schema."""
    reader = spark.readStream.schema(schemas.to_ddl(columns))
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)
