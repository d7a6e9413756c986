"""Unnesting, key assignment and deduplication queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.text import or_empty
from orderloom.operators import picking
from orderloom.operators.numbering import add_row_number
from orderloom.operators.unnest import unnest
from orderloom.schemas import RECORD_FIELDS
from orderloom.sources.folder import read_table


def unnest_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each record's product, quantity and date lists into rows of raw strings."""
    records = read_table(spark, data_dir, "export_records")
    exploded = unnest(
        records, ["product_name", "quantity_ordered", "order_date"], ["record_no"]
    )
    return exploded.withColumnsRenamed(
        {"quantity_ordered": "quantity_text", "order_date": "date_text"}
    )


def dense_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renumber order lines 1..N by customer id and order id, as a full rebuild does."""
    lines = read_table(spark, data_dir, "order_details").select(
        "order_id", "customer_id"
    )
    return add_row_number(lines, ["customer_id", "order_id"], "dense_id")


def keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's first occurrence in the export, with its category and price."""
    records = read_table(spark, data_dir, "export_records")
    list_cols = ["product_name", "product_category", "product_unit_price"]
    occurrences = unnest(records, list_cols, ["record_no"])
    earliest = picking.keep_first(
        occurrences, ["product_name"], ["record_no", "list_position"]
    )
    return earliest.withColumnRenamed("product_unit_price", "price_text")


def keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest export record and the version count for each customer name."""
    records = read_table(spark, data_dir, "export_records")
    normalized = records.withColumn("customer_name", or_empty("customer_name"))
    version_count = F.count("*").alias("versions")
    latest = picking.keep_last(
        normalized, ["customer_name"], ["record_no"], version_count
    )
    return latest.select("customer_name", "record_no", "versions", *RECORD_FIELDS[1:])
