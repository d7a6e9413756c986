"""Batch jobs that read from a data directory and run against a scratch store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.assistant.console import create_flat_console
from orderloom.plans import denormalize, flatten, merge_feed, normalize, report_pack
from orderloom.plans.append_export import append_export
from orderloom.plans.customer_reports import serve_reports
from orderloom.quality import faults
from orderloom.reports.queries import KEY_ACCOUNTS
from orderloom.reports.sales import CUSTOMER_REPORTS, SalesReports
from orderloom.schemas import (
    CATEGORY,
    COUNTRY,
    CUSTOMER,
    ORDER_DETAIL,
    PRODUCT,
    REGION,
    ModelTable,
)
from orderloom.scratch import scratch_store
from orderloom.sources.folder import (
    fingerprint_table_files,
    read_model,
    read_table,
    read_text_table,
)
from orderloom.sources.store import Store
from orderloom.sources.stored_model import save_model

LINES_AND_SALES_BY_REGION = """
    SELECT region,
           COUNT(*) AS order_lines,
           CAST(SUM(product_unit_price * quantity_ordered) AS DOUBLE) AS total_sales
    FROM orders
    GROUP BY region
"""


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store Region: the export's distinct regions, numbered by name."""
    return _build_table(REGION, spark, data_dir)


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store Country: distinct countries, each in the region of its first record."""
    return _build_table(COUNTRY, spark, data_dir)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store Customer: one row per record, numbered by first and last name."""
    return _build_table(CUSTOMER, spark, data_dir)


def dim_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store ProductCategory: distinct categories with their first description."""
    return _build_table(CATEGORY, spark, data_dir)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store Product: distinct products with their first price and category."""
    return _build_table(PRODUCT, spark, data_dir)


def fact_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store OrderDetail: numbered lines from the last record per customer name."""
    return _build_table(ORDER_DETAIL, spark, data_dir)


def export_to_region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales by region from packed records, building the model once per export."""
    records = read_text_table(spark, data_dir, "export_records")
    store = scratch_store(
        spark, "model-of-" + fingerprint_table_files(spark, data_dir, "export_records")
    )
    return SalesReports(normalize.ensure_model(records, store)).sales_by_region()


def resume_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model in two runs, geography first, and report which run wrote each table."""
    records = read_text_table(spark, data_dir, "export_records")
    initial_store = scratch_store(spark)
    normalize.write_draft_tables(records, initial_store, [REGION, COUNTRY, CUSTOMER])
    resumed_store = Store(spark, initial_store.root)
    normalize.build_model(records, resumed_store)
    return normalize.summarize_build(resumed_store)


def flatten_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all valid records, keeping the record number and list position for lineage."""
    records = read_text_table(spark, data_dir, "export_records")
    valid_records = faults.filter_accepted(
        faults.validate_records(records, faults.FLAT_RULES)
    )
    return flatten.flatten(valid_records, keep=["record_no"])


def flatten_and_query_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the export, store it as `orders` and query line counts and sales by region."""
    store = scratch_store(spark)
    flatten.flatten_records(read_text_table(spark, data_dir, "export_records"), store)
    return create_flat_console(store.read(flatten.FLAT_TABLE)).query(
        LINES_AND_SALES_BY_REGION
    )


def load_flat_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat lines to CSV files and load them into the typed `orders` table."""
    store = scratch_store(spark)
    store.write(flatten.FLAT_FILES, read_table(spark, data_dir, "flat_orders"), "csv")
    return flatten.load_flat_files(store.folders(flatten.FLAT_FILES), store)


def publish_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all eleven sales reports and return their manifest."""
    model = read_model(spark, data_dir)
    return report_pack.publish_report_pack(model, scratch_store(spark), KEY_ACCOUNTS)


def denormalize_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the flat table from the model and store it, so that SQL and reports agree."""
    lines = denormalize.denormalize(read_model(spark, data_dir))
    return scratch_store(spark).write(flatten.FLAT_TABLE, lines)


def pack_model_to_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the model back into export records and write them as tab-separated files."""
    return denormalize.export_model(read_model(spark, data_dir), scratch_store(spark))


def merge_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a stored copy of the order lines and return the result."""
    store = _copy_model_to_store([CUSTOMER, PRODUCT, ORDER_DETAIL], spark, data_dir)
    merge_feed.merge_feed(read_table(spark, data_dir, "order_feed"), store)
    return merge_feed.read_stored_lines(store).select(
        *ORDER_DETAIL.columns, "message_id"
    )


def refresh_quarterly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store quarterly customer totals, apply the feed and return the totals that changed."""
    store = _copy_model_to_store([CUSTOMER, PRODUCT, ORDER_DETAIL], spark, data_dir)
    merge_feed.store_quarterly_sales(store)
    return merge_feed.merge_feed(
        read_table(spark, data_dir, "order_feed"), store
    ).moved_totals


def append_export_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the export to a stored copy of the full model and return the appended lines."""
    store = scratch_store(spark)
    save_model(read_model(spark, data_dir), store)
    return append_export(read_text_table(spark, data_dir, "export_records"), store)


def serve_customer_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both reports for every customer name in the flat table and return their statuses."""
    names = read_table(spark, data_dir, "flat_orders").select("customer_name")
    requests = names.withColumn("report", F.explode(F.lit(list(CUSTOMER_REPORTS))))
    return serve_reports(read_model(spark, data_dir), requests, scratch_store(spark))


def _build_table(table: ModelTable, spark: SparkSession, data_dir: str) -> DataFrame:
    store = scratch_store(spark)
    normalize.build_model(
        read_text_table(spark, data_dir, "export_records"), store, tables=[table]
    )
    return store.read(table.name)


def _copy_model_to_store(
    tables: list[ModelTable], spark: SparkSession, data_dir: str
) -> Store:
    store = scratch_store(spark)
    save_model(read_model(spark, data_dir), store, tables)
    return store
