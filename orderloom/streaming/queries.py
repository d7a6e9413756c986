"""Streaming queries over a data folder. Each processes all available input and returns a result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.scratch import scratch_folder
from orderloom.sources.folder import read_model, stream_table
from orderloom.streaming.feed import FeedLateness, RegionSales, ValidatedFeed
from orderloom.streaming.lines import LongestGaps, TopCustomers
from orderloom.streaming.records import CustomerOrders, FlatOrders
from orderloom.streaming.runner import run


def stream_flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten incoming export records and append them to the flat table."""
    job = FlatOrders(scratch_folder(spark, "stream"))
    run(spark, job.writers(stream_table(spark, data_dir, "export_records")))
    return job.read(spark)


def stream_replace_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a customer's order lines whenever a newer record arrives for that customer name."""
    job = CustomerOrders(scratch_folder(spark, "stream"))
    run(spark, job.writers(stream_table(spark, data_dir, "export_records")))
    return job.read(spark)


def stream_validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each distinct feed message."""
    job = ValidatedFeed(scratch_folder(spark, "stream"))
    feed = stream_table(spark, data_dir, "order_feed")
    run(spark, job.writers(feed, read_model(spark, data_dir)))
    return job.read(spark).select("message_id", "order_id", "verdict")


def stream_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales per region from the feed, retracting superseded lines."""
    job = RegionSales(scratch_folder(spark, "stream"))
    feed = stream_table(spark, data_dir, "order_feed")
    run(spark, job.writers(feed, read_model(spark, data_dir)))
    return job.read(spark)


def stream_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of all feed messages, late messages and messages for closed quarters."""
    job = FeedLateness(scratch_folder(spark, "stream"))
    run(spark, job.writers(stream_table(spark, data_dir, "order_feed")))
    return job.read(spark)


def stream_top_customers_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quarter's five best customers, kept current as order lines arrive."""
    job = TopCustomers(scratch_folder(spark, "stream"))
    lines = stream_table(spark, data_dir, "order_details")
    run(spark, job.writers(lines, read_model(spark, data_dir)))
    return job.read(spark)


def stream_longest_order_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each customer's longest gap between orders as order lines arrive."""
    job = LongestGaps(scratch_folder(spark, "stream"))
    run(spark, job.writers(stream_table(spark, data_dir, "order_details")))
    return job.read(spark)
