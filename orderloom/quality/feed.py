"""Validation of feed messages, each of which contains the full state of one order line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.model import SalesModel
from orderloom.operators.picking import keep_last
from orderloom.schemas import ORDER_DETAIL

ACCEPTED = "accepted"

# Sort key for deduplicating messages per order line; the highest value is kept.
MESSAGE_ORDER = ("sent_at", "message_id")


def validate_messages(feed: DataFrame, model: SalesModel) -> DataFrame:
    """Add `verdict`: the first fact table constraint that a message violates, or `accepted`."""
    has_nulls = " OR ".join(f"{column} IS NULL" for column in ORDER_DETAIL.columns)
    verdict = F.expr(f"""CASE
        WHEN {has_nulls} THEN 'missing_value'
        WHEN known_customer IS NULL THEN 'unknown_customer'
        WHEN known_product IS NULL THEN 'unknown_product'
        ELSE '{ACCEPTED}' END""")
    customers = model.customers.selectExpr("customer_id", "true AS known_customer")
    products = model.products.selectExpr("product_id", "true AS known_product")
    return (
        feed.join(customers, "customer_id", "left")
        .join(products, "product_id", "left")
        .select(*feed.columns, verdict.alias("verdict"))
    )


def get_invalid_messages(feed: DataFrame, model: SalesModel) -> DataFrame:
    """Return the messages that fail validation, with their `verdict`."""
    return validate_messages(feed, model).filter(F.col("verdict") != ACCEPTED)


def get_latest_valid_messages(feed: DataFrame, model: SalesModel) -> DataFrame:
    """Return the latest valid message per `order_id`, ignoring any later invalid messages."""
    valid = (
        validate_messages(feed, model)
        .filter(F.col("verdict") == ACCEPTED)
        .drop("verdict")
    )
    return keep_last(valid, ["order_id"], MESSAGE_ORDER)


def detect_line_changes(
    latest_messages: DataFrame, stored_lines: DataFrame
) -> DataFrame:
    """Return messages that insert or supersede a line, with the previous row, if any, as `was`.

    `stored_lines` has one row per `order_id` and the feed's columns. Lines that did not come from
    the feed have a null `message_id` and are superseded by any message.
    """
    previous_lines = stored_lines.select(
        "order_id", F.struct(*latest_messages.columns).alias("was")
    )
    is_newer = "sent_at > was.sent_at OR (sent_at = was.sent_at AND message_id > was.message_id)"
    return latest_messages.join(previous_lines, "order_id", "left").filter(
        f"was.message_id IS NULL OR {is_newer}"
    )


def to_signed_lines(changes: DataFrame) -> DataFrame:
    """Convert `detect_line_changes` output to deltas: `sign` 1 for new lines, -1 for replaced lines."""
    added = changes.drop("was").withColumn("sign", F.lit(1))
    return added.unionByName(
        changes.filter("was IS NOT NULL").selectExpr("was.*", "-1 AS sign")
    )
