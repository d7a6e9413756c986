"""Merge the order feed into the fact table and incrementally update the quarterly totals."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import quarter_start
from orderloom.functions.money import to_report_amount
from orderloom.model import SalesModel
from orderloom.operators.pruning import prune_by_key_ranges
from orderloom.quality import feed as rules
from orderloom.schemas import ORDER_DETAIL, ORDER_FEED
from orderloom.scratch import materialize
from orderloom.sources.store import Store
from orderloom.sources.stored_model import (
    QUARTERLY_SALES,
    from_stored,
    open_model,
    to_stored,
)
from orderloom.sources.upsert import stage_upsert

QUARANTINE = "feed_quarantine"

_TOTAL_KEY = ["customer_id", "quarter_start"]


@dataclass(frozen=True)
class FeedMergeResult:
    """The order lines and, if the store maintains them, quarterly totals changed by a merge."""

    changed_lines: DataFrame
    moved_totals: DataFrame | None


def merge_feed(feed: DataFrame, store: Store) -> FeedMergeResult:
    """Upsert the latest valid message of each order line, and quarantine invalid messages.

    Each stored line tracks the message that last updated it, so feeds may overlap, be replayed or
    arrive out of order. Lines, totals and quarantine are published atomically. Only the affected
    key ranges of the fact table are read, and only the changed lines are written.
    """
    model = open_model(store)
    latest_messages = materialize(
        rules.get_latest_valid_messages(feed, model), "winners"
    )
    affected = prune_by_key_ranges(
        read_stored_lines(store), latest_messages, "order_id"
    ).join(latest_messages, "order_id", "semi")
    changes = materialize(
        rules.detect_line_changes(latest_messages, affected), "changes"
    )
    invalid = rules.get_invalid_messages(feed, model).distinct()
    lines = to_stored(changes, ORDER_FEED)
    writes = {
        ORDER_DETAIL.name: partial(
            stage_upsert, store, ORDER_DETAIL.name, lines, ["OrderID"]
        ),
        QUARANTINE: partial(stage_upsert, store, QUARANTINE, invalid, ["message_id"]),
    }
    changed_totals = None
    if QUARTERLY_SALES in store:
        updated_totals = materialize(
            _apply_changes_to_totals(store.read(QUARTERLY_SALES), changes, model),
            "revised",
        )
        totals = updated_totals.drop("old_total")
        has_lines = "order_lines > 0"
        writes[QUARTERLY_SALES] = partial(
            stage_upsert, store, QUARTERLY_SALES, totals, _TOTAL_KEY, has_lines
        )
        changed_totals = updated_totals.filter("total != old_total").select(
            *_TOTAL_KEY,
            to_report_amount("old_total").alias("old_total"),
            to_report_amount("total").alias("new_total"),
        )
    store.publish(store.stage_together(writes))
    return FeedMergeResult(changes, changed_totals)


def read_stored_lines(store: Store) -> DataFrame:
    """Read the fact table, with `message_id` and `sent_at` for lines upserted from the feed."""
    return from_stored(store, store.version(ORDER_DETAIL.name), ORDER_FEED)


def store_quarterly_sales(store: Store) -> DataFrame:
    """Store exact totals per customer and quarter, which `merge_feed` then updates incrementally."""
    lines = open_model(store).priced_lines.withColumn("sign", F.lit(1))
    totals = store.stage(
        QUARTERLY_SALES, _aggregate_signed_lines(lines), sorted_by=_TOTAL_KEY
    )
    store.publish({QUARTERLY_SALES: totals})
    return store.read(QUARTERLY_SALES)


def _aggregate_signed_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer_id", quarter_start("order_date")).agg(
        F.sum("sign").alias("order_lines"),
        F.expr("sum(IF(sign > 0, amount, -amount)) AS total"),
    )


def _apply_changes_to_totals(
    totals: DataFrame, changes: DataFrame, model: SalesModel
) -> DataFrame:
    """Return the totals affected by `changes`, adding new lines and subtracting replaced lines."""
    deltas = materialize(
        _aggregate_signed_lines(model.price(rules.to_signed_lines(changes))), "deltas"
    )
    previous_totals = prune_by_key_ranges(totals, deltas, "customer_id").selectExpr(
        *_TOTAL_KEY, "order_lines AS old_lines", "total AS old_total"
    )
    return deltas.join(previous_totals, _TOTAL_KEY, "left").selectExpr(
        *_TOTAL_KEY,
        "order_lines + coalesce(old_lines, 0) AS order_lines",
        "total + coalesce(old_total, 0) AS total",
        "coalesce(old_total, 0) AS old_total",
    )
