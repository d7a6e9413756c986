"""Streaming jobs for feed messages, which may be duplicated, late, invalid or corrections."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderloom.functions.dates import month_start
from orderloom.functions.money import to_report_amount
from orderloom.model import SalesModel
from orderloom.operators.pruning import prune_by_key_ranges
from orderloom.quality import feed as rules
from orderloom.sources.store import Store, TableVersion
from orderloom.streaming.changelog import ChangeLog
from orderloom.streaming.runner import store_writer

_ACCEPTED_LOG = ChangeLog("accepted")
_QUARANTINE_LOG = ChangeLog("quarantine")
_HOUR_KEY = ["sent_on", "sent_hour"]
_LATENESS_TABLE = "hourly_lateness"
_LINES_LOG = replace(
    ChangeLog.latest_wins("feed_lines", ["order_id"], rules.MESSAGE_ORDER),
    sorted_by=["order_id"],
)
_REGION_TOTALS_TABLE = "region_totals"


def deduplicate_stream(messages: DataFrame) -> DataFrame:
    """Deduplicate an update-mode stream, emitting each row only in its first micro-batch.

    `dropDuplicates` would shuffle every duplicate of a message to one task. An aggregation combines
    duplicates before the shuffle; a message is new if it has appeared in only one batch.
    """
    timestamped = messages.withColumn("batch_time", F.current_timestamp())
    is_new = F.expr("min(batch_time) = max(batch_time) AS is_new")
    return (
        timestamped.groupBy(*messages.columns)
        .agg(is_new)
        .filter("is_new")
        .drop("is_new")
    )


@dataclass(frozen=True)
class ValidatedFeed:
    """Validate each distinct message once and append it to the `accepted` or `quarantine` table."""

    location: str

    def writers(self, feed: DataFrame, model: SalesModel) -> list[DataStreamWriter]:
        batch_step = partial(_route_messages, model)
        return [store_writer(deduplicate_stream(feed), self.location, batch_step)]

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the accepted and quarantined messages with their `verdict`."""
        store = Store(spark, self.location)
        accepted = _ACCEPTED_LOG.read(store).withColumn(
            "verdict", F.lit(rules.ACCEPTED)
        )
        return accepted.unionByName(_QUARANTINE_LOG.read(store))


def _route_messages(
    model: SalesModel, store: Store, feed: DataFrame
) -> dict[str, TableVersion]:
    feed.persist()
    try:
        rejected = store.stage(
            _QUARANTINE_LOG.name, rules.get_invalid_messages(feed, model)
        )
        accepted = feed.join(store.load(rejected), "message_id", "anti")
        return _ACCEPTED_LOG.stage(store, accepted) | _QUARANTINE_LOG.extend(
            store, rejected
        )
    finally:
        feed.unpersist()


@dataclass(frozen=True)
class FeedLateness:
    """Aggregate distinct message counts and lag behind the order date by the hour sent."""

    location: str
    late_after_days: int = 7

    def writers(self, feed: DataFrame) -> list[DataStreamWriter]:
        messages = feed.selectExpr(
            "message_id",
            "to_date(sent_at) AS sent_on",
            "bigint(hour(sent_at)) AS sent_hour",
            "order_date",
        )
        metrics = deduplicate_stream(messages).selectExpr(
            *_HOUR_KEY,
            "1L AS messages",
            f"IF(datediff(sent_on, order_date) > {self.late_after_days}, 1L, 0L) AS late_messages",
            "IF(order_date < trunc(sent_on, 'quarter'), 1L, 0L) AS earlier_quarter_messages",
            "bigint(datediff(sent_on, order_date)) AS max_lag_days",
        )
        return [store_writer(metrics, self.location, _update_hourly_lateness)]

    def read(self, spark: SparkSession) -> DataFrame:
        return Store(spark, self.location).read(_LATENESS_TABLE)


def _update_hourly_lateness(
    store: Store, figures: DataFrame
) -> dict[str, TableVersion]:
    if _LATENESS_TABLE in store:
        figures = figures.unionByName(store.read(_LATENESS_TABLE))
    count_cols = ("messages", "late_messages", "earlier_quarter_messages")
    hourly_metrics = figures.groupBy(*_HOUR_KEY).agg(
        *(F.sum(name).alias(name) for name in count_cols),
        F.max("max_lag_days").alias("max_lag_days"),
    )
    return {_LATENESS_TABLE: store.stage(_LATENESS_TABLE, hourly_metrics)}


@dataclass(frozen=True)
class RegionSales:
    """Maintain monthly sales per region, retracting lines that a correction supersedes.

    Each line is stored with the region and amount it contributed, so the retraction is exact
    even if the model has since changed. Lines are sorted by order ID, and a batch reads only
    the ID ranges it affects.
    """

    location: str

    def writers(self, feed: DataFrame, model: SalesModel) -> list[DataStreamWriter]:
        return [store_writer(feed, self.location, partial(_update_region_sales, model))]

    def read(self, spark: SparkSession) -> DataFrame:
        totals = Store(spark, self.location).read(_REGION_TOTALS_TABLE)
        return totals.withColumn("total_sales", to_report_amount("amount", 2)).drop(
            "amount"
        )


def _update_region_sales(
    model: SalesModel, store: Store, feed: DataFrame
) -> dict[str, TableVersion]:
    latest_lines = (
        model.price(rules.get_latest_valid_messages(feed, model))
        .join(model.customers, "customer_id")
        .join(model.countries, "country_id", "left")
        .select(
            "order_id",
            *rules.MESSAGE_ORDER,
            "region_id",
            month_start("order_date"),
            "amount",
        )
    )
    staged = _LINES_LOG.write(store, latest_lines)
    latest_lines = store.load(staged)
    group_keys = ["region_id", "month_start"]
    if _LINES_LOG.name in store:
        pruned_lines = prune_by_key_ranges(
            store.read(_LINES_LOG.name), latest_lines, "order_id"
        )
        stored_lines = _LINES_LOG.combine(
            pruned_lines.join(latest_lines, "order_id", "semi")
        )
        signed = rules.to_signed_lines(
            rules.detect_line_changes(latest_lines, stored_lines)
        )
        deltas = signed.selectExpr(
            *group_keys, "sign AS order_lines", "sign * amount AS amount"
        )
        deltas = deltas.unionByName(store.read(_REGION_TOTALS_TABLE).drop("region"))
    else:
        deltas = latest_lines.selectExpr(*group_keys, "1 AS order_lines", "amount")
    totals = (
        deltas.groupBy(*group_keys)
        .agg(F.sum("order_lines").alias("order_lines"), F.sum("amount").alias("amount"))
        .filter("order_lines > 0")
        .join(model.regions, "region_id")
        .select("region_id", "region", "month_start", "order_lines", "amount")
    )
    return _LINES_LOG.extend(store, staged) | {
        _REGION_TOTALS_TABLE: store.stage(_REGION_TOTALS_TABLE, totals)
    }
