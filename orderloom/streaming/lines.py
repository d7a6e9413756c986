"""Streaming jobs for order lines, which may arrive long after their order date."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderloom.functions.dates import date_literal, quarter_start
from orderloom.model import SalesModel
from orderloom.operators.combine import union_all
from orderloom.operators.picking import rank_within_group
from orderloom.reports.sales import TOP_CUSTOMERS, format_quarterly_ranking
from orderloom.sources.store import Store, TableVersion
from orderloom.streaming.changelog import ChangeLog
from orderloom.streaming.runner import store_writer

_QUARTER_KEY = ["quarter_start", "customer_id"]
_RANKING_TABLE = "ranking"
_AMOUNTS_LOG = ChangeLog(
    "quarterly_amounts",
    lambda df: df.groupBy(*_QUARTER_KEY).agg(F.sum("amount").alias("amount")),
)
_GAPS_LOG = ChangeLog.latest_wins("longest_gaps", ["customer_id"], ["lines"])


@dataclass(frozen=True)
class TopCustomers:
    """Maintain the top customers by sales, up to rank `best`, for each calendar quarter."""

    location: str
    best: int = TOP_CUSTOMERS

    def writers(self, lines: DataFrame, model: SalesModel) -> list[DataStreamWriter]:
        return [store_writer(lines, self.location, partial(self._rerank, model))]

    def read(self, spark: SparkSession) -> DataFrame:
        return format_quarterly_ranking(
            Store(spark, self.location).read(_RANKING_TABLE)
        )

    def _rerank(
        self, model: SalesModel, store: Store, lines: DataFrame
    ) -> dict[str, TableVersion]:
        priced = model.price(lines).select("*", quarter_start("order_date"))
        deltas = _AMOUNTS_LOG.combine(priced).sortWithinPartitions("quarter_start")
        staged = store.stage(_AMOUNTS_LOG.name, deltas)
        candidates = _get_ranking_candidates(store.load(staged), store)
        ranking = rank_within_group(candidates, ["quarter_start"], "amount", self.best)
        return _AMOUNTS_LOG.extend(store, staged) | {
            _RANKING_TABLE: store.stage(_RANKING_TABLE, ranking)
        }


def _get_ranking_candidates(deltas: DataFrame, store: Store) -> DataFrame:
    """Return up-to-date totals for the customers in `deltas` or in the current ranking.

    Other customers can move up only if a product return lowers a ranked customer's total. Only
    the quarters where that happens have all their customers re-ranked.
    """
    if _RANKING_TABLE not in store:
        return deltas
    ranking = store.read(_RANKING_TABLE)
    stored_amounts = store.read(_AMOUNTS_LOG.name)
    quarters = (
        deltas.join(ranking.drop("amount"), _QUARTER_KEY, "left")
        .groupBy("quarter_start")
        .agg(F.expr("bool_or(rank IS NOT NULL AND amount < 0)"))
        .collect()
    )
    is_affected = F.col("quarter_start").isin(
        [date_literal(day) for day, _ in quarters]
    )
    needs_full_rerank = F.col("quarter_start").isin(
        [date_literal(day) for day, decreased in quarters if decreased]
    )
    candidate_dfs = [
        deltas,
        stored_amounts.filter(needs_full_rerank),
        stored_amounts.filter(is_affected & ~needs_full_rerank).join(
            deltas, _QUARTER_KEY, "semi"
        ),
        ranking.drop("rank")
        .filter(~needs_full_rerank)
        .join(deltas, _QUARTER_KEY, "anti"),
    ]
    return _AMOUNTS_LOG.combine(union_all(candidate_dfs))


@dataclass(frozen=True)
class LongestGaps:
    """Maintain each customer's longest gap between orders, keeping the earliest on a tie.

    A late-arriving line can split any gap, so the state holds all of a customer's distinct order
    dates. It grows by at most one entry per calendar day, and each task deduplicates dates before
    the shuffle.
    """

    location: str

    def writers(self, lines: DataFrame) -> list[DataStreamWriter]:
        order_histories = lines.groupBy("customer_id").agg(
            F.count("*").alias("lines"),
            F.sort_array(F.collect_set("order_date")).alias("days"),
        )
        # The first date is compared with itself, so a customer with one order date has a gap of 0.
        date_diffs = "transform(days, (day, i) -> datediff(day, days[greatest(i - 1, 0)])) AS steps"
        gaps = (
            order_histories.filter("lines > 1")
            .selectExpr("*", date_diffs)
            .withColumn("gap", F.array_max("steps"))
            .withColumn(
                "order_date", F.expr("days[int(array_position(steps, gap)) - 1]")
            )
            .selectExpr(
                "customer_id",
                "lines",
                "date_sub(order_date, gap) AS previous_order_date",
                "order_date",
                "bigint(gap) AS gap_days",
            )
        )
        return [store_writer(gaps, self.location, _GAPS_LOG.stage)]

    def read(self, spark: SparkSession) -> DataFrame:
        return _GAPS_LOG.read(Store(spark, self.location)).drop("lines")
