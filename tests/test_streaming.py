"""Test streaming jobs with out-of-order micro-batches, restarts and uncommitted batch replay."""

from datetime import date
from decimal import Decimal
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderloom import Store
from orderloom.schemas import ORDER_DETAIL
from orderloom.sources.folder import read_model, stream_table
from orderloom.sqlfiles import read_sql, sql_for
from orderloom.streaming import changelog, queries
from orderloom.streaming.feed import FeedLateness, RegionSales, ValidatedFeed
from orderloom.streaming.lines import LongestGaps, TopCustomers
from orderloom.streaming.records import CustomerOrders, FlatOrders
from orderloom.streaming.runner import run
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_model,
    rows_moved,
    collect_rows,
)

JOBS = {
    FlatOrders: (queries.stream_flatten_records, "export_records"),
    CustomerOrders: (queries.stream_replace_customer_orders, "export_records"),
    ValidatedFeed: (queries.stream_validate_feed, "order_feed"),
    FeedLateness: (queries.stream_feed_lateness, "order_feed"),
    RegionSales: (queries.stream_sales_by_region, "order_feed"),
    TopCustomers: (queries.stream_top_customers_per_quarter, "order_details"),
    LongestGaps: (queries.stream_longest_order_gap, "order_details"),
}
QUARANTINE_TABLES = {FlatOrders: "blocks_flat", CustomerOrders: "blocks_model"}


class LandingDirectory:
    """An input directory that a streaming job reads at one file per micro-batch."""

    def __init__(self, spark, folder, table, job, *model):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.job = job
        self.model = model
        self.files = folder / f"{table}.parquet"
        self.files.mkdir()

    def deliver(self, *batches):
        for batch in batches:
            pq.write_table(
                batch, self.files / f"{len(list(self.files.iterdir()))}.parquet"
            )
        stream_df = stream_table(
            self.spark, str(self.folder), self.table, batch_bytes=1
        )
        run(self.spark, self.job.writers(stream_df, *self.model))
        return self.job.read(self.spark)


def delete_last_commits(job_dir):
    """Delete each checkpoint's latest commit to simulate a failure just after the output write."""
    for commits_dir in job_dir.glob("_checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.mark.parametrize("kind", JOBS)
def test_streaming_result_matches_batch_sql(
    spark, tmp_path, awkward_dir, kind, monkeypatch
):
    monkeypatch.setattr(changelog, "FOLDERS_PER_GENERATION", 3)
    query, table = JOBS[kind]
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
    shuffled_indices = Random(5).sample(range(len(rows)), len(rows))
    batches = [rows.take(shuffled_indices[start::4]) for start in range(4)]
    needs_model = kind in (ValidatedFeed, RegionSales, TopCustomers)
    job = kind(str(tmp_path / "job"))
    landing_dir = LandingDirectory(
        spark, tmp_path, table, job, *[read_model(spark, awkward_dir)] * needs_model
    )

    assert not landing_dir.deliver(*batches[:2]).isEmpty()
    delete_last_commits(tmp_path / "job")
    result_df = landing_dir.deliver(*batches[2:])

    if kind is ValidatedFeed:
        result_df = result_df.select("message_id", "order_id", "verdict")
    assert_matches_sql(result_df, sql_for(query), awkward_dir)
    if kind in QUARANTINE_TABLES:
        rejected_sql = read_sql("orderloom.quality", "rejected_records")
        quarantine_sql = f"SELECT DISTINCT record_no FROM ({rejected_sql}) WHERE {QUARANTINE_TABLES[kind]}"
        assert_matches_sql(
            job.quarantine(spark).select("record_no"), quarantine_sql, awkward_dir
        )


def test_small_batch_avoids_full_history_scan(spark, tmp_path):
    def make_messages(ids_df, quantity):
        return ids_df.selectExpr(
            f"id + {quantity}000000 AS message_id",
            "TIMESTAMP_NTZ '2024-01-01' AS sent_at",
            "id AS order_id",
            "1L AS customer_id",
            "1L AS product_id",
            "DATE '2024-01-01' AS order_date",
            f"{quantity}L AS quantity_ordered",
        ).toArrow()

    tables = {
        "model_regions": [(1, "North")],
        "model_countries": [(1, "Kess", 1)],
        "model_customers": [(1, "Al", "Ng", "", "", 1)],
        "model_products": [(1, "Tea", Decimal(1), 1)],
    }
    job = RegionSales(str(tmp_path / "job"))
    landing_dir = LandingDirectory(
        spark, tmp_path, "order_feed", job, make_model(spark, tables)
    )
    landing_dir.deliver(make_messages(spark.range(200_000), 1))
    corrections = make_messages(spark.range(0, 200_000, 20_000), 3)
    with rows_moved(spark) as row_counts:
        totals = collect_rows(
            landing_dir.deliver(corrections), "order_lines", "total_sales"
        )
    assert totals == [(200_000, 200_020)] and row_counts["read"] < 200_000 / 10


def lines(*orders):
    """Build January 2020 order lines for one product from (customer ID, day, quantity) tuples."""
    rows = [
        (0, customer_id, 1, date(2020, 1, day), quantity)
        for customer_id, day, quantity in orders
    ]
    return make_arrow_table(ORDER_DETAIL.columns, rows)


def test_product_return_restores_previous_top_customer(spark, tmp_path):
    model = make_model(spark, {"model_products": [(1, "Tea", Decimal(1), 1)]})
    job = TopCustomers(str(tmp_path / "job"), best=1)
    landing_dir = LandingDirectory(spark, tmp_path, "order_details", job, model)
    top_customers_per_batch = [
        collect_rows(landing_dir.deliver(lines(order)), "CustomerID", "Total")
        for order in [(7, 1, 5), (8, 2, 9), (8, 3, -6)]
    ]
    assert top_customers_per_batch == [[(7, 5)], [(8, 9)], [(7, 5)]]


def test_late_order_line_splits_gap_after_failed_batch_is_retried(
    spark, tmp_path, monkeypatch
):
    landing_dir = LandingDirectory(
        spark, tmp_path, "order_details", LongestGaps(str(tmp_path / "job"))
    )
    assert collect_rows(
        landing_dir.deliver(lines((7, 1, 1), (7, 21, 1))), "gap_days"
    ) == [(20,)]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(Store, "publish")
        landing_dir.deliver(lines((7, 11, 1)))
    assert collect_rows(landing_dir.job.read(spark), "gap_days") == [(20,)]
    assert collect_rows(landing_dir.deliver()) == [
        (7, date(2020, 1, 1), date(2020, 1, 11), 10)
    ]


def test_changelog_compaction_limits_folder_count_and_preserves_rows(
    spark, store, monkeypatch
):
    monkeypatch.setattr(changelog, "FOLDERS_PER_GENERATION", 2)
    log = changelog.ChangeLog("numbers")
    folder_counts = []
    for number in range(9):
        store.publish(log.stage(store, spark.range(number, number + 1)))
        folder_counts.append(len(store.folders("numbers")))
    assert folder_counts == [1, 1, 2, 1, 2, 2, 3, 1, 2]
    assert sorted(collect_rows(log.read(store))) == [(number,) for number in range(9)]
