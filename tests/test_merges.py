import pytest
from orderloom.plans import append_export, merge_feed, queries
from orderloom.schemas import MODEL_TABLES, ORDER_DETAIL
from orderloom.sources.folder import read_model, read_table
from orderloom.sources.stored_model import QUARTERLY_SALES, save_model
from orderloom.sqlfiles import sql_for
from orderloom.streaming.queries import stream_validate_feed
from tests.support import assert_matches_sql, collect_multiset, connect_duckdb


@pytest.fixture
def stored(spark, store, awkward_dir):
    save_model(read_model(spark, awkward_dir), store)
    return store


@pytest.fixture
def feed(spark, awkward_dir):
    return read_table(spark, awkward_dir, "order_feed")


@pytest.fixture
def records(spark, awkward_dir):
    return read_table(spark, awkward_dir, "export_records")


def test_overlapping_out_of_order_batches_match_single_merge(stored, feed, awkward_dir):
    merge_feed.store_quarterly_sales(stored)
    for batch_filter in ("hash(message_id) % 3 != 0", "hash(message_id) % 3 != 1"):
        merge_feed.merge_feed(feed.filter(batch_filter), stored)
    replay_result = merge_feed.merge_feed(feed, stored)
    assert (
        replay_result.changed_lines.isEmpty() and replay_result.moved_totals.isEmpty()
    )

    lines_df = merge_feed.read_stored_lines(stored).select(
        *ORDER_DETAIL.columns, "message_id"
    )
    assert_matches_sql(lines_df, sql_for(queries.merge_order_feed), awkward_dir)
    incremental_totals = collect_multiset(stored.read(QUARTERLY_SALES))
    assert incremental_totals == collect_multiset(
        merge_feed.store_quarterly_sales(stored)
    )
    validation_results = (
        connect_duckdb(awkward_dir).sql(sql_for(stream_validate_feed)).fetchall()
    )
    quarantined = collect_multiset(
        stored.read(merge_feed.QUARANTINE), "message_id", "order_id", "verdict"
    )
    assert quarantined == {row: 1 for row in validation_results if row[2] != "accepted"}


def test_overwriting_model_invalidates_quarterly_sales(spark, stored, awkward_dir):
    merge_feed.store_quarterly_sales(stored)
    save_model(read_model(spark, awkward_dir), stored, [ORDER_DETAIL])
    assert QUARTERLY_SALES not in stored


def test_append_preserves_existing_rows_and_is_idempotent(stored, records, feed):
    merge_feed.merge_feed(feed, stored)
    before = {
        table.name: collect_multiset(stored.read(table.name)) for table in MODEL_TABLES
    }
    appended = collect_multiset(append_export.append_export(records, stored))
    after = {name: collect_multiset(stored.read(name)) for name in before}
    assert all(before[name] <= after[name] for name in before if name != "Customer")
    assert {row[:3] for row in before["Customer"]} < {
        row[:3] for row in after["Customer"]
    }
    assert (
        after["OrderDetail"].total() == before["OrderDetail"].total() + appended.total()
    )
    assert not stored.read(append_export.QUARANTINE).isEmpty()
    versions = dict(stored.tables)
    assert (
        collect_multiset(append_export.append_export(records.repartition(3), stored))
        == appended
    )
    assert stored.tables == versions
