"""Test the physical plan properties that jobs need to scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from orderloom import SalesModel
from orderloom.catalog import QUERIES
from orderloom.operators.joins import join_for_grouping, join_summary
from orderloom.operators.numbering import add_row_number
from orderloom.operators.pruning import prune_by_key_ranges
from orderloom.plans.denormalize import denormalize, pack_records
from orderloom.quality import faults
from orderloom.reports.sales import SalesReports
from orderloom.reports.trends import rolling_country_sales
from orderloom.schemas import ORDER_DETAIL, PRODUCT
from orderloom.session import session_settings
from orderloom.sources.folder import read_model, read_table, stream_table
from orderloom.streaming.runner import run, store_writer
from tests.support import collect_multiset, rows_moved


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_skew_join_keys(df):
    """Execute `df` and return the keys of joins in which AQE split a skewed partition."""
    df.toArrow()
    return set(re.findall(r"Join\(skew=true\) \[(\w+)#", get_executed_plan(df)))


@pytest.fixture
def small_tasks(spark, as_on_a_cluster):
    skew_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, skew_conf):
        yield


@pytest.fixture
def hot_model(spark, medium_dir):
    """Return a skewed model where one customer and one product each have a third of all order lines."""
    lines_df = spark.range(120_000, numPartitions=6).selectExpr(
        "id AS order_id",
        "IF(id % 3 = 0, 1, pmod(xxhash64(id), 1000)) AS customer_id",
        "IF(id % 3 = 1, 1, pmod(xxhash64(-id), 700)) AS product_id",
        "date_add(DATE '2020-01-01', int(id % 700)) AS order_date",
        "id AS quantity_ordered",
    )
    model = read_model(spark, medium_dir)
    return SalesModel(
        lambda table: lines_df if table is ORDER_DETAIL else model.table(table)
    )


@pytest.mark.usefixtures("small_tasks")
def test_skew_joins_split_hot_customer_and_product_keys(hot_model):
    assert "product_id" in get_skew_join_keys(SalesReports(hot_model).sales_by_region())
    assert {"product_id", "customer_id"} <= get_skew_join_keys(denormalize(hot_model))
    # Order lines are pre-aggregated by customer and day, so the customer join is not skewed.
    assert get_skew_join_keys(rolling_country_sales(hot_model)) == {"product_id"}


@pytest.mark.usefixtures("as_on_a_cluster")
def test_hash_joins_on_small_dimensions_avoid_sorting_order_lines(
    spark, small_dir, monkeypatch
):
    model = read_model(spark, small_dir)
    hash_join_df = denormalize(model)
    assert not re.search(
        r"Sort \[(customer_id|product_id)#", get_executed_plan(hash_join_df)
    )
    monkeypatch.setattr("orderloom.operators.joins.BROADCAST_BYTES", 0)
    sort_merge_df = denormalize(model)
    assert "HashJoin" not in get_executed_plan(sort_merge_df)
    assert collect_multiset(sort_merge_df) == collect_multiset(hash_join_df)


def test_pack_records_does_not_shuffle_product_text_or_packed_records(spark, hot_model):
    long_name = F.expr(
        "concat_ws('', transform(sequence(1, 4), n -> sha2(product_name || n, 0)))"
    )
    products_df = hot_model.products.withColumn("product_name", long_name)
    model = SalesModel(
        lambda table: products_df if table is PRODUCT else hot_model.table(table)
    )
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "4k"}
    with session_settings(spark, broadcast_conf), rows_moved(spark) as metrics:
        pack_records(model).write.format("noop").mode("append").save()
    assert metrics["shuffled_bytes"] < 60 * model.lines.count()


def test_pack_records_output_is_independent_of_broadcast_limit(
    spark, small_dir, monkeypatch
):
    model = read_model(spark, small_dir)
    expected = collect_multiset(pack_records(model, 25))
    for broadcast_limit in (3000, 0):
        monkeypatch.setattr(
            "orderloom.operators.joins.BROADCAST_BYTES", broadcast_limit
        )
        assert collect_multiset(pack_records(model, 25)) == expected


@pytest.mark.usefixtures("small_tasks")
def test_join_summary_enables_skew_join(hot_model):
    counts_df = hot_model.lines.groupBy("customer_id").count()
    assert not get_skew_join_keys(hot_model.lines.join(counts_df, "customer_id"))
    assert get_skew_join_keys(join_summary(hot_model.lines, counts_df, ["customer_id"]))


@pytest.mark.usefixtures("small_tasks")
def test_join_for_grouping_enables_skew_join_before_aggregation(hot_model):
    lines_df = hot_model.lines
    customers_df = hot_model.customers
    join_keys = ["customer_id"]
    assert not get_skew_join_keys(
        lines_df.join(customers_df, join_keys).groupBy(*join_keys).sum("order_id")
    )
    joined_df = join_for_grouping(lines_df, customers_df, join_keys, "inner")
    assert get_skew_join_keys(joined_df.groupBy(*join_keys).sum("order_id"))


@pytest.mark.usefixtures("small_tasks")
def test_skew_join_applies_in_stateful_stream_micro_batch(spark, hot_model, tmp_path):
    hot_model.lines.write.parquet(f"{tmp_path}/order_details.parquet")
    stream_df = stream_table(spark, str(tmp_path), "order_details")
    skew_join_keys = set()

    def process_batch(store, batch_df):
        skew_join_keys.update(get_skew_join_keys(hot_model.price(batch_df)))
        return {}

    run(
        spark,
        [
            store_writer(
                stream_df.dropDuplicates(["order_id"]), f"{tmp_path}/job", process_batch
            )
        ],
    )
    assert skew_join_keys == {"product_id"}


@pytest.mark.usefixtures("small_tasks")
def test_row_numbering_spreads_hot_key_across_range_partitions(spark, hot_model):
    numbered_df = add_row_number(hot_model.lines, ["customer_id", "order_id"], "number")
    rows_per_file_df = (
        spark.read.parquet(*numbered_df.inputFiles())
        .groupBy(F.input_file_name())
        .count()
    )
    assert max(row["count"] for row in rows_per_file_df.collect()) < 120_000 / 10


def test_customer_filter_is_pushed_down_to_order_lines_scan(spark, small_dir):
    plan = get_executed_plan(QUERIES["customer_total"](spark, small_dir))
    assert "PushedFilters: [In(customer_id" in plan
    assert (
        "struct<customer_id:bigint,product_id:bigint,quantity_ordered:bigint>" in plan
    )


@pytest.mark.parametrize(
    "name", ["top_customers_per_quarter", "top_products_per_category"]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, small_dir, name):
    assert re.search(
        r"WindowGroupLimit .*, 5, Partial",
        get_executed_plan(QUERIES[name](spark, small_dir)),
    )


def test_each_packed_list_is_validated_once(spark, small_dir):
    validated_df = faults.validate_records(
        read_table(spark, small_dir, "export_records")
    )
    assert (
        get_executed_plan(faults.filter_accepted(validated_df)).count("regexp_extract(")
        == 3
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_reports_avoid_forced_broadcasts_cartesian_joins_and_python_udfs(
    spark, small_dir
):
    for report in (
        SalesReports(read_model(spark, small_dir)).all(["Orvane Teskwholt"]).values()
    ):
        assert not re.search("Broadcast|Cartesian|Python", get_executed_plan(report()))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_fact_table_files_have_disjoint_contiguous_id_ranges(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr("orderloom.operators.joins.BROADCAST_BYTES", 0)
    grouped_by_file = QUERIES["fact_order_detail"](spark, small_dir).groupBy(
        F.input_file_name()
    )
    id_ranges = sorted(
        row[1:]
        for row in grouped_by_file.agg(F.min("OrderID"), F.max("OrderID")).collect()
    )
    assert len(id_ranges) == 4
    assert all(
        previous[1] + 1 == current[0]
        for previous, current in zip(id_ranges, id_ranges[1:])
    )


@pytest.mark.parametrize(
    "wanted", ["id % 20000 = 7", "id BETWEEN 500 AND 9000 OR id = -90000"]
)
def test_key_range_pruning_avoids_full_scan_for_sparse_or_clustered_ids(
    spark, store, wanted
):
    table_df = store.load(
        store.stage("ids", spark.range(-100_000, 100_000), sorted_by=["id"])
    )
    keys_df = spark.range(-100_000, 100_000).filter(wanted)
    pruned_df = prune_by_key_ranges(table_df, keys_df, "id")
    with rows_moved(spark) as metrics:
        pruned_df.collect()
    assert metrics["read"] < 15_000 and keys_df.exceptAll(pruned_df).isEmpty()


def test_best_sellers_query_scans_order_lines_once(spark, medium_dir):
    with rows_moved(spark) as metrics:
        line_count = (
            QUERIES["approx_best_sellers"](spark, medium_dir).collect()[0].all_lines
        )
    assert line_count <= metrics["read"] < 1.1 * line_count
