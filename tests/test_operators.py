from collections import Counter
from itertools import accumulate, combinations, permutations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.operators.baskets import Baskets
from orderloom.operators.centrality import basket_pagerank
from orderloom.operators.components import connected_components
from orderloom.operators.numbering import add_row_number, add_exclusive_running_total
from orderloom.operators.picking import keep_first, keep_last, rank_within_group
from orderloom.operators.similar import find_one_edit_pairs
from orderloom.operators.unnest import unnest
from orderloom.session import session_settings
from tests.support import collect_multiset, make_df, rows_moved, collect_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

KEY_VALUE_SCHEMA = {"key": "bigint", "value": "bigint"}


@pytest.fixture
def skewed():
    """Return sorted rows in which one hot key accounts for more than half of the data."""
    rng = Random(0)
    return sorted(
        (5 if rng.random() < 0.6 else rng.randrange(20), n) for n in range(2000)
    )


@pytest.mark.parametrize("partitions", ["1", "3", "16"])
def test_row_numbers_are_independent_of_partitioning(spark, skewed, partitions):
    df = make_df(spark, KEY_VALUE_SCHEMA, skewed[::-1])
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        numbered = sorted(collect_rows(add_row_number(df, ["key", "value"], "number")))
    assert numbered == [(*row, row_number) for row_number, row in enumerate(skewed, 1)]


def test_row_numbers_restart_per_group_across_range_partitions(spark, skewed):
    key_counts, expected = Counter(), []
    for key, value in skewed:
        key_counts[key] += 1
        expected.append((key or None, value, key_counts[key]))
    df = make_df(spark, KEY_VALUE_SCHEMA, [row[:2] for row in expected])
    assert collect_multiset(
        add_row_number(df, ["value"], "number", group=["key"])
    ) == Counter(expected)


def test_running_total_accumulates_across_range_partitions(spark, skewed):
    result_df = add_exclusive_running_total(
        make_df(spark, KEY_VALUE_SCHEMA, skewed), ["key", "value"], "value", "before"
    )
    totals = accumulate((value for _, value in skewed), initial=0)
    assert sorted(collect_rows(result_df)) == [
        (*row, total) for row, total in zip(skewed, totals)
    ]


def test_deduplication_keeps_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        KEY_VALUE_SCHEMA | {"text": "string"},
        [(1, 1, None), (1, 2, "b"), (None, 3, "c")],
    )
    assert collect_multiset(keep_first(df, ["key"], ["value"])) == Counter(
        [(1, 1, None), (None, 3, "c")]
    )
    last_df = keep_last(df, ["key"], ["value"], F.count("*").alias("rows"))
    assert collect_multiset(last_df, "key", "text", "rows") == Counter(
        [(1, "b", 2), (None, "c", 1)]
    )


def test_ties_share_a_rank_and_leave_gaps(spark):
    df = make_df(spark, KEY_VALUE_SCHEMA, [(1, 9), (1, 7), (1, 7), (1, 5)])
    ranked_df = rank_within_group(df, ["key"], "value", best=3)
    assert sorted(collect_rows(ranked_df, "rank", "value")) == [(1, 9), (2, 7), (2, 7)]


def test_unnest_truncates_to_shortest_list(spark):
    schema = {"key": "bigint", "a": "string", "b": "string"}
    df = make_df(spark, schema, [(1, "x;;z", "1;2"), (2, None, "3;4")])
    expected = [(1, 1, "x", "1"), (1, 2, "", "2"), (2, 1, "", "3")]
    assert sorted(collect_rows(unnest(df, ["a", "b"], ["key"]))) == expected


def edit_distance(left, right):
    if not left or not right:
        return len(left + right)
    return min(
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
        edit_distance(left[1:], right[1:]) + (left[0] != right[0]),
    )


def test_one_edit_pairs_match_brute_force_on_short_strings(spark):
    texts = sorted(
        "".join(letters)
        for length in range(5)
        for letters in product("aé𝐙", repeat=length)
    )
    df = make_df(spark, {"word": "string"}, [(text,) for text in texts])
    expected = [pair for pair in combinations(texts, 2) if edit_distance(*pair) == 1]
    assert collect_multiset(find_one_edit_pairs(df, "word")) == Counter(expected)


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = [(node, node + 1) for node in range(400)]
    star = [(1000, leaf) for leaf in range(1001, 1500)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-2, -1)]
    edges_df = make_df(
        spark, KEY_VALUE_SCHEMA, [*chain, *star, *cycle, (7000, 7000), (7001, None)]
    )
    components_df = (
        connected_components(edges_df).groupBy("component").agg(F.collect_list("node"))
    )
    assert sorted(sorted(nodes) for _, nodes in components_df.collect()) == [
        [-3, -2, -1],
        list(range(401)),
        list(range(1000, 1500)),
    ]


@pytest.fixture
def contents():
    """Return baskets of varied sizes, some duplicated, plus a chain of pairs and an isolated item."""
    rng = Random(3)
    sampled = [
        rng.sample(range(60), size)
        for size in [55, 40, 40, 17, 9, 9, *[1, 2, 3, 4] * 15]
    ]
    return [
        *sampled,
        *sampled[1:5],
        sampled[4],
        *([item, item + 1] for item in range(59, 66)),
        [99],
    ]


def create_baskets(spark, contents, narrow_size):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(contents) for item in items
    ]
    return Baskets(
        make_df(spark, KEY_VALUE_SCHEMA, rows + rows[::3]),
        ["key"],
        "value",
        narrow_size,
    )


@pytest.mark.parametrize("narrow_size", [4, 1000])
def test_basket_cooccurrence_counts_match_brute_force(spark, contents, narrow_size):
    baskets = create_baskets(spark, contents, narrow_size)
    pair_counts = Counter(
        pair for items in contents for pair in combinations(sorted(items), 2)
    )
    assert baskets.count == len(contents)
    item_degrees = Counter(item for pair in pair_counts for item in pair)
    assert dict(collect_rows(baskets.partner_counts())) == item_degrees
    for min_support in (1, 3, 5):
        expected = [
            (*pair, count)
            for pair, count in pair_counts.items()
            if count >= min_support
        ]
        assert collect_multiset(baskets.frequent_pairs(min_support)) == Counter(
            expected
        )


def test_fine_grid_partitioning_does_not_shuffle_individual_pairs(spark, monkeypatch):
    monkeypatch.setattr("orderloom.operators.baskets.MEETINGS_PER_CELL", 100)
    rng = Random(4)
    contents = [rng.sample(range(220), rng.randint(40, 200)) for _ in range(300)]
    contents.append(list(range(100, 1500)))
    pair_counts = Counter(
        pair for items in contents for pair in combinations(sorted(items), 2)
    )
    baskets = create_baskets(spark, contents, 32)
    with rows_moved(spark) as metrics:
        actual = collect_multiset(baskets.frequent_pairs(100))
    assert actual == Counter(
        (*pair, count) for pair, count in pair_counts.items() if count >= 100
    )
    assert metrics["shuffled"] < pair_counts.total() / 10


def test_full_catalog_basket_is_not_exploded_into_pairs(spark):
    full_basket_df = spark.range(200_000).selectExpr("0L AS key", "id AS value")
    small_baskets_df = make_df(
        spark, KEY_VALUE_SCHEMA, [(1, 5), (1, 6), (2, 5), (2, 6), (2, -1)]
    )
    baskets = Baskets(full_basket_df.union(small_baskets_df), ["key"], "value")
    assert collect_rows(baskets.frequent_pairs(3)) == [(5, 6, 3)]
    degree_counts_df = baskets.partner_counts().groupBy("partners").count()
    assert dict(collect_rows(degree_counts_df)) == {199_999: 199_998, 200_000: 2, 2: 1}


@pytest.mark.parametrize("tolerance", [0.01, 1e-5])
def test_pagerank_is_within_tolerance_of_the_exact_solution(spark, contents, tolerance):
    weights = np.zeros((67, 67))
    for items in contents:
        for pair in permutations(items, 2):
            weights[pair] += 1
    exact_scores = np.linalg.solve(
        np.eye(67) - 0.85 * weights / weights.sum(axis=0), np.full(67, 0.15)
    )
    scores_df = basket_pagerank(create_baskets(spark, contents, 8), tolerance=tolerance)
    assert dict(collect_rows(scores_df)) == pytest.approx(
        dict(enumerate(exact_scores)), rel=tolerance
    )


@pytest.mark.parametrize("widest_in_block", [20, 1000])
def test_pooled_sums_basket_totals_per_item(
    spark, contents, monkeypatch, widest_in_block
):
    monkeypatch.setattr("orderloom.operators.baskets.WIDEST_IN_BLOCK", widest_in_block)
    monkeypatch.setattr("orderloom.operators.baskets.MEMBERS_PER_BLOCK", 30)
    values_df = spark.range(0, 200, 3).selectExpr("id AS item", "id / 2 AS value")
    expected = Counter()
    for items in contents:
        items_with_values = [item for item in items if item % 3 == 0]
        expected.update(dict.fromkeys(items_with_values, sum(items_with_values) / 2))
    baskets = create_baskets(spark, contents, 8)
    assert dict(collect_rows(baskets.pooled(values_df))) == dict(expected)
    baskets.release()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_repeated_pooled_call_does_not_reshuffle_baskets(spark):
    df = spark.range(60_000).selectExpr(
        "id DIV 3 AS key", "pmod(xxhash64(id), 50) AS value"
    )
    baskets = Baskets(df, ["key"], "value")
    values_df = spark.range(50).selectExpr("id AS item", "1D AS value")
    first_result = collect_multiset(baskets.pooled(values_df))
    with rows_moved(spark) as metrics:
        assert collect_multiset(baskets.pooled(values_df)) == first_result
    assert metrics["shuffled"] < 2000
    baskets.release()


def test_pagerank_does_not_leak_persisted_rdds(spark):
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_persistent_rdds())
    assert basket_pagerank(create_baskets(spark, [[1, 2], [2, 3]], 8)).count() == 3
    assert set(get_persistent_rdds()) <= initial_rdd_ids
