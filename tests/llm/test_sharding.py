import zlib
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.sharding import (
    HashTree,
    ShardLocation,
    assign_shards,
    count_shard_movements,
    write_shards,
)
from tests.llm.corpus import make_adversarial_df, make_edge_case_rows, read_rows
from tests.support import collect_multiset, collect_rows


@pytest.fixture
def ids(spark):
    return spark.range(30_000).toDF("doc_id")


def assert_contiguous_positions(positions):
    sizes = Counter(shard for shard, _ in positions)
    assert sorted(positions) == [
        (shard, n) for shard in sorted(sizes) for n in range(sizes[shard])
    ]


def test_row_counts_are_proportional_to_active_shard_weights(ids):
    locations = [
        ShardLocation("north", "a", 0, 1.0),
        ShardLocation("north", "a", 1, 3.0),
        ShardLocation("north", "b", 2, 2.0),
        ShardLocation("north", "b", 3, 5.0, vacant=True),
        ShardLocation("south", "a", 4, 4.0),
        ShardLocation("south", "b", 5, 9.0, vacant=True),
    ]
    counts = dict(
        collect_rows(ids.groupBy(HashTree(locations).shard_of(F.col("doc_id"))).count())
    )
    assert counts == pytest.approx({0: 3000, 1: 9000, 2: 6000, 4: 12_000}, rel=0.06)


@pytest.mark.parametrize("shards", [1, 15, 16, 41])
def test_adding_shard_moves_proportional_rows_to_new_shard_only(ids, shards):
    moves = count_shard_movements(
        ids, HashTree.regular(shards), HashTree.regular(shards + 1)
    ).collect()
    assert {move.to_shard for move in moves} == {shards}
    assert sum(move.rows for move in moves) == pytest.approx(
        30_000 / (shards + 1), rel=0.12
    )


def test_increasing_shard_weight_moves_rows_only_into_its_subtrees(ids):
    old_tree = HashTree.regular(48)
    new_tree = HashTree([replace(old_tree.places[0], weight=4.0), *old_tree.places[1:]])
    for source, target, _ in count_shard_movements(ids, old_tree, new_tree).collect():
        assert target < (16 if source >= 16 else 4 if source >= 4 else 1)


@pytest.mark.parametrize(
    "places", [[], [ShardLocation("r", "a", 0, 0.0)], [ShardLocation("r", "a", 0)] * 2]
)
def test_rejects_invalid_trees(places):
    with pytest.raises(ValueError):
        HashTree(places)


def test_write_preserves_edge_case_rows_despite_column_name_collisions(
    spark, tmp_path, as_on_a_cluster
):
    docs = make_adversarial_df(spark, make_edge_case_rows())
    write_shards(assign_shards(docs, HashTree.regular(3)), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_multiset(written_df.drop("shard", "slot")) == collect_multiset(
        docs.drop("shard", "slot")
    )
    assert_contiguous_positions(collect_rows(written_df, "shard", "slot"))
    assert written_df.filter("doc_id = 9000").select("shard").distinct().count() == 1


def test_sharding_query(spark, medium_dir):
    assignments = queries.sharding(spark, medium_dir).collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in assignments} == {
        doc_id: (len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in read_rows(medium_dir)
    }
    assert {row.shard for row in assignments} == set(range(40))
    assert {row.grown_shard for row in assignments if row.grown_shard != row.shard} == {
        40
    }
    assert_contiguous_positions([(row.shard, row.slot) for row in assignments])
