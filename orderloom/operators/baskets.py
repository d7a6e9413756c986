"""Exact co-occurrence counts over baskets of any size.

Pairs in most baskets are counted on the JVM, with partial aggregation before the shuffle. That is
too expensive for the widest baskets, so their items are hashed into blocks instead. Each cell of
the block grid receives the two slices it needs from every such basket and counts its pairs in one
task. A basket is only assigned to the grid if each of its slices holds several items.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial
from math import ceil, inf, sqrt

from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from orderloom.operators import basket_blocks, basket_cells
from orderloom.operators.joins import join_for_grouping, join_summary
from orderloom.operators.partitioning import repartition_by_key
from orderloom.scratch import materialize, materialize_with_metrics

MAX_NARROW_SIZE = 32
# Target number of co-occurrences per cell, used to size the grid.
MEETINGS_PER_CELL = 4_000_000
MIN_SLICE_ITEMS = 8
# Values are summed over blocks of whole baskets, each with up to about this many members.
MEMBERS_PER_BLOCK = 8_000_000
# Wider baskets would skew their block, so they are aggregated from their tiles instead.
WIDEST_IN_BLOCK = 100_000

# Pickle these modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(basket_blocks)
cloudpickle.register_pickle_by_value(basket_cells)


class Baskets:
    """The distinct values of the id column `item`, grouped by `key`.

    `tiles` stores them as arrays: one for a basket of up to `narrow_size` items, and several of
    about that size for a wider basket.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        item: str,
        narrow_size: int = MAX_NARROW_SIZE,
    ):
        self.key = list(key)
        rows = rows.select(*key, F.col(item).alias("item"))
        wide_baskets, self._wide_count = _find_wide_baskets(rows, self.key, narrow_size)
        tile_id = F.expr(f"pmod(xxhash64(item), ceil(wide_size / {narrow_size}))")
        tiles = (
            join_for_grouping(rows, wide_baskets, key, "left")
            .groupBy(*key, "wide_size", tile_id)
            .agg(F.collect_set("item").alias("items"))
            .selectExpr(
                *key,
                "wide_size IS NOT NULL AS is_wide",
                "coalesce(wide_size, size(items)) AS size",
                "items",
            )
        )
        self.tiles, metrics = materialize_with_metrics(
            tiles,
            "tiles",
            narrow=F.expr("count_if(NOT is_wide)"),
            members=F.sum(F.size("items")),
            widest=F.max("size"),
        )
        self.count = metrics["narrow"] + self._wide_count
        self._widest = metrics["widest"] or 0
        cores = rows.sparkSession.sparkContext.defaultParallelism
        self._block_count = cores * ceil(
            (metrics["members"] or 1) / (cores * MEMBERS_PER_BLOCK)
        )

    @property
    def members(self) -> DataFrame:
        """One row per basket and `item`."""
        return self.tiles.withColumn("item", F.explode("items")).drop("items")

    @cached_property
    def items(self) -> DataFrame:
        """The basket count (`baskets`) and co-occurrence count (`meetings`) of each `item`."""
        aggregates = F.count("*").alias("baskets"), F.expr("sum(size - 1) AS meetings")
        return materialize(self.members.groupBy("item").agg(*aggregates), "items")

    def pooled(self, values: DataFrame) -> DataFrame:
        """Sum `value` per basket, then sum those basket totals for each `item` in `values`.

        The baskets stay persisted on the executors from the first call until `release`. Each call
        sends one value to every block that contains the item and gets one partial sum back.
        """
        routed_values = values.join(self._routes, "item").select(
            F.explode("blocks").alias("block"), F.col("item").cast("bigint"), "value"
        )
        partial_sums = (
            self._blocks.groupBy("block")
            .cogroup(
                routed_values.repartitionById(self._block_count, "block").groupBy(
                    "block"
                )
            )
            .applyInArrow(basket_blocks.pooled, "item bigint, pooled double")
        )
        if self._widest > WIDEST_IN_BLOCK:
            partial_sums = partial_sums.union(self._shares_of_widest(values))
        return partial_sums.groupBy("item").agg(F.sum("pooled").alias("pooled"))

    def release(self) -> None:
        """Unpersist the blocks cached by `pooled`. Its next call rebuilds them."""
        if "_blocks" in vars(self):
            self._blocks.unpersist()
            del self._blocks

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return item pairs `a` < `b` whose `shared` basket count is at least `min_support`."""
        frequent_items = self.items.filter(F.col("baskets") >= min_support)
        wide_members = self.members.filter("is_wide").join(
            frequent_items, "item", "semi"
        )
        pairs, cells = self._count(wide_members, probing=min_support > 1)
        pairs = pairs.filter(F.col("shared") >= min_support)
        if cells is None:
            return pairs
        # The grid is symmetric, so only its upper triangle is needed.
        grid_pairs = _group_by_cell(cells.filter("x <= y")).applyInArrow(
            lambda cell: basket_cells.frequent_pairs(cell, min_support),
            "a bigint, b bigint, shared bigint",
        )
        return pairs.unionByName(grid_pairs)

    def partner_counts(self) -> DataFrame:
        """Count the distinct co-occurring items (`partners`) of each `item` that has any."""
        pairs, cells = self._count(self.members.filter("is_wide"), probing=True)
        counts = pairs.selectExpr("stack(2, a, b) AS item", "1L AS partners")
        if cells is not None:
            reach = _group_by_cell(cells).applyInArrow(
                basket_cells.item_reach, "item long, reach long"
            )
            # Subtract one because the grid also pairs each item with itself.
            counts = counts.union(reach.groupBy("item").agg(F.expr("sum(reach) - 1")))
        return counts.groupBy("item").agg(F.sum("partners").alias("partners"))

    @cached_property
    def _blocks(self) -> DataFrame:
        """The `items` of each basket no larger than `WIDEST_IN_BLOCK`, one partition per `block`.

        Persisted because writing a table would lose the partitioning. A lost partition is
        recomputed from `tiles`.
        """
        tiles = self.tiles.dropna(subset=self.key).filter(
            F.col("size") <= WIDEST_IN_BLOCK
        )
        wide_baskets = (
            tiles.filter("is_wide")
            .groupBy(*self.key)
            .agg(F.flatten(F.collect_list("items")))
        )
        baskets = (
            tiles.filter("NOT is_wide").select(*self.key, "items").union(wide_baskets)
        )
        block_id = F.pmod(F.xxhash64(*self.key), F.lit(self._block_count)).cast("int")
        return (
            baskets.select(block_id.alias("block"), "items")
            .repartitionById(self._block_count, "block")
            .sortWithinPartitions("block")
            .persist(StorageLevel.DISK_ONLY)
        )

    @cached_property
    def _routes(self) -> DataFrame:
        """Routing table from each `item` to the `blocks` that contain it."""
        block_items = self._blocks.select(
            "block", F.explode("items").alias("item")
        ).distinct()
        routes = block_items.groupBy("item").agg(
            F.collect_list("block").alias("blocks")
        )
        return materialize(routes, "routes")

    def _shares_of_widest(self, values: DataFrame) -> DataFrame:
        """Return basket totals (`pool`) per `item` in `values`, for baskets too wide for a block."""
        is_oversized = F.col("size") > WIDEST_IN_BLOCK
        member_values = self.members.filter(is_oversized).join(values, "item")
        basket_totals = member_values.groupBy(*self.key).agg(
            F.sum("value").alias("pool")
        )
        return join_summary(member_values, basket_totals, self.key).select(
            "item", "pool"
        )

    def _count(
        self, wide_members: DataFrame, *, probing: bool
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the pairs fully counted on the JVM, and the grid rows for the remaining pairs.

        `wide_members` holds the members of wide baskets to include in the count.
        """
        narrow_baskets = self.tiles.filter("NOT is_wide AND size > 1").select("items")
        if not self._wide_count:
            return _count_pairs(narrow_baskets), None
        min_size, blocks = self._plan_grid(probing)
        is_on_grid = F.col("size") >= min_size
        off_grid = repartition_by_key(
            wide_members.filter(~is_on_grid), *self.key
        ).groupBy(*self.key)
        pairs = _count_pairs(
            narrow_baskets.union(off_grid.agg(F.collect_list("item")).drop(*self.key))
        )
        if not blocks:
            return pairs, None
        slices = materialize(
            self._slices(wide_members.filter(is_on_grid), blocks), "slices"
        )
        grid_items = materialize(
            slices.selectExpr("explode(items)", "true").distinct(), "gridded"
        )
        for side in "ab":
            pairs = pairs.join(grid_items.toDF(side, f"has_{side}"), side, "left")
        both_on_grid = F.expr("has_a IS NOT NULL AND has_b IS NOT NULL")
        cells = self._grid(slices, pairs.filter(both_on_grid), blocks)
        return pairs.filter(~both_on_grid).select("a", "b", "shared"), cells

    def _plan_grid(self, probing: bool) -> tuple[float, int]:
        """Return the minimum basket size for the grid and the number of blocks (0 for no grid).

        The smallest baskets are left to the JVM until the grid for the rest is coarse enough.
        """
        size_buckets = (
            self.tiles.filter("is_wide")
            .groupBy(F.floor(F.log2("size")))
            .agg(
                F.min("size"), F.max("size"), F.expr("sum(double(size) * size(items))")
            )
        )
        _, min_sizes, max_sizes, cooccurrences = zip(*sorted(size_buckets.collect()))
        cores = self.tiles.sparkSession.sparkContext.defaultParallelism
        for i, min_size in enumerate(min_sizes):
            cost = sum(cooccurrences[i:]) - (max_sizes[-1] ** 2 if probing else 0)
            cell_count = max(cost / MEETINGS_PER_CELL, cores)
            blocks = ceil(max(sqrt(cell_count), max_sizes[-1] / MEETINGS_PER_CELL))
            if min_size >= MIN_SLICE_ITEMS * blocks:
                return min_size, blocks
        return inf, 0

    def _slices(self, members: DataFrame, blocks: int) -> DataFrame:
        grouped = members.groupBy(*self.key, _block_id("item", blocks).alias("block"))
        return grouped.agg(F.sort_array(F.collect_list("item")).alias("items"))

    def _grid(self, slices: DataFrame, pairs: DataFrame, blocks: int) -> DataFrame:
        """Assign the basket slices and already counted `pairs` to grid cells (`x`, `y`)."""
        block_id = partial(_block_id, blocks=blocks)
        left = slices.toDF(*self.key, "x", "own")
        right = slices.toDF(*self.key, "y", "other")
        # Pair block ids before joining their items, to spread a basket's copies across tasks.
        slice_rows = (
            left.drop("own")
            .join(right.drop("other"), self.key)
            .join(left, [*self.key, "x"])
            .join(right, [*self.key, "y"])
            .selectExpr("x", "y", "own", "other", "1L AS weight")
        )
        edges = pairs.selectExpr("stack(2, a, b, b, a) AS (a, b)", "shared")
        pair_rows = edges.select(
            block_id("a"), block_id("b"), F.array("a"), F.array("b"), "shared"
        )
        return slice_rows.union(pair_rows)


def _count_pairs(baskets: DataFrame) -> DataFrame:
    """Count the `items` arrays that contain each pair `a` < `b`, as `shared`."""
    return (
        baskets.withColumn("a", F.explode("items"))
        .withColumn("b", F.explode("items"))
        .filter("a < b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
    )


def _block_id(item: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(item), F.lit(blocks))


def _group_by_cell(rows: DataFrame) -> GroupedData:
    """Group by cell, merging duplicate rows first so that a hot item or pair cannot skew a cell."""
    merged = rows.groupBy("x", "y", "own", "other").agg(F.sum("weight").alias("weight"))
    return repartition_by_key(merged, "x", "y").groupBy("x", "y")


def _find_wide_baskets(
    rows: DataFrame, key: list[str], narrow_size: int
) -> tuple[DataFrame, int]:
    """Return the baskets whose item count (`wide_size`) exceeds `narrow_size`, and their number.

    Rows are counted first: that is much cheaper than a distinct count and rules out nearly all
    baskets.
    """

    def find_above_limit(
        candidates: DataFrame, size_expr: Column
    ) -> tuple[DataFrame, int]:
        sizes = candidates.groupBy(*key).agg(size_expr.alias("wide_size"))
        wide_baskets, metrics = materialize_with_metrics(
            sizes.filter(F.col("wide_size") > narrow_size),
            "wide-baskets",
            count=F.count("*"),
        )
        return wide_baskets, metrics["count"]

    candidate_baskets, count = find_above_limit(rows, F.count("*"))
    if not count:
        return candidate_baskets, 0
    return find_above_limit(
        join_for_grouping(rows, candidate_baskets, key, "semi"),
        F.count_distinct("item"),
    )
