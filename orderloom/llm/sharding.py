"""Sharding by weighted rendezvous hashing over a tree of regions, racks and shards.

See Weil et al., "CRUSH: Controlled, scalable, decentralized placement of replicated data" (2006).
At each level, every child gets an exponentially distributed score from the hash of its name and the
row's key, with its weight as the rate. The row goes to the lowest-scoring child. Sibling scores are
independent, so a row never moves between two subtrees whose weights are unchanged.

A tree can also reserve vacant locations. If a subtree's lowest-scoring location is vacant, it uses
its lowest active score instead. The exponential distribution is memoryless, so load stays
proportional to the active weights, and activating a location only moves rows into that location.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.numbering import add_row_number

Path = tuple[str | int, ...]

_CHILDREN_SCHEMA = "array<array<struct<node: int, name: string, weight: double>>>"


@dataclass(frozen=True)
class ShardLocation:
    """A shard's location in the topology and its relative capacity."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0
    vacant: bool = False

    @property
    def path(self) -> Path:
        return self.region, self.rack, self.shard


class HashTree:
    """A weighted hierarchy of shard locations that maps keys to shards."""

    def __init__(self, places: Iterable[ShardLocation]):
        self.places = list(places)
        if len({loc.shard for loc in self.places}) < len(self.places):
            raise ValueError("shard numbers must differ")
        if (
            all(loc.vacant for loc in self.places)
            or min(loc.weight for loc in self.places) <= 0
        ):
            raise ValueError("a tree needs a filled place, and positive weights")
        self._weight: dict[Path, float] = defaultdict(float)
        self._children: dict[Path, list[Path]] = defaultdict(list)
        self._filled: set[Path] = set()
        self._with_vacancy: set[Path] = set()
        for loc in self.places:
            for path in (loc.path[:1], loc.path[:2], loc.path):
                if path not in self._weight:
                    self._children[path[:-1]].append(path)
                self._weight[path] += loc.weight
                (self._with_vacancy if loc.vacant else self._filled).add(path)

    @classmethod
    def regular(
        cls, num_shards: int, rack_size: int = 4, racks_per_region: int = 4
    ) -> HashTree:
        """Build a tree of equal-weight shards, filled in order. Adding a shard only moves rows to it."""
        region_size = rack_size * racks_per_region
        num_locations = -(-num_shards // region_size) * region_size
        return cls(
            ShardLocation(
                f"region-{n // region_size}",
                f"rack-{n // rack_size}",
                n,
                vacant=n >= num_shards,
            )
            for n in range(num_locations)
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard for each key, hashed as a string. All null keys map to the same shard."""
        key = key.cast("string")
        node_ids = {path: n for n, path in enumerate([(), *self._weight])}
        active_children = [
            [
                {
                    "node": node_ids[child],
                    "name": json.dumps(child),
                    "weight": self._weight[child],
                }
                for child in self._children.get(path, ())
                if child in self._filled
            ]
            for path in node_ids
        ]
        children = F.from_json(F.lit(json.dumps(active_children)), _CHILDREN_SCHEMA)
        partially_active = sorted(self._filled & self._with_vacancy, key=node_ids.get)

        def score_child(child: Column) -> Column:
            penalty = F.when(F.lit(False), 0.0)
            for path in partially_active:
                penalty = penalty.when(
                    child["node"] == node_ids[path], self._delay(path, key)
                )
            score = _rendezvous_score(
                child["name"], child["weight"], key
            ) + penalty.otherwise(0.0)
            return F.struct(score.alias("time"), child["node"].alias("node"))

        node = F.lit(node_ids[()])
        for _ in ("region", "rack", "shard"):
            node = F.array_min(F.transform(children[node], score_child))["node"]
        return F.lit([path[2] if len(path) == 3 else -1 for path in node_ids])[node]

    def _delay(self, path: Path, key: Column) -> Column:
        """Return a subtree's vacancy penalty: its lowest active score minus its lowest overall."""
        if path not in self._with_vacancy:
            return F.lit(0.0)
        scores = {
            child: _rendezvous_score(
                F.lit(json.dumps(child)), F.lit(self._weight[child]), key
            )
            for child in self._children[path]
        }
        active_scores = [
            scores[c] + self._delay(c, key) for c in scores if c in self._filled
        ]
        return reduce(F.least, active_scores) - reduce(F.least, scores.values())


def assign_shards(docs: DataFrame, tree: HashTree, key: str = "doc_id") -> DataFrame:
    """Add `shard` and `slot`, the row's zero-based position within its shard in hash order.

    No rows are dropped. Equal or null keys share a shard and get adjacent slots; pass `key="text"`
    to colocate duplicates. Slots are numbered by range, so no task has to hold an entire shard.
    """
    keyed = docs.select(
        F.struct("*").alias("row"),
        tree.shard_of(F.col(key)).alias("shard"),
        F.xxhash64(key).alias("order"),
        "doc_id",
    )
    numbered = add_row_number(keyed, ["order", "doc_id"], "number", group=["shard"])
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("number") - 1)
    )
    return numbered.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet directory, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def count_shard_movements(
    docs: DataFrame, old_tree: HashTree, new_tree: HashTree, key: str = "doc_id"
) -> DataFrame:
    """Count the `rows` reassigned by a topology change, grouped by `from_shard` and `to_shard`."""
    assignments = docs.select(
        old_tree.shard_of(F.col(key)).alias("from_shard"),
        new_tree.shard_of(F.col(key)).alias("to_shard"),
    )
    counts = assignments.groupBy("from_shard", "to_shard").agg(
        F.count_if(F.col("from_shard") != F.col("to_shard")).alias("rows")
    )
    return counts.filter("rows > 0")


def _rendezvous_score(name: Column, weight: Column, key: Column) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(name, key), 12) + 0.5) / 2.0**52
    return -F.log(uniform) / weight
