"""Assign documents to shards by hierarchical weighted rendezvous hashing, without UDFs.

Each document is routed from the root through a region and a rack to a shard. At each level, every
child gets an exponentially distributed score from a hash of its name and the document id, divided
by its weight, and the lowest score is selected (Weil et al., "CRUSH: controlled, scalable,
decentralized placement of replicated data", 2006). Children are therefore selected in proportion to
their weights. Scores are independent across children, so when weights change, documents move only
into, out of or within the affected subtrees.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    floor,
    from_json,
    get,
    least,
    lit,
    log,
    row_number,
    struct,
    transform,
    zeroifnull,
)

from desklens import settings
from desklens.llm.rows import (
    column,
    content_hash,
    number_rows,
    pack_rows,
    hash_to_uniform,
    unpack_rows,
)
from desklens.sources.sized import materialize

_LEVELS = 3
_OVERFULL_FACTOR = 4
_INTERLEAVE_BUCKETS = 16


@dataclass(frozen=True)
class Shard:
    """A shard with its region, rack and relative capacity."""

    number: int
    region: str
    rack: str
    weight: float = 1.0

    @property
    def path(self) -> tuple[str, str, int]:
        """The path from the root to this shard."""
        return self.region, self.rack, self.number


@dataclass(frozen=True)
class ShardTree:
    """A hierarchy of regions, racks and shards.

    A rack or region's weight is the sum of its shard weights, unless ``pinned`` overrides it by
    path, such as ``("west",)`` or ``("west", "rack-1")``. Adding a shard moves no documents between
    existing shards if it starts a new region or its ancestors' weights are pinned.
    """

    shards: Sequence[Shard]
    pinned: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.shards or len({shard.number for shard in self.shards}) < len(
            self.shards
        ):
            raise ValueError(
                "a tree needs at least one shard, and each a number of its own"
            )
        weights = [*(shard.weight for shard in self.shards), *self.pinned.values()]
        if not all(0 < weight < math.inf for weight in weights):
            raise ValueError("weights must be positive and finite")

    @classmethod
    def even(
        cls, num_shards: int, *, shards_per_rack: int = 4, racks_per_region: int = 2
    ) -> ShardTree:
        """Build equally weighted shards numbered from 0, filling racks and regions in order."""
        racks = [shard_id // shards_per_rack for shard_id in range(num_shards)]
        return cls(
            [
                Shard(shard_id, f"region-{rack // racks_per_region}", f"rack-{rack}")
                for shard_id, rack in enumerate(racks)
            ]
        )

    def shares(self) -> dict[int, float]:
        """Return the expected fraction of documents assigned to each shard."""
        fractions = {(): 1.0}
        for parent, children in self._children().items():
            total = sum(children.values())
            fractions |= {
                child: fractions[parent] * weight / total
                for child, weight in children.items()
            }
        return {shard.number: fractions[shard.path] for shard in self.shards}

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for a key. Keys are hashed as strings, and null is a valid key."""
        return _literal_element_at(
            [shard.number for shard in self.shards], "int", self.position_of(key)
        )

    def position_of(self, key: Column) -> Column:
        """Return the index of a key's shard in ``shards``, scoring only children along its path."""
        children_by_parent = self._children()
        index_by_path = {path: index for index, path in enumerate(children_by_parent)}
        index_by_path |= {shard.path: index for index, shard in enumerate(self.shards)}
        adjacency = [
            [
                {
                    "name": json.dumps([self.seed, *path]),
                    "weight": weight,
                    "node": index_by_path[path],
                }
                for path, weight in children.items()
            ]
            for children in children_by_parent.values()
        ]

        def score_child(child: Column) -> Column:
            score = (
                -log(hash_to_uniform(key.cast("string"), child["name"]))
                / child["weight"]
            )
            return struct(score.alias("time"), child["node"].alias("node"))

        node = lit(0)
        for _ in range(_LEVELS):
            children = _literal_element_at(
                adjacency,
                "array<struct<name: string, weight: double, node: int>>",
                node,
            )
            node = array_min(transform(children, score_child))["node"]
        return node

    def _children(self) -> dict[tuple, dict[tuple, float]]:
        """Map each parent to its children's weights, in level order: root, regions, racks."""
        child_weights = defaultdict(Counter)
        for depth in range(_LEVELS):
            for shard in self.shards:
                child_weights[shard.path[:depth]][
                    shard.path[: depth + 1]
                ] += shard.weight
        return {
            parent: {
                path: self.pinned.get(path, weight) for path, weight in children.items()
            }
            for parent, children in child_weights.items()
        }


def assign_shards(
    docs: DataFrame, tree: ShardTree, *, id_column: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    The shard depends only on the id, so rows with the same id (including null) share a shard. Slots
    follow a hash of the id, which randomizes document order. Rows with the same id, such as
    upsampled copies in a mix, are interleaved with other rows.

    To avoid sorting a whole shard in one task, each shard is split into slices by hash range. A
    first pass over the ids counts rows per slice, then each slice numbers its rows from its offset.
    """
    spark = docs.sparkSession
    slices_per_shard = [
        math.ceil(fraction * settings.shuffle_splits(spark))
        for fraction in tree.shares().values()
    ]
    key = column(id_column).cast("string")
    shard_index = col("position")
    df = pack_rows(
        docs,
        key=key,
        position=tree.position_of(key),
        draw=hash_to_uniform(lit(tree.seed), key),
    ).select(
        "row",
        "key",
        "draw",
        _literal_element_at(
            [shard.number for shard in tree.shards], "int", shard_index
        ).alias("shard"),
        floor(
            col("draw") * _literal_element_at(slices_per_shard, "int", shard_index)
        ).alias("slice"),
    )

    slice_keys = ["shard", "slice"]
    order_by = ["draw", "key"]
    count = col("count")
    offset = F.sum(count).over(Window.partitionBy("shard").orderBy("slice")) - count
    offsets = materialize(
        df.groupBy(*slice_keys).count().withColumn("offset", offset),
        total=zeroifnull(F.sum(count)),
        largest=zeroifnull(F.max(count)),
    )
    # Safe to broadcast: the slice count is at most shards plus shuffle splits at any data size.
    df = df.join(broadcast(offsets.frame), slice_keys, "left")

    skew_threshold = _OVERFULL_FACTOR * settings.slice_rows(
        spark, offsets.metrics["total"]
    )
    row_index = (
        row_number().over(
            Window.partitionBy(*slice_keys).orderBy(*order_by, content_hash())
        )
        - 1
    )
    if offsets.metrics["largest"] <= skew_threshold:
        numbered = df.withColumn("number", row_index)
    else:
        # Only a hot key (many rows with one id) causes an oversized slice. Split these further.
        skewed = number_rows(
            df.where(count > skew_threshold), slice_keys, order_by, "number"
        )
        numbered = (
            df.where(count <= skew_threshold)
            .withColumn("number", row_index)
            .unionByName(skewed)
        )
    return unpack_rows(
        numbered,
        "shard",
        slot=col("offset") + _interleaved_position(col("number"), count),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory, partitioned by shard.

    Each shard consists of multiple Parquet files, each sorted by slot.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _interleaved_position(index: Column, count: Column) -> Column:
    """Return a row's position after bucketing ``count`` rows round-robin and concatenating them.

    This spreads adjacent rows apart.
    """
    bucket = index % _INTERLEAVE_BUCKETS
    return (
        bucket * floor(count / _INTERLEAVE_BUCKETS)
        + least(bucket, count % _INTERLEAVE_BUCKETS)
        + floor(index / _INTERLEAVE_BUCKETS)
    )


def _literal_element_at(values: list, element_type: str, index: Column) -> Column:
    """Index into a literal list. JSON encoding keeps a list of any length to one plan node."""
    return get(from_json(lit(json.dumps(values)), f"array<{element_type}>"), index)
