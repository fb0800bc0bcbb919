"""Find all pairs of 64-bit fingerprints within a small Hamming distance using a Gray-order index.

Fingerprints that are close in Gray order share most of their leading bits. The index is a tree
over that order in which each node stores a mask and the bit pattern common to all fingerprints
below it. A search accumulates the Hamming distance as it descends and prunes a subtree once it
exceeds the limit (Tang et al., "Efficient processing of Hamming-distance-based similarity-search
queries over MapReduce", 2015).

The top of the tree is a DataFrame. If a node's varying bits are split into ``d + 1`` blocks, two
fingerprints within distance ``d`` match on at least one whole block, so both fall into the group
for that block's pattern. Groups are split repeatedly in this way until each fits in a single task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    bitwise_not,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from desklens import settings
from desklens.operators.joins import lookup_join
from desklens.sources.sized import SizedFrame, materialize

_PAIR_BATCH_SIZE = 1 << 16


def find_near_duplicate_edges(
    fingerprints: SizedFrame, max_distance: int, max_group_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` spanning each connected component of distinct, nearby fingerprints.

    Each task returns a spanning forest, so the edge count scales with fingerprints, not pairs.
    """
    # A group of more than 2 ** d members varies in more than d bits, so splitting makes progress.
    groups = list(
        _bounded_groups(
            fingerprints, max_distance, max(max_group_size, 2**max_distance)
        )
    )
    members_df = reduce(DataFrame.unionByName, (df for df, _ in groups))
    max_rows = sum(row_count for _, row_count in groups)
    num_tasks = max(
        settings.shuffle_partitions(members_df.sparkSession), max_rows // max_group_size
    )

    def build_task_edges(table: pa.Table) -> pa.Table:
        columns = (
            table[name].to_numpy() for name in ("fingerprint", "mask", "pattern")
        )
        return pa.table(build_spanning_edges(*columns, max_distance), names=["a", "b"])

    assigned_df = members_df.withColumn(
        "task", pmod(xxhash64("mask", "pattern"), lit(num_tasks))
    )
    return assigned_df.groupBy("task").applyInArrow(build_task_edges, "a long, b long")


def _bounded_groups(
    fingerprints: SizedFrame, max_distance: int, max_group_size: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield, per level, the members of groups that fit in a task and a row count upper bound."""
    num_blocks = max_distance + 1
    varying_mask = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    top_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    members_df = _explode_by_mask(
        fingerprints.frame, lit(np.array(top_masks, np.uint64).view(np.int64))
    )
    row_count = fingerprints.rows
    while row_count > max_group_size:
        sizes_df = members_df.groupBy("mask", "pattern").agg(
            count("*").alias("size"), varying_mask
        )
        oversized_df = sizes_df.where(col("size") > max_group_size)
        groups_to_split = materialize(
            oversized_df.withColumn("masks", _block_masks(col("varying"), num_blocks))
        )
        if not groups_to_split.rows:
            break
        joined_df = lookup_join(
            members_df, groups_to_split, ["mask", "pattern"], "left", row_counts="size"
        )
        yield joined_df.where(col("size").isNull()).select(
            *members_df.columns
        ), row_count * num_blocks
        remaining = materialize(
            joined_df.where(col("size").isNotNull()).select("fingerprint", "masks")
        )
        members_df = _explode_by_mask(remaining.frame, col("masks")).distinct()
        row_count = remaining.rows
    yield members_df, row_count * num_blocks


def _explode_by_mask(fingerprints_df: DataFrame, masks: Column) -> DataFrame:
    """Explode each ``fingerprint`` into one row per ``mask``, with its masked ``pattern``."""
    exploded_df = fingerprints_df.select("fingerprint", explode(masks).alias("mask"))
    return exploded_df.withColumn("pattern", col("fingerprint").bitwiseAND(col("mask")))


def _block_masks(varying_mask: Column, num_blocks: int) -> Column:
    """Build one mask per block, covering the constant bits and that block's varying bits."""
    single_bits = expr("transform(sequence(0, 63), bit -> shiftleft(1L, bit))")
    varying_bits = F.filter(single_bits, lambda bit: varying_mask.bitwiseAND(bit) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(
            varying_bits, lambda _, position: position % num_blocks == block
        )
        return aggregate(
            block_bits, bitwise_not(varying_mask), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(num_blocks - 1)), build_mask)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned code in the reflected binary Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


@dataclass(frozen=True)
class _ForestLevel:
    """One level of the index forest: each node's shared bits and its one or two children."""

    mask: np.ndarray
    pattern: np.ndarray
    first_child: (
        np.ndarray
    )  # Child offsets, plus a final entry for the last node's end offset


def build_spanning_edges(
    fingerprints: np.ndarray, masks: np.ndarray, patterns: np.ndarray, max_distance: int
) -> list[np.ndarray]:
    """Index each group in a task and link each fingerprint to its connected component's root."""
    order = np.lexsort((gray_rank(fingerprints.view(np.uint64)), patterns, masks))
    fingerprints = fingerprints[order]
    masks = masks[order]
    patterns = patterns[order]
    is_group_start = np.append(
        True, (masks[1:] != masks[:-1]) | (patterns[1:] != patterns[:-1])
    )
    forest = _build_forest(fingerprints.view(np.uint64), is_group_start)

    leader = np.arange(len(fingerprints))
    for a, b in _iter_near_pairs(forest, max_distance):
        while len(a):
            a = _find_roots(leader, a)
            b = _find_roots(leader, b)
            a, b = np.maximum(a, b)[a != b], np.minimum(a, b)[a != b]
            np.minimum.at(leader, a, b)
    non_roots = np.flatnonzero(leader != np.arange(len(leader)))
    return [fingerprints[non_roots], fingerprints[_find_roots(leader, non_roots)]]


def _find_roots(leader: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Find the roots of ``nodes`` in a union-find forest, with in-place path compression."""
    while ((ancestors := leader[leader[nodes]]) != leader[nodes]).any():
        leader[nodes] = ancestors
    return ancestors


def _build_forest(codes: np.ndarray, is_group_start: np.ndarray) -> list[_ForestLevel]:
    """Build the forest bottom-up, pairing adjacent nodes until each group has one root."""
    levels = [_ForestLevel(~np.zeros_like(codes), codes, np.empty(0, np.int64))]
    indices = np.arange(len(codes))
    index_in_group = indices - np.maximum.accumulate(
        np.where(is_group_start, indices, 0)
    )
    while index_in_group.any():
        child_level = levels[-1]
        first_child = np.flatnonzero(index_in_group % 2 == 0)
        common_ones = np.bitwise_and.reduceat(child_level.pattern, first_child)
        common_zeros = np.bitwise_and.reduceat(
            child_level.mask & ~child_level.pattern, first_child
        )
        levels.append(
            _ForestLevel(
                common_ones | common_zeros,
                common_ones,
                np.append(first_child, len(index_in_group)),
            )
        )
        index_in_group = index_in_group[first_child] // 2
    return levels


def _iter_near_pairs(
    levels: list[_ForestLevel], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Self-join each tree and yield the leaf pairs within ``max_distance`` in bounded batches.

    Each node pair tracks the bits compared so far and the Hamming distance over them. Each step
    down compares only the bits that are newly fixed in both nodes.
    """
    roots = np.arange(len(levels[-1].mask))
    zeros = np.zeros(len(roots), np.uint64)
    stack = [(len(levels) - 1, roots, roots, zeros, zeros.astype(np.uint8))]
    while stack:
        height, a, b, compared_bits, distances = stack.pop()
        level = levels[height]
        fixed_bits = level.mask[a] & level.mask[b]
        new_diff_bits = (
            (level.pattern[a] ^ level.pattern[b]) & fixed_bits & ~compared_bits
        )
        distances = distances + np.bitwise_count(new_diff_bits)
        near_indices = np.flatnonzero(distances <= max_distance)
        if height == 0:
            yield a[near_indices], b[near_indices]
            continue
        for start in range(0, len(near_indices), _PAIR_BATCH_SIZE):
            pair_indices = near_indices[start : start + _PAIR_BATCH_SIZE]
            parent_indices, child_a, child_b = _child_pairs(
                level.first_child, a[pair_indices], b[pair_indices]
            )
            pair_indices = pair_indices[parent_indices]
            stack.append(
                (
                    height - 1,
                    child_a,
                    child_b,
                    fixed_bits[pair_indices],
                    distances[pair_indices],
                )
            )


def _child_pairs(
    first_child: np.ndarray, a: np.ndarray, b: np.ndarray
) -> list[np.ndarray]:
    """Return the parent pair index, child of ``a`` and child of ``b`` per unordered child pair."""
    child_a = first_child[a, None] + [0, 0, 1, 1]
    child_b = first_child[b, None] + [0, 1, 0, 1]
    in_bounds = (child_a < first_child[a + 1, None]) & (
        child_b < first_child[b + 1, None]
    )
    is_valid_pair = in_bounds & (child_a <= child_b)
    return [
        np.nonzero(is_valid_pair)[0],
        child_a[is_valid_pair],
        child_b[is_valid_pair],
    ]
