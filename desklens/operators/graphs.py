"""Graph algorithms implemented with joins and aggregations.

Each needs a number of iterations that is logarithmic in the length of the longest path, and holds
one row per node or edge, never one per pair. Iterations are materialized, and skew from
high-degree nodes is handled by the salted :func:`~desklens.operators.joins.lookup_join`.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    nullif,
    posexplode,
    struct,
    try_sum,
    when,
    xxhash64,
    zeroifnull,
)

from desklens.operators.joins import lookup_join
from desklens.sources.sized import SizedFrame, materialize

_BATCHES_PER_CHUNK = 100  # a million edges at Spark's default Arrow batch size
_BROADCAST_JUMPS = 7


def connected_components(edges: DataFrame) -> SizedFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with one node of its ``component``.

    Each iteration maps every node to a representative, the node with the lowest random rank known
    to be connected to it, and contracts the edges accordingly. That shrinks the graph by a constant
    factor (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    levels: list[SizedFrame] = []
    while True:
        levels.append(materialize(_choose_representatives(edges, seed=len(levels))))
        remaining = materialize(_contract_edges(edges, levels[-1]))
        if not remaining.rows:
            break
        edges = remaining.frame
    labels = (
        levels[0]
        if len(levels) == 1
        else materialize(reduce(_compose_labels, levels[::-1]).frame)
    )
    return labels.select("node", component="leader")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node reachable over the edges of any single task."""

    # Nested so that it is serialized with the task and executors do not need this package.
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            table = pa.Table.from_batches(chunk)
            endpoints = pa.concat_arrays(
                table["a"].chunks + table["b"].chunks
            ).dictionary_encode()
            rank = np.empty(len(endpoints.dictionary), np.int64)
            rank[endpoints.indices] = np.concatenate([table["rank_a"], table["rank_b"]])
            by_rank = np.argsort(rank)
            a, b = np.split(np.argsort(by_rank)[endpoints.indices], 2)

            parent = np.arange(len(rank))
            while (parent[a] != parent[b]).any():
                roots = parent[a], parent[b]
                np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
                while (parent[parent] != parent).any():
                    parent = parent[parent]

            nodes = endpoints.dictionary.take(by_rank)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "leader": nodes.take(parent),
                    "rank": rank[by_rank][parent],
                }
            )

    ranks = {f"rank_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    ranked = edges.select("a", "b").withColumns(ranks)
    node_type = edges.schema["a"].dataType.simpleString()
    labels = ranked.mapInArrow(
        label_partition, f"node {node_type}, leader {node_type}, rank long"
    )
    return labels.groupBy("node").agg(
        F.min(struct("rank", "leader"))["leader"].alias("leader")
    )


def _contract_edges(edges: DataFrame, labels: SizedFrame) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    relabeled = _relabel(_relabel(edges, "a", labels), "b", labels, sampled=edges)
    relabeled = relabeled.where(col("a") != col("b"))
    return relabeled.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _compose_labels(later: SizedFrame, earlier: SizedFrame) -> SizedFrame:
    """Map the nodes of the earlier iteration to their representatives after the later one."""
    return earlier.view(lambda labels: _relabel(labels, "leader", later))


def _relabel(
    df: DataFrame, column: str, labels: SizedFrame, sampled: DataFrame | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    by_node = labels.select(**{column: "node"}, _leader="leader")
    joined = lookup_join(df, by_node, [column], "left", sampled=sampled)
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def find_roots(pointers: DataFrame) -> DataFrame:
    """Resolve ``(node, target)`` pointers, at most one per node, to their roots by pointer jumping.

    Returns each ``node`` with its ``root`` and the ``hops`` to it. Both are null if the path
    runs into a cycle. Every iteration multiplies the distance that a pointer covers.
    """
    pending_count = count_if(~col("done"))
    initial = pointers.withColumns({"hops": lit(1).cast("long"), "done": lit(False)})
    state = materialize(initial, pending=pending_count)
    previous_pending = None
    # Each iteration resolves the shortest pending path, so no progress means only cycles remain.
    while state.metrics["pending"] not in (0, previous_pending):
        previous_pending = state.metrics["pending"]
        resolved = state.frame.where("done")
        state = materialize(
            resolved.unionByName(_advance_pointers(state)), pending=pending_count
        )
    return state.frame.select(
        "node",
        when(col("done"), col("target")).alias("root"),
        when(col("done"), col("hops")).alias("hops"),
    )


def _advance_pointers(state: SizedFrame) -> DataFrame:
    """Run one iteration of pointer jumping on the unresolved pointers."""
    state = state.for_joins(_BROADCAST_JUMPS)
    successors = state.select(
        target="node", next_target="target", more_hops="hops", next_done="done"
    )
    df = state.frame.where(~col("done"))
    for jump in range(_jumps_per_pass(state)):
        df = lookup_join(
            _materialize_for_jump(jump, df, state), successors, ["target"], "left"
        ).select(
            "node",
            coalesce("next_target", "target").alias("target"),
            (col("hops") + zeroifnull("more_hops")).alias("hops"),
            coalesce("next_done", lit(True)).alias("done"),
        )
    return df


def subtree_sums(nodes: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Sum ``sum_cols`` over each ``node`` and all its descendants, as defined by ``parent``.

    After an iteration, a node holds the sums of all nodes less than some distance below it, and
    its ``ancestor`` at that distance. The next iteration propagates those sums upward in jumps of
    that distance. Nodes that can no longer send or receive sums are finalized, which leaves only
    cycles and their descendants. Each node on a cycle gets the total of the cycle and its
    descendants.
    """
    initial = nodes.select(
        "node",
        nullif("parent", "node").alias("ancestor"),
        col("node").alias("least_on_path"),
        struct(*sum_cols).alias("own"),
        *sum_cols,
    )
    has_ancestor = col("ancestor").isNotNull()
    still_reached = col("still_reached")
    active, finalized = materialize(initial), []
    while True:
        state = materialize(
            _propagate_sums(active, sum_cols),
            climbing=count_if(has_ancestor),
            moving=count_if("moving"),
        )
        if not (state.metrics["climbing"] and state.metrics["moving"]):
            break
        finalized.append(state.frame.where(~(has_ancestor | still_reached)))
        active = state.view(lambda df: df.where(has_ancestor | still_reached))

    finalized.append(state.frame.where(~(has_ancestor & still_reached)))
    if state.metrics["climbing"]:
        own_sums = [F.sum(col("own")[name]).alias(name) for name in sum_cols]
        cycle_sums = state.view(
            lambda df: df.where(has_ancestor).groupBy("cycle").agg(*own_sums)
        )
        cycle_nodes = state.frame.where(has_ancestor & still_reached).select(
            "node", "cycle"
        )
        finalized.append(lookup_join(cycle_nodes, cycle_sums, ["cycle"]))
    return reduce(
        DataFrame.unionByName, (part.select("node", *sum_cols) for part in finalized)
    )


def _propagate_sums(state: SizedFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Run one iteration of :func:`subtree_sums`, adding a node's sums to each ancestor it visits.

    Besides the new sums and ``ancestor``, each node is returned with:

    * ``still_reached``: a traversal ended on it, so it may receive more in the next iteration;
    * ``least_on_path``: the minimum id on the path to its ancestor;
    * ``cycle``: the previous ``least_on_path`` of the first ancestor it visited;
    * ``moving``: a traversal visited it but none ended on it, or its minimum id decreased.

    Once no node is ``moving``, the nodes that are ``still_reached`` and have an ancestor are
    exactly those on cycles, and ``cycle`` is the minimum id on the cycle that a node leads to.
    """
    state = state.for_joins(_BROADCAST_JUMPS)
    jumps = _jumps_per_pass(state)
    ancestor_cols = [f"stop_{jump}" for jump in range(jumps)]
    min_id_cols = [f"least_{jump}" for jump in range(jumps)]
    paths = _traverse_ancestors(state, ancestor_cols, min_id_cols)

    least_on_path = least("least_on_path", *min_id_cols)
    node_state = struct(
        "ancestor",
        "own",
        least_on_path.alias("least_on_path"),
        col(min_id_cols[0]).alias("cycle"),
        (least_on_path < col("least_on_path")).alias("found_less"),
    )
    receivers = posexplode(array("node", *ancestor_cols)).alias("jump", "receiver")
    propagated = (
        paths.select("*", receivers)
        .where(col("receiver").isNotNull())
        .groupBy("receiver")
        .agg(
            F.max(when(col("jump") == 0, node_state)).alias("position"),
            F.max("jump").alias("farthest"),
            # Sums on a cycle are overcounted and may overflow; they are replaced at the end.
            *(try_sum(name).alias(name) for name in sum_cols),
        )
    )
    return propagated.where(col("position").isNotNull()).select(
        col("receiver").alias("node"),
        "position.*",
        *sum_cols,
        (col("farthest") == jumps).alias("still_reached"),
        (col("position.found_less") | col("farthest").between(1, jumps - 1)).alias(
            "moving"
        ),
    )


def _traverse_ancestors(
    state: SizedFrame, ancestor_cols: Sequence[str], min_id_cols: Sequence[str]
) -> DataFrame:
    """Follow ancestor pointers, recording each ancestor and its ``least_on_path`` as columns."""
    ancestors = state.select(
        ancestor="node", beyond="ancestor", least_above="least_on_path"
    )
    df = state.frame
    for jump, (ancestor_col, min_id_col) in enumerate(
        zip(ancestor_cols, min_id_cols, strict=True)
    ):
        df = lookup_join(
            _materialize_for_jump(jump, df, state), ancestors, ["ancestor"], "left"
        )
        df = df.withColumnsRenamed(
            {"ancestor": ancestor_col, "least_above": min_id_col}
        )
        df = df.withColumnRenamed("beyond", "ancestor")
    return df


def _materialize_for_jump(jump: int, df: DataFrame, state: SizedFrame) -> DataFrame:
    """Materialize the result of a shuffled jump, since the next jump both samples and joins it."""
    return materialize(df).frame if jump and not state.fits_broadcast else df


def _jumps_per_pass(state: SizedFrame) -> int:
    """Return the jumps per iteration. Broadcast jumps are cheap; otherwise each needs a shuffle."""
    return _BROADCAST_JUMPS if state.fits_broadcast else 2
