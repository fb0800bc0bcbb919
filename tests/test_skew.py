"""Test join, window and graph operators for correctness and partition balance on skewed data."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    lit,
    repeat,
    row_number,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from desklens import settings
from desklens.operators import graphs, ordered
from desklens.operators.joins import lookup_join
from desklens.sources.sized import materialize, measure_size
from tests.builders import frame, collect_sorted_rows

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame in which half of the rows have key 0 and a sixth have a null key."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 3 > 0, row_id % 1000)
    df = spark.range(0, NUM_ROWS, numPartitions=32)
    return df.select("id", key.alias("key"), (row_id * 7919 % 5003).alias("time"))


def get_max_partition_share(df) -> float:
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize(("how", "row_counts"), [("left", None), ("inner", "count")])
def test_salted_lookup_join_matches_unsalted_join(skewed, as_if_large, how, row_counts):
    counts_df = skewed.where("key < 900").groupBy("key").count()
    unsalted_df = skewed.join(counts_df, "key", how)
    salted_df = lookup_join(
        skewed, materialize(counts_df), ["key"], how, row_counts=row_counts
    )
    assert collect_sorted_rows(salted_df, *unsalted_df.columns) == collect_sorted_rows(
        unsalted_df
    )
    assert (
        get_max_partition_share(salted_df)
        < 0.25
        < 0.5
        < get_max_partition_share(unsalted_df)
    )


def test_broadcast_eligibility_depends_on_measured_size(spark, configure):
    configure(settings.JOIN_TABLE_BYTES, 50_000)
    ids_df = spark.range(100)
    long_text = repeat(lit("x"), 1000)
    assert measure_size(ids_df).fits_broadcast
    assert not measure_size(ids_df.withColumn("text", long_text)).fits_broadcast
    nested = struct(long_text.alias("text"))
    assert not materialize(ids_df.withColumn("nested", nested)).fits_broadcast


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "overall"])
def test_ordered_groups_match_native_window_functions(skewed, as_if_large, keys):
    window = Window.partitionBy(*keys).orderBy("time", "id")
    sparse_id = when(col("id") % 97 == 0, col("id"))
    expected_df = skewed.select(
        "*",
        row_number().over(window),
        count("*").over(Window.partitionBy(*keys)),
        F.sum("id").over(window),
        F.min(sparse_id).over(window),
        lag("id").over(window),
        lead("id").over(window),
    )
    duplicates_df = skewed.where("id % 5 = 0")
    groups = ordered.OrderedGroups.of(skewed.union(duplicates_df), keys, ["time", "id"])
    windowed_groups = groups.with_columns(
        number=ordered.row_number(),
        size=ordered.group_size(),
        sum=ordered.running_sum(col("id")),
        least=ordered.running_min(sparse_id),
        before=ordered.previous_row("id"),
        after=ordered.next_row("id"),
    )
    lag_lead_columns = {"before": col("before.id"), "after": col("after.id")}
    actual_df = windowed_groups.rows.withColumns(lag_lead_columns)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    assert get_max_partition_share(actual_df) < 0.25


def generate_skewed_graph(seed: int) -> dict[str, str]:
    """Build a parent map with a long chain, a hub, a long cycle with a tail, and random edges."""
    rng = Random(seed)
    nodes = rng.sample([f"N{i}" for i in range(700)], 700)
    chain = nodes[:150]
    cycle = nodes[150:260]
    spokes = nodes[260:500]
    rest = nodes[500:]
    parents = dict(zip(chain, [*chain[1:], "OUTSIDE"], strict=True))
    parents |= zip(cycle, [*cycle[1:], cycle[46]], strict=True)
    parents |= dict.fromkeys(spokes[1:], spokes[0])
    return parents | {node: rng.choice(rest * 10 + nodes) for node in rest[:180]}


def trace_path(node: str, parents: dict[str, str]) -> list[str]:
    """Return the path from a node to its root, stopping before any node would be revisited."""
    path = [node]
    while parents.get(path[-1], node) not in path:
        path.append(parents[path[-1]])
    return path


def make_partitioned_df(spark, rows, schema_ddl: str):
    schema = StructType.fromDDL(schema_ddl)
    records = (dict(zip(schema.names, row, strict=True)) for row in rows)
    return frame(spark, records, schema).repartition(8)


def test_find_roots_returns_root_and_depth(spark, either_size):
    parents = generate_skewed_graph(1)
    paths = [trace_path(node, parents) for node in sorted(parents)]
    expected = [
        (
            (path[0], None, None)
            if path[-1] in parents
            else (path[0], path[-1], len(path) - 1)
        )
        for path in paths
    ]
    edges_df = make_partitioned_df(spark, parents.items(), "node string, target string")
    assert collect_sorted_rows(graphs.find_roots(edges_df)) == expected


def test_subtree_sums_count_each_node_once(spark, either_size):
    parents = generate_skewed_graph(2)
    amounts = {f"N{i}": i for i in range(700)}
    expected = defaultdict(int)
    for node, amount in amounts.items():
        for ancestor in trace_path(node, parents):
            expected[ancestor] += amount
    del expected["OUTSIDE"]
    rows = [(node, parents.get(node), amount) for node, amount in amounts.items()]
    nodes_df = make_partitioned_df(
        spark, rows, "node string, parent string, amount long"
    )
    assert collect_sorted_rows(graphs.subtree_sums(nodes_df, ["amount"])) == sorted(
        expected.items()
    )


def test_connected_components_match_set_union_reference(spark, either_size):
    edges = [
        *generate_skewed_graph(3).items(),
        ("ALONE", "ALONE"),
        ("N1", "N2"),
        ("N2", "N1"),
    ]
    expected = {}
    for a, b in edges:
        merged = expected.get(a, frozenset([a])) | expected.get(b, frozenset([b]))
        expected |= dict.fromkeys(merged, merged)

    edges_df = make_partitioned_df(spark, edges, "a string, b string")
    labels = collect_sorted_rows(graphs.connected_components(edges_df).frame)
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert len(labels) == len(expected)
    assert {
        node: nodes_by_component[component] for node, component in labels
    } == expected
