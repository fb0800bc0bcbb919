import re
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from desklens.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    to_multiset,
    get_physical_plan,
    table,
    add_extra_columns,
)

NUM_KEYS = 60_000
TREE = ShardTree.even(24)
ROWS = [(n, f"text {n}") for n in range(300)] + [
    (None, None),
    (None, ""),
    (5, "x" * 2_000_000),
]
ROWS += [(7, "a flood of one row")] * 150


def count_shard_moves(spark, old_tree, new_tree):
    """Count keys per (old shard, new shard) pair, including keys that do not move."""
    shard_cols = [
        tree.shard_of(col("id")).alias(name)
        for name, tree in zip("ab", (old_tree, new_tree))
    ]
    count_rows = (
        spark.range(NUM_KEYS).select(*shard_cols).groupBy("a", "b").count().collect()
    )
    return {(src, dst): count for src, dst, count in count_rows}


def test_key_distribution_is_proportional_to_shard_weights(spark):
    tree = ShardTree([Shard(10 + n, "ab"[n % 2], f"r{n % 3}", 1 + n) for n in range(8)])
    assert tree.shares() == pytest.approx({10 + n: (1 + n) / 36 for n in range(8)})
    actual = {
        shard: count / NUM_KEYS
        for (shard, _), count in count_shard_moves(spark, tree, tree).items()
    }
    assert actual == pytest.approx(tree.shares(), rel=0.08)


def test_adding_shard_in_new_region_moves_only_its_share_of_keys(spark):
    moves = {
        (src, dst): n
        for (src, dst), n in count_shard_moves(spark, TREE, ShardTree.even(25)).items()
        if src != dst
    }
    assert set(moves) == {(shard, 24) for shard in range(24)}
    assert sum(moves.values()) == pytest.approx(NUM_KEYS / 25, rel=0.08)


def test_adding_shard_with_pinned_weights_rebalances_only_its_rack(spark):
    pinned_weights = {("region-0",): 8, ("region-0", "rack-1"): 4}
    expanded_tree = ShardTree(
        [*TREE.shards, Shard(24, "region-0", "rack-1")], pinned_weights
    )
    moves = {
        (src, dst)
        for src, dst in count_shard_moves(spark, TREE, expanded_tree)
        if src != dst
    }
    assert moves == {(shard, 24) for shard in range(4, 8)}


def test_increasing_shard_weight_moves_keys_only_into_enclosing_subtrees(spark):
    reweighted_tree = ShardTree([replace(TREE.shards[0], weight=3), *TREE.shards[1:]])
    for src, dst in count_shard_moves(spark, TREE, reweighted_tree):
        assert dst == src or dst < (1 if src < 4 else 4 if src < 8 else 8)


def test_slots_are_contiguous_and_independent_of_partitioning(spark, request):
    docs = add_extra_columns(table(spark, ROWS), "Shard", "slot", "offset")
    sharded_rows = assign_shards(docs, TREE).collect()
    assert to_multiset(row[:2] for row in sharded_rows) == to_multiset(ROWS)
    assert_extra_columns_preserved(sharded_rows)
    slots_by_shard = defaultdict(list)
    shards_by_doc_id = defaultdict(set)
    for row in sharded_rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_doc_id[row.doc_id].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_doc_id.values())

    request.getfixturevalue("as_if_large")
    repartitioned_df = assign_shards(docs.repartition(5), TREE).select(
        "doc_id", "text", "shard", "slot"
    )
    assert to_multiset(repartitioned_df) == to_multiset(
        (row.doc_id, row.text, row.shard, row.slot) for row in sharded_rows
    )


def test_duplicate_documents_are_spaced_apart(spark):
    duplicated_df = spark.range(NUM_KEYS).select(
        (col("id") % (NUM_KEYS // 3)).alias("doc_id")
    )
    sharded_pdf = (
        assign_shards(duplicated_df, ShardTree.even(1)).toPandas().sort_values("slot")
    )
    assert sharded_pdf["slot"].tolist() == list(range(NUM_KEYS))
    assert sharded_pdf.groupby("doc_id")["slot"].diff().min() > 30


def test_write_shards_preserves_all_rows(spark, tmp_path):
    sharded_df = assign_shards(table(spark, ROWS), ShardTree.even(3))
    assert not re.search(
        "Python|InArrow|SinglePartition", get_physical_plan(sharded_df)
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(written_df.select(*sharded_df.columns)) == to_multiset(
        sharded_df
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(table(spark, []), TREE).collect() == []


@pytest.mark.parametrize(
    "shards", [[], [Shard(1, "a", "r"), Shard(1, "b", "r")], [Shard(1, "a", "r", 0)]]
)
def test_invalid_shard_trees_are_rejected(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
