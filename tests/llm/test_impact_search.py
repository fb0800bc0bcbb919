import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from desklens.llm.impact_search import (
    IndexShard,
    search_shard_group,
    build_index,
    quantize,
    search,
)
from tests.llm.corpus import to_multiset, table, add_extra_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def generate_matrix(kind, num_rows, rng):
    if kind == "dense":
        return np.floor(rng.normal(0, 8, (num_rows, 48))).astype(np.int64)
    if kind == "sparse":
        return (rng.zipf(1.6, (num_rows, 48)) % 5000) * (
            rng.random((num_rows, 48)) < 0.3
        )
    if kind == "tied":
        return rng.integers(-1, 2, (num_rows, 3))
    if kind == "negative":
        return -rng.integers(0, 200, (num_rows, 5))
    return rng.integers(-(2**29), 2**29, (1, 4)) + rng.integers(-2, 3, (num_rows, 4))


@pytest.mark.parametrize("kind", ["dense", "sparse", "tied", "negative", "huge"])
@pytest.mark.parametrize(("rows", "k"), [(1, 5), (7, 7), (30, 4), (3000, 10)])
def test_shard_top_k_matches_brute_force(kind, rows, k):
    rng = np.random.default_rng(rows)
    ids = rng.permutation(rows)
    vectors = generate_matrix(kind, rows, rng)
    queries = np.vstack([vectors[:20], np.abs(vectors[:2]), vectors[:1] * 0])
    excluded_ids = np.resize(ids[:20], len(queries))
    shard = IndexShard.from_bytes(IndexShard.of(ids, vectors).to_bytes())
    actual = {
        n: list(zip(-scores, neighbor_ids))
        for n, neighbor_ids, scores in shard.top_k(queries, k, excluded_ids)
    }
    for query_index, query in enumerate(queries):
        is_eligible = ids != excluded_ids[query_index]
        assert (
            actual[query_index]
            == sorted(zip(-(vectors[is_eligible] @ query), ids[is_eligible]))[:k]
        )


def test_segments_are_sorted_by_descending_impact_and_search_terminates_early():
    vectors = generate_matrix("dense", 8000, np.random.default_rng(1))
    shard = IndexShard.of(np.arange(len(vectors)), vectors)
    assert (np.diff(np.abs(shard.impacts)) <= 0).all()
    _, candidates, postings_read = zip(*shard.possible_members(vectors[:50], 5))
    assert np.mean(postings_read) < 0.9 * len(shard.postings)
    assert max(map(len, candidates)) < 0.1 * len(vectors)


@pytest.mark.parametrize("kind", ["dense", "sparse", "tied", "negative", "huge"])
@pytest.mark.parametrize("exclude_own", [False, True])
def test_search_across_heterogeneous_shards_matches_brute_force(kind, exclude_own):
    rng = np.random.default_rng(3)
    ids = rng.permutation(1500)
    vectors = generate_matrix(kind, 1500, rng)
    vectors[600:900] = np.sign(vectors[600:900])
    partitions = np.split(np.arange(1500), [3, 12, 600, 900, 901])
    shard_group = [
        IndexShard.of(ids[indices], vectors[indices]) for indices in partitions
    ]
    query_block = pa.table({"id": ids[::50], "vector": vectors[::50].tolist()})

    actual = search_shard_group(shard_group, query_block, 10, exclude_own)
    for query_id, query, neighbors in zip(
        ids[::50], vectors[::50], actual, strict=True
    ):
        is_eligible = (ids != query_id) | (not exclude_own)
        expected = sorted(zip(-(vectors[is_eligible] @ query), ids[is_eligible]))[:10]
        assert [(-score, vec_id) for vec_id, score in neighbors] == expected


def test_score_threshold_reduces_postings_read():
    queries, previous_vectors, shard_vectors = np.split(
        generate_matrix("dense", 9000, np.random.default_rng(4)), [50, 8000]
    )
    shard = IndexShard.of(np.arange(len(shard_vectors)), shard_vectors)

    def count_postings_read(threshold):
        return sum(
            num_read
            for _, _, num_read in shard.possible_members(queries, 20, to_beat=threshold)
        )

    assert count_postings_read(
        np.sort(previous_vectors @ queries.T, axis=0)[-20]
    ) < 0.85 * count_postings_read(-np.inf)


def reference_search(rows, k):
    quantized_rows = [
        (vec_id, tuple(math.floor(64 * x) for x in vector))
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and abs(x) < 1e9 for x in vector)
    ]
    for query_id, query in {row for row in quantized_rows if row[0] % 20 == 0}:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in quantized_rows
            if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def search_nearest_neighbors(df, k):
    vectors = quantize(df, 64)
    index = build_index(vectors, shard_components=400)
    queries = vectors.where(col("id") % 20 == 0)
    return search(index, queries, k, exclude_own=True, block_components=50)


def test_search_across_shards_and_blocks_is_exact_on_edge_cases(spark):
    rows = list(
        enumerate(np.random.default_rng(2).normal(0, 0.2, (200, 6)).tolist(), -40)
    )
    rows += [(200 + n, rows[0][1]) for n in range(100)]
    rows += [
        (400, None),
        (420, [0.1, None]),
        (440, [math.nan]),
        (460, [-math.inf]),
        (480, [1e30]),
    ]
    rows += [(500, []), (520, [0.5]), (540, [0.3] * 9), (None, [1.0] * 6)]
    rows += [rows[40], rows[41], (0, [-0.4] * 6)]
    df = add_extra_columns(table(spark, rows, VECTOR_SCHEMA), "vector", "score")
    assert to_multiset(search_nearest_neighbors(df, 20)) == to_multiset(
        reference_search(rows, 20)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, [1.0]), (1, [-1.0]), (2, [])]])
def test_handles_fewer_than_k_vectors(spark, rows):
    assert to_multiset(
        search_nearest_neighbors(table(spark, rows, VECTOR_SCHEMA), 20)
    ) == to_multiset(reference_search(rows, 20))
