import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from desklens.llm import gray_index
from desklens.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from desklens.sources.sized import measure_size
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    to_multiset,
    generate_text,
    table,
    add_extra_columns,
)


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    bits = [
        2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
        for bit in range(64)
    ]
    return signed(sum(1 << bit for bit in range(64) if bits[bit]))


def signed(code):
    return code - (code >> 63 << 64)


def find_connected_components(codes, edges):
    """Return the connected components of the fingerprint graph as a set of frozensets."""
    component_by_code = {code: {code} for code in codes}
    for a, b in edges:
        if component_by_code[a] is not component_by_code[b]:
            merged = component_by_code[a] | component_by_code[b]
            component_by_code.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_code.values()))


def find_near_pairs(codes, max_distance):
    values = np.array(codes, np.int64)
    is_near = (
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= max_distance
    )
    return [(codes[a], codes[b]) for a, b in zip(*np.nonzero(np.triu(is_near, 1)))]


def generate_clustered_fingerprints(seed):
    """Generate random codes, near-duplicate chains and one dense cluster (a third of the total)."""
    rng = random.Random(seed)

    def flip_random_bits(code, num_bits, positions=range(64)):
        return code ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    codes = {0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))}
    for code in list(codes)[:60]:
        for _ in range(8):
            codes.add(code := flip_random_bits(code, rng.randint(1, 5)))
    cluster_center = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 24)
    codes.update(
        flip_random_bits(cluster_center, rng.randint(2, 7), variable_bits)
        for _ in range(400)
    )
    return sorted(map(signed, codes))


def test_adjacent_codes_in_gray_order_differ_by_one_bit():
    codes = np.arange(256, dtype=np.uint64) << np.uint64(56)
    sorted_codes = codes[np.argsort(gray_index.gray_rank(codes))]
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
@pytest.mark.parametrize("seed", range(4))
def test_spanning_edges_yield_same_components_as_brute_force(seed, distance):
    codes = generate_clustered_fingerprints(seed)
    single_group = np.zeros(len(codes), np.int64)
    src, dst = gray_index.build_spanning_edges(
        np.array(codes), single_group, single_group, distance
    )
    expected = find_connected_components(codes, find_near_pairs(codes, distance))
    assert find_connected_components(codes, zip(src.tolist(), dst.tolist())) == expected
    assert len(src) == len(codes) - len(expected)


def test_tree_search_prunes_most_pairs(monkeypatch):
    pair_counts = []
    original_child_pairs = gray_index._child_pairs
    monkeypatch.setattr(
        gray_index,
        "_child_pairs",
        lambda *args: pair_counts.append(len(args[1])) or original_child_pairs(*args),
    )
    codes = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 20_000)
    gray_index.build_spanning_edges(codes, codes * 0, codes * 0, 3)
    assert sum(pair_counts) < 0.1 * len(codes) ** 2 / 2


@pytest.mark.parametrize("max_group", [10_000, 60])
def test_splitting_oversized_groups_preserves_connected_components(spark, max_group):
    codes = generate_clustered_fingerprints(9)
    distinct_fingerprints = measure_size(table(spark, zip(codes), "fingerprint long"))
    edges = gray_index.find_near_duplicate_edges(
        distinct_fingerprints, 3, max_group
    ).collect()
    assert find_connected_components(codes, edges) == find_connected_components(
        codes, find_near_pairs(codes, 3)
    )


def test_groups_do_not_exceed_max_size(spark):
    distinct_fingerprints = measure_size(
        table(spark, zip(generate_clustered_fingerprints(9)), "fingerprint long")
    )
    levels = [
        members_df
        for members_df, _ in gray_index._bounded_groups(distinct_fingerprints, 3, 60)
    ]
    assert len(levels) > 1
    for members_df in levels:
        assert (
            members_df.groupBy("mask", "pattern").count().where("count > 60").isEmpty()
        )


def test_fingerprints_match_reference_implementation(spark):
    texts = [None, "", " \t\r\n", "One", "one TWO", "É é\u00a0x\x0by z", "a a a a a"]
    texts.append(generate_text(120_000, 1))
    actual = (
        table(spark, enumerate(texts))
        .select("doc_id", fingerprint(col("text")))
        .collect()
    )
    assert dict(actual) == dict(enumerate(map(plain_fingerprint, texts)))


def generate_edge_case_documents():
    base_text = generate_text(900, "base")
    rows = [(n, generate_text(60, n)) for n in range(20)]
    rows += [(100 + n, f"{base_text} {generate_text(n, n)}") for n in range(12)]
    rows += [(200 + n, rows[3][1].upper()) for n in range(30)]
    rows += [
        (300, None),
        (301, ""),
        (302, "  "),
        (None, rows[4][1]),
        (None, "only without id"),
    ]
    return (
        rows
        + [rows[5]] * 3
        + [(6, "another text under a used id"), (None, "only without id")]
    )


def expected_groups(rows):
    codes = [plain_fingerprint(text) for _, text in rows]
    for component in find_connected_components(
        codes, find_near_pairs(sorted(set(codes)), 3)
    ):
        yield [(*row, code) for row, code in zip(rows, codes) if code in component]


def test_near_duplicate_groups_match_brute_force(spark, either_size):
    rows = generate_edge_case_documents()
    expected = [
        (
            doc_id,
            code,
            min(
                (member_id for member_id, _, _ in group if member_id is not None),
                default=None,
            ),
        )
        for group in expected_groups(rows)
        for doc_id, _, code in group
    ]
    assert len({code for _, code, component_id in expected if component_id == 100}) > 1
    assert to_multiset(near_duplicate_groups(table(spark, rows))) == to_multiset(
        expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = generate_edge_case_documents()
    deduplicated_rows = drop_near_duplicates(
        add_extra_columns(table(spark, rows), "fingerprint")
    ).collect()
    expected = (
        min(g, key=lambda row: (row[0] is None, row[0] or 0))
        for g in expected_groups(rows)
    )
    assert to_multiset(row[:2] for row in deduplicated_rows) == to_multiset(
        row[:2] for row in expected
    )
    assert_extra_columns_preserved(deduplicated_rows)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []
