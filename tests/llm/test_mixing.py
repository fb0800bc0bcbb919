from collections import Counter, defaultdict

import numpy as np
import pytest

from desklens.llm.mixing import SourceMix, assign_cyclic_weights, pivotal_round
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    to_multiset,
    generate_text,
    table,
    add_extra_columns,
)

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
ROWS = [
    (n, generate_text(5 + n % 40, n), ["hot", "hot", "b", "Z", None][n % 5])
    for n in range(400)
]
ROWS += [
    (400, "tiny source", "é"),
    (401, None, "hot"),
    (402, " \t", "b"),
    (403, "", "wordless"),
]
ROWS += [(None, "no id here", "b"), (None, "nor here", "b")]
ROWS += [(7, "the same row again", "hot")] * 60
WEIGHTS = {"Z": 3, "b": 1, "hot": 2, "wordless": 3, "é": 1, None: 2}


def reference_targets(weights, budget_ratio, max_repeats):
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len((text or "").split())
    budget, targets = budget_ratio * sizes.total(), dict.fromkeys(sizes, 0.0)
    active_weights = {
        source: weights[source] for source in sizes if weights.get(source, 0) > 0
    }
    while active_weights:
        targets |= {
            s: budget * weight / sum(active_weights.values())
            for s, weight in active_weights.items()
        }
        if not (
            capped_sources := [
                s for s in active_weights if targets[s] > max_repeats * sizes[s]
            ]
        ):
            break
        for source in capped_sources:
            targets[source] = max_repeats * sizes[source]
            budget -= targets[source]
            del active_weights[source]
    return targets


def test_pivotal_round_preserves_weighted_total_and_expected_values():
    probabilities = [0.3, 0.9, 0.0, 0.5, 0.25, 1.0, 0.6]
    sizes = [10, 1, 4, 7, 0, 3, 7]
    rng = np.random.default_rng(0)
    samples = np.array(
        [pivotal_round(probabilities, sizes, rng) for _ in range(20_000)]
    )
    np.testing.assert_allclose(samples @ sizes, np.dot(probabilities, sizes))
    np.testing.assert_allclose(samples.mean(axis=0), probabilities, atol=0.015)
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() == 1


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    assert (
        dict(
            assign_cyclic_weights(
                table(spark, ROWS, SOURCE_DOCUMENT_SCHEMA), [3, 1, 2]
            ).collect()
        )
        == WEIGHTS
    )


@pytest.mark.parametrize(
    ("weights", "budget_ratio", "max_repeats"),
    [
        (WEIGHTS, 1.5, 2),
        ({"hot": 1, "b": 0, "é": 5, "absent": 9}, 0.3, 4),
        (WEIGHTS, 9, 3),
    ],
)
def test_sampled_source_sizes_are_within_one_document_of_target(
    spark, weights, budget_ratio, max_repeats
):
    docs = table(spark, ROWS, SOURCE_DOCUMENT_SCHEMA)
    mix = SourceMix(
        docs, weights, budget_ratio=budget_ratio, max_repeats=max_repeats, fan_in=16
    )
    rows_by_source = defaultdict(list)
    for row in mix.plan().collect():
        rows_by_source[row.source].append(row)
    assert sum(map(len, rows_by_source.values())) == len(ROWS)
    for source, target in reference_targets(weights, budget_ratio, max_repeats).items():
        rows = rows_by_source[source]
        assert {row.source_size for row in rows} == {sum(row.size for row in rows)}
        assert rows[0].target == pytest.approx(target)
        sampled_size = sum(row.copies * row.size for row in rows)
        assert abs(sampled_size - target) < max(1, *(row.size for row in rows))
        assert all(
            abs(row.copies - target / max(row.source_size, 1)) < 1 for row in rows
        )


def test_mix_matches_plan_regardless_of_partitioning(spark, configure):
    docs = table(spark, ROWS, SOURCE_DOCUMENT_SCHEMA)
    options = {"budget_ratio": 1.5, "max_repeats": 2, "fan_in": 8}
    expected = Counter()
    for row in (
        SourceMix(add_extra_columns(docs, "copies"), WEIGHTS, **options)
        .plan()
        .collect()
    ):
        expected.update(
            (row.doc_id, row.size, row.source, copy_index)
            for copy_index in range(row.copies)
        )

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    repartitioned_df = add_extra_columns(docs.repartition(7), "copies")
    mixed_rows = (
        SourceMix(repartitioned_df, WEIGHTS, **options).documents("copy").collect()
    )
    assert (
        to_multiset(
            (r.doc_id, len((r.text or "").split()), r.source, r.copy)
            for r in mixed_rows
        )
        == expected
    )
    assert_extra_columns_preserved(mixed_rows)


def test_empty_input_returns_empty_mix(spark):
    empty_df = table(spark, [], SOURCE_DOCUMENT_SCHEMA)
    mix = SourceMix(empty_df, assign_cyclic_weights(empty_df, [1]))
    assert mix.plan().collect() == mix.documents().collect() == []
