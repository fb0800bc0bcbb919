import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from desklens.llm.language import count_contexts, identify_languages, load_model
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    generate_text,
    table,
    add_extra_columns,
)

LABELLED_SCHEMA = "text string, lang string"
# Syllables for two synthetic languages.
SYLLABLES = {"aa": ["ba", "ko", "ri", "mü"], "bb": ["th", "ing", "or", "é"]}
TRAINING = [
    (generate_text(80, n, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for n in range(5)
]
TRAINING += [TRAINING[0], ("", "aa"), (None, "bb"), ("never learned", None)]


def reference_code_length(text, language, order):
    """Return the code length in bits under byte-level PPM with escape method C and exclusion."""
    context_counts = defaultdict(Counter)
    for example, label in TRAINING:
        data = b"\xff" * order + (example or "").encode()
        for position in range(order, len(data)) if label == language else ():
            for length in range(order + 1):
                context_counts[data[position - length : position]][data[position]] += 1
    data, bits = b"\xff" * order + text.encode(), 0.0
    for position in range(order, len(data)):
        excluded = set()
        for length in range(order, -1, -1):
            counts = context_counts[data[position - length : position]]
            total = len(counts) + sum(
                n for byte, n in counts.items() if byte not in excluded
            )
            if data[position] in counts:
                bits -= math.log2(counts[data[position]] / total)
                break
            bits -= math.log2(len(counts) / total) if counts else 0
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return load_model(count_contexts(table(spark, TRAINING, LABELLED_SCHEMA)))


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_implementation(spark, order):
    trained_model = load_model(
        count_contexts(table(spark, TRAINING, LABELLED_SCHEMA), order=order)
    )
    texts = [
        "",
        "b",
        generate_text(30, 77, SYLLABLES["aa"]),
        "thing or kori, 日本語 QQ\x00",
        "é",
    ]
    expected = [
        [reference_code_length(text, lang, order) for lang in SYLLABLES]
        for text in texts
    ]
    lengths = trained_model.code_lengths(pa.array([text.encode() for text in texts]))
    np.testing.assert_allclose(lengths, expected, rtol=1e-9)


def test_pruned_tree_is_bounded_and_probabilities_sum_to_one(spark, model):
    pruned_model = load_model(
        count_contexts(table(spark, TRAINING, LABELLED_SCHEMA), min_share=0.02)
    )
    tree = pruned_model.trees["aa"]
    assert len(tree.gram_bits) <= min(4 / 0.02, len(model.trees["aa"].gram_bits) - 1)
    for context in (b"ako", b"\xff\xff\xff", b"i b", b"xyz"):
        ngrams = int.from_bytes(b"\x01" + context + b"\x00") + np.arange(256)
        assert np.exp2(-tree.bits(ngrams, 3)).sum() == pytest.approx(1)


def test_long_text_is_scored_without_truncation(model):
    sentence = f"{generate_text(50, 1, SYLLABLES['bb'])} ".encode()
    prefix = generate_text(2_000, 1, SYLLABLES["aa"]).encode()
    texts = pa.array([prefix + sentence * repeats for repeats in (1, 2, 9_001)])
    bits_once, bits_twice, bits_many = model.code_lengths(texts)
    np.testing.assert_allclose(bits_many, bits_once + 9_000 * (bits_twice - bits_once))
    assert bits_once.argmin() == 0 and bits_many.argmin() == 1


def test_predictions_on_edge_cases(spark, model):
    texts = [
        generate_text(9, 99, SYLLABLES["aa"]),
        "thing",
        "thing",
        None,
        "",
        "12 + 3 = ¿15?",
    ]
    docs = add_extra_columns(
        table(spark, [(None, text) for text in texts]), "score", "best"
    )
    rows = identify_languages(docs, model).collect()
    assert [row.lang_pred for row in rows] == ["aa", "bb", "bb", "und", "und", "und"]
    assert [round(row.score, 2) for row in rows] == [1, 1, 1, 0, 0, 0]
    assert_extra_columns_preserved(rows)


def test_ties_are_broken_by_language_sort_order(spark):
    tied_model = load_model(
        count_contexts(table(spark, [("same", "zz"), ("same", "yy")], LABELLED_SCHEMA))
    )
    row = identify_languages(table(spark, [(1, "same")]), tied_model).first()
    assert (row.lang_pred, row.score) == ("yy", 0.5)


def test_handles_empty_corpus_and_empty_training_set(spark, model):
    assert identify_languages(table(spark, []), model).collect() == []
    untrained_model = load_model(count_contexts(table(spark, [], LABELLED_SCHEMA)))
    assert (
        identify_languages(table(spark, [(1, "text")]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )


def test_load_model_rejects_oversized_model(spark):
    with pytest.raises(ValueError, match="min_share"):
        load_model(
            count_contexts(table(spark, TRAINING, LABELLED_SCHEMA)), max_grams=10
        )
