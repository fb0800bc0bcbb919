import random

import numpy as np
import pytest

from desklens.llm import toxicity
from desklens.llm.linear import SparseRows, fit_logistic, log_probabilities
from desklens.llm.toxicity import drop_toxic, score_toxicity, train_chain
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    generate_text,
    table,
    add_extra_columns,
)

CATEGORIES = ["insult", "threat", "severe"]
LABEL_SCHEMA = "doc_id long, insult int, threat int, severe boolean"
# Synthetic placeholders for abusive words.
INSULTS = ["grumbix", "snarlop", "dolthex"]
THREATS = ["smashvo", "krushna"]


def make_example(seed):
    """Generate a (text, labels) pair, labelled severe if it has both insults and threats."""
    rng = random.Random(seed)
    has_insult = rng.random() < 0.3
    has_threat = rng.random() < 0.3
    words = generate_text(rng.randint(10, 80), seed).split()
    words += rng.choices(INSULTS, k=2 * has_insult) + rng.choices(
        THREATS, k=2 * has_threat
    )
    rng.shuffle(words)
    return " ".join(words), (
        int(has_insult),
        int(has_threat),
        has_insult and has_threat,
    )


EXAMPLES = {doc_id: make_example(doc_id) for doc_id in range(900)}
DOCUMENTS = [(doc_id, text) for doc_id, (text, _) in EXAMPLES.items()]
TRAINING_LABELS = [(doc_id, *EXAMPLES[doc_id][1]) for doc_id in range(600)]


@pytest.fixture(scope="module")
def chain(spark):
    docs = table(spark, [*DOCUMENTS, DOCUMENTS[0], (1000, None), (None, INSULTS[0])])
    edge_case_labels = [
        TRAINING_LABELS[1],
        (2, None, None, None),
        (1000, 1, 1, True),
        (None, 0, 0, False),
    ]
    edge_case_labels += [(5000, 1, 0, None), (600, None, None, None)]
    labels = table(spark, TRAINING_LABELS + edge_case_labels, LABEL_SCHEMA)
    return train_chain(add_extra_columns(docs), add_extra_columns(labels), CATEGORIES)


def test_logistic_regression_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    dense_features = rng.normal(size=(20_000, 2))
    weights = np.array([[1.0, -0.5], [0.0, 2.0]])
    bias = np.array([0.5, -1.0])
    probabilities = np.exp(log_probabilities(dense_features @ weights + bias))
    labels = (rng.random((len(dense_features), 1)) > probabilities.cumsum(axis=1)).sum(
        axis=1
    )
    empty = np.empty(0, int)
    features = SparseRows(empty, empty, empty, (len(dense_features), 0)).beside(
        dense_features
    )
    model = fit_logistic(features, labels, 3, penalty=0.01)
    np.testing.assert_allclose(model.weights, weights, atol=0.08)
    np.testing.assert_allclose(model.bias, bias, atol=0.08)


def test_category_predictions_are_accurate_on_held_out_documents(spark, chain):
    rows = score_toxicity(table(spark, DOCUMENTS[600:]), chain).collect()
    predicted = np.array(
        [[row[f"p_{name}"] > 0.5 for name in CATEGORIES] for row in rows]
    )
    expected = np.array([EXAMPLES[row.doc_id][1] for row in rows])
    assert (predicted == expected).mean(axis=0).min() >= 0.98
    assert [row.toxic for row in rows] == predicted.any(axis=1).tolist()


def test_save_load_round_trip_preserves_scores(spark, chain, tmp_path):
    toxicity.save_chain(spark, chain, f"{tmp_path}/chain.json")
    loaded_chain = toxicity.load_chain(spark, f"{tmp_path}/chain.json")
    docs = table(spark, DOCUMENTS[:50])
    assert (
        score_toxicity(docs, loaded_chain).collect()
        == score_toxicity(docs, chain).collect()
    )


def test_chained_models_use_earlier_probabilities_as_features(chain):
    chain_weights = [model.weights[len(chain.terms) :, 0] for model in chain.models]
    assert [len(weights) for weights in chain_weights] == [0, 1, 2]
    assert chain_weights[2].min() > 1


def test_training_uses_out_of_fold_predictions(spark, monkeypatch):
    fit_sizes = []
    predict_sizes = []
    original_fit = toxicity._fit
    original_probability = toxicity._probability
    monkeypatch.setattr(
        toxicity,
        "_fit",
        lambda x, *args: fit_sizes.append(x.shape[0]) or original_fit(x, *args),
    )
    monkeypatch.setattr(
        toxicity,
        "_probability",
        lambda model, x: predict_sizes.append(x.shape[0])
        or original_probability(model, x),
    )
    docs = table(spark, DOCUMENTS)
    labels = table(spark, TRAINING_LABELS, LABEL_SCHEMA)
    train_chain(docs, labels, CATEGORIES[:2], max_examples=400, folds=4)
    assert (fit_sizes, predict_sizes) == ([400, 300, 300, 300, 300, 400], [100] * 4)


def test_max_bytes_limits_training_sample_size(spark, monkeypatch):
    fit_sizes, original_fit = [], toxicity._fit
    monkeypatch.setattr(
        toxicity,
        "_fit",
        lambda x, *args: fit_sizes.append(x.shape[0]) or original_fit(x, *args),
    )
    half_total_bytes = (
        sum(len(text) for _, text in DOCUMENTS[: len(TRAINING_LABELS)]) // 2
    )
    train_chain(
        table(spark, DOCUMENTS),
        table(spark, TRAINING_LABELS, LABEL_SCHEMA),
        ["insult"],
        max_bytes=half_total_bytes,
    )
    assert fit_sizes == [pytest.approx(len(TRAINING_LABELS) / 2, rel=0.25)]


def test_learns_rare_abusive_terms_in_large_vocabulary(spark):
    # Build 50 synthetic vocabularies of 100 words, each used in more examples than the previous one.
    vocabularies = [
        " ".join(f"q{vocab_id}x{word_id}" for word_id in range(100))
        for vocab_id in range(50)
    ]
    abusive_suffixes = [
        vocabulary
        for vocab_id, vocabulary in enumerate(vocabularies)
        for _ in range(12 + vocab_id)
    ]
    texts = [
        f"{generate_text(20, n)} {suffix}"
        for n, suffix in enumerate(abusive_suffixes + [""] * 4000)
    ]
    label_rows = [(n, n < len(abusive_suffixes)) for n in range(len(texts))]
    labels = table(spark, label_rows, "doc_id long, insult boolean")
    trained_chain = train_chain(table(spark, enumerate(texts)), labels, ["insult"])

    held_out_rows = [
        (n, f"{generate_text(20, -1 - n)} {suffix}")
        for n, suffix in enumerate(vocabularies + [""] * 50)
    ]
    retained_rows = drop_toxic(table(spark, held_out_rows), trained_chain).collect()
    assert [row.doc_id for row in retained_rows] == list(range(50, 100))


def test_handles_edge_cases_and_drops_only_rejected_categories(spark, chain):
    threat = " ".join(THREATS * 2).upper()
    insult = ", ".join(INSULTS)
    long_clean_text = generate_text(200_000, "long")
    rows = [(1, None), (2, ""), (3, "?!"), (None, insult), (4, threat), (4, threat)]
    rows += [(5, long_clean_text), (6, f"{long_clean_text} {threat}")]
    docs = add_extra_columns(table(spark, rows), "toxic", "chain")
    scored_rows = score_toxicity(docs, chain).collect()
    assert [row.toxic for row in scored_rows] == [
        False,
        False,
        False,
        True,
        True,
        True,
        False,
        True,
    ]
    assert {row.p_insult for row in scored_rows[:3]} == {0}
    retained_rows = drop_toxic(docs, chain, reject=["threat"]).collect()
    assert [row.doc_id for row in retained_rows] == [1, 2, 3, None, 5]
    assert_extra_columns_preserved([*scored_rows, *retained_rows])


def test_untrained_chain_flags_no_documents(spark):
    untrained_chain = train_chain(
        table(spark, []), table(spark, [], LABEL_SCHEMA), CATEGORIES
    )
    assert drop_toxic(table(spark, DOCUMENTS), untrained_chain).count() == len(
        DOCUMENTS
    )
    assert score_toxicity(table(spark, []), untrained_chain).collect() == []
