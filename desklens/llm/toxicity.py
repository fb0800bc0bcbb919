"""Toxicity scoring with a linear classifier chain (Read et al., 2011).

Categories are predicted in sequence. Each uses a logistic regression over the terms of a text
(words, word prefixes and trailing punctuation) and the probabilities of all earlier categories.
Training uses out-of-fold probabilities, so later models weight them according to how well they
generalize to unseen documents.

Training uses a bounded sample of the labelled rows, and every term that is statistically
significant in that sample. Scoring is a single pass over the full texts without a shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    xxhash64,
)

from desklens.llm.linear import LinearModel, SparseRows, fit_logistic, log_probabilities
from desklens.llm.rows import (
    bounded_sample,
    column,
    pack_rows,
    text_column,
    hash_to_uniform,
    unpack_rows,
)
from desklens.llm.text import (
    TokenizedTexts,
    iter_texts,
    iter_chunks,
    limit_arrow_batch_size,
    split_at_word_boundaries,
)
from desklens.sources import files
from desklens.sources.sized import SizedFrame, materialize

_STEM_LENGTH = 5
_L2_PENALTY = 1.0
# G-test critical values for p = 0.01 and p = 0.001.
_WORTH_A_LOOK, _CONVINCING = 6.63, 10.83


@dataclass(frozen=True)
class ToxicityChain:
    """One model per category, in chain order. Build it with :func:`train_chain`.

    Each model has one weight per entry in ``terms``, followed by one per earlier category.
    """

    categories: Sequence[str]
    terms: pd.Index
    models: Sequence[LinearModel]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict a text-by-category probability matrix, with zeros for texts without words."""
        features, has_words = _extract_features(texts, self.terms)
        scores = np.empty((len(texts), 0))
        for model in self.models:
            scores = np.column_stack(
                [scores, _probability(model, features.beside(scores))]
            )
        return scores * has_words[:, None]


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    max_examples: int = 20_000,
    max_bytes: int = 128 << 20,
    folds: int = 3,
    id_column: str = "doc_id",
    text: str = "text",
) -> ToxicityChain:
    """Train on a sample of up to ``max_examples`` labelled ids and about ``max_bytes`` of text.

    ``labels`` holds the id and a 0/1 or boolean column per category. A null label means unknown and
    excludes the example from that category only. Conflicting labels for the same id or text resolve
    to positive. Rows with a null id or text are ignored, and texts are deduplicated. A category
    without positive examples is never predicted.
    """
    if folds < 2 or not categories:
        raise ValueError("a chain needs at least one category and two folds")
    limit_arrow_batch_size(docs.sparkSession)
    sample = _examples(docs, labels, categories, max_examples, id_column, text)
    examples = sample.frame.where(
        hash_to_uniform(lit("bytes"), "text") * sample.bytes < max_bytes
    )
    terms = _select_discriminative_terms(examples, len(categories))
    features, label_matrix = _collect_features(examples, len(categories), terms)

    fold_ids = np.arange(len(label_matrix)) % folds
    models = []
    out_of_fold = np.empty((len(label_matrix), 0))
    for targets in label_matrix.T:
        inputs = features.beside(out_of_fold)
        has_label = ~np.isnan(targets)
        models.append(_fit(inputs.only_rows(has_label), targets[has_label], len(terms)))
        if len(models) == len(categories):
            break
        predictions = np.empty(len(label_matrix))
        for holdout_mask in (fold_ids == fold for fold in range(folds)):
            train_mask = has_label & ~holdout_mask
            model = _fit(inputs.only_rows(train_mask), targets[train_mask], len(terms))
            predictions[holdout_mask] = _probability(
                model, inputs.only_rows(holdout_mask)
            )
        out_of_fold = np.column_stack([out_of_fold, predictions])
    return ToxicityChain(tuple(categories), terms, models)


def save_chain(spark: SparkSession, chain: ToxicityChain, path: str) -> None:
    """Save a chain to a new JSON file."""
    models = [
        {name: values.tolist() for name, values in vars(model).items()}
        for model in chain.models
    ]
    payload = {
        "categories": chain.categories,
        "terms": chain.terms.tolist(),
        "models": models,
    }
    files.create_text_atomically(spark, path, json.dumps(payload))


def load_chain(spark: SparkSession, path: str) -> ToxicityChain:
    """Load a chain saved by :func:`save_chain`."""
    payload = json.loads(files.read_text(spark, path))
    models = [
        LinearModel(np.c_[params["weights"]], np.array(params["bias"]))
        for params in payload["models"]
    ]
    return ToxicityChain(
        payload["categories"], pd.Index(payload["terms"], dtype=np.int64), models
    )


def score_toxicity(
    docs: DataFrame,
    chain: ToxicityChain,
    *,
    reject: Sequence[str] | None = None,
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add a ``p_<category>`` probability column for each category and a boolean ``toxic`` column.

    A row is toxic if any category in ``reject`` (all by default) exceeds the threshold. A text that
    is null or has no words has probability 0 for every category.
    """
    scored = pack_rows(docs, chain=_predict_probabilities(docs, text, chain))
    score_cols = {
        f"p_{name}": col("chain")[i] for i, name in enumerate(chain.categories)
    }
    return unpack_rows(
        scored, **score_cols, toxic=_is_rejected(col("chain"), chain, reject, threshold)
    )


def drop_toxic(
    docs: DataFrame,
    chain: ToxicityChain,
    *,
    reject: Sequence[str] | None = None,
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` flags as toxic, leaving the rest unchanged."""
    return docs.where(
        ~_is_rejected(
            _predict_probabilities(docs, text, chain), chain, reject, threshold
        )
    )


def _predict_probabilities(docs: DataFrame, text: str, chain: ToxicityChain) -> Column:
    limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf("array<double>")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1) * len(chain.categories)
        return pa.ListArray.from_arrays(offsets, chain.probabilities(texts).ravel())

    return predict_toxicity(text_column(text).cast("binary"))


def _is_rejected(
    probabilities: Column,
    chain: ToxicityChain,
    reject: Sequence[str] | None,
    threshold: float,
) -> Column:
    reject_scores = [
        probabilities[chain.categories.index(name)]
        for name in reject or chain.categories
    ]
    return array_max(array(*reject_scores)) > threshold


def _examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int,
    id_column: str,
    text: str,
) -> SizedFrame:
    """Sample training examples: distinct ``text`` values with ``label_0``, ``label_1``, etc."""
    label_names = _label_names(len(categories))
    flags = [column(category).cast("boolean").cast("double") for category in categories]
    label_aggs = [F.max(name).alias(name) for name in label_names]
    labelled = (
        labels.select(column(id_column), *flags)
        .toDF("id", *label_names)
        .dropna(subset="id")
    )
    sampled_labels = bounded_sample(
        materialize(labelled.groupBy("id").agg(*label_aggs)), max_examples, "id"
    )

    texts = docs.select(
        column(id_column).alias("id"), text_column(text).alias("text")
    ).dropna()
    text_per_id = (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("id", *label_names)
        .agg(F.min("text"))
    )
    distinct = (
        text_per_id.toDF("id", *label_names, "text").groupBy("text").agg(*label_aggs)
    )
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    return materialize(distinct.repartition(num_partitions, "text"))


def _label_names(count: int) -> list[str]:
    return [f"label_{i}" for i in range(count)]


def _select_discriminative_terms(examples: DataFrame, categories: int) -> pd.Index:
    """Select terms that are significantly more frequent in any category's positive examples."""

    @arrow_udf("array<long>")
    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        terms_by_text = [np.empty(0, np.int64)] * len(texts)
        for text_indices, hashes in _iter_term_hashes(texts):
            starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
            for i, text_hashes in zip(
                text_indices[starts], np.split(hashes, starts[1:])
            ):
                terms_by_text[i] = pd.unique(
                    np.concatenate([terms_by_text[i], text_hashes])
                )
        return pa.array(terms_by_text, pa.list_(pa.int64()))

    label_names = _label_names(categories)
    count_aggs = [
        array(count_if(col(name) == 1), count_if(col(name) == 0)).alias(name)
        for name in label_names
    ]
    totals = examples.agg(*count_aggs).first()
    term = explode(extract_distinct_terms(col("text").cast("binary"))).alias("term")
    term_counts = examples.select(*label_names, term).groupBy("term").agg(*count_aggs)

    @arrow_udf("double")
    def compute_g_statistic(counts: pa.Array, total: pa.Array) -> pa.Array:
        pairs = (pair.flatten().to_numpy().reshape(-1, 2).T for pair in (counts, total))
        return pa.array(_g_statistic(*pairs))

    # Mark the UDF as nondeterministic so Spark does not evaluate it again for the filter.
    score_udf = compute_g_statistic.asNondeterministic()
    scored = term_counts.select(
        "term",
        *(score_udf(name, lit(totals[name])).alias(name) for name in label_names),
    )
    significant_terms = scored.where(
        array_max(array(*label_names)) >= _WORTH_A_LOOK
    ).select("term")
    return pd.Index(
        np.sort(significant_terms.toArrow()["term"].to_numpy()), dtype=np.int64
    )


def _g_statistic(term_counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Compute each term's G statistic, or 0 if it is not more frequent in positive examples.

    ``term_counts`` counts the examples containing the term, and ``total`` counts all examples. In
    both, row 0 is the positive class and row 1 is the negative class.
    """
    observed = np.stack([term_counts, total - term_counts]).astype(float)
    expected = (
        observed.sum(axis=1, keepdims=True) * total / np.maximum(total.sum(axis=0), 1)
    )
    ratio = np.divide(
        observed, expected, out=np.ones_like(observed), where=observed > 0
    )
    return (
        2
        * (observed * np.log(ratio)).sum(axis=(0, 1))
        * (observed[0, 0] > expected[0, 0])
    )


def _collect_features(
    examples: DataFrame, categories: int, terms: pd.Index
) -> tuple[SparseRows, np.ndarray]:
    """Collect features and labels (NaN if unknown) to the driver, sorted by text hash."""

    @arrow_udf("array<struct<term: int, value: float>>")
    def vectorize(texts: pa.Array) -> pa.Array:
        features, _ = _extract_features(texts, terms)
        fields = [features.columns.astype(np.int32), features.values.astype(np.float32)]
        entries = pa.StructArray.from_arrays(fields, ["term", "value"])
        return pa.ListArray.from_arrays(
            features.rows.searchsorted(np.arange(len(texts) + 1)), entries
        )

    label_names = _label_names(categories)
    text = col("text").cast("binary")
    sample = examples.select(
        xxhash64(text).alias("hash"), vectorize(text).alias("entries"), *label_names
    )
    sample = sample.toArrow().sort_by("hash")
    entry_lists = sample["entries"].combine_chunks()
    columns, values = (field.to_numpy() for field in entry_lists.flatten().flatten())
    rows = pc.list_parent_indices(entry_lists).to_numpy()
    label_matrix = np.column_stack([sample[name].to_numpy() for name in label_names])
    return SparseRows(rows, columns, values, (len(sample), len(terms))), label_matrix


def _fit(inputs: SparseRows, labels: np.ndarray, terms: int) -> LinearModel:
    """Fit one model of the chain, using only terms that are significant in the given examples.

    Each term is scaled by its naive Bayes log-ratio, so the most discriminative terms are
    regularized least (Wang and Manning, "Baselines and bigrams", 2012).
    """
    class_masks = np.stack([labels, 1 - labels])
    total = class_masks.sum(axis=1, keepdims=True)
    if not total.all():
        bias = 20.0 if labels.any() else -20.0
        return LinearModel(np.zeros((inputs.shape[1], 1)), np.array([bias]))
    term_counts = np.stack(
        [
            np.bincount(inputs.columns, mask[inputs.rows], inputs.shape[1])
            for mask in class_masks
        ]
    )
    log_rates = np.log(term_counts / total + 1 / len(labels))
    scale = (log_rates[0] - log_rates[1]) * (
        _g_statistic(term_counts, total) >= _CONVINCING
    )
    scale[terms:] = np.log(len(labels))
    model = fit_logistic(
        inputs.scaled(scale), labels.astype(int), 2, penalty=_L2_PENALTY
    )
    return LinearModel(model.weights * scale[:, None], model.bias)


def _probability(model: LinearModel, inputs: SparseRows) -> np.ndarray:
    return np.exp(log_probabilities(model.log_odds(inputs))[:, 1])


def _iter_term_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash of every term occurrence, one chunk at a time."""
    segments = (
        (text_index, segment.decode(errors="replace"))
        for text_index, text in enumerate(iter_texts(texts))
        for segment in split_at_word_boundaries(text)
    )
    for segment_text_indices, chunk in iter_chunks(segments):
        words = TokenizedTexts(chunk)
        text_indices = np.take(segment_text_indices, words.owner)
        stems = ~words.hashes(_STEM_LENGTH) * (words.ends - words.starts > _STEM_LENGTH)
        terms = np.column_stack([words.hashes(), stems, words.punctuation()])
        yield text_indices[np.nonzero(terms)[0]], terms[terms != 0]


def _extract_features(
    texts: pa.Array, terms: pd.Index
) -> tuple[SparseRows, np.ndarray]:
    """Return log-scaled counts of vocabulary terms per text, and a mask of texts with words."""
    has_words = np.zeros(len(texts), bool)
    num_columns = max(len(terms), 1)
    flat_indices = [np.empty(0, np.int64)]
    counts = [np.empty(0, np.int64)]
    for text_indices, hashes in _iter_term_hashes(texts):
        has_words[text_indices] = True
        term_indices = terms.get_indexer(hashes)
        occurrences = np.unique_counts(
            (text_indices * num_columns + term_indices)[term_indices >= 0]
        )
        flat_indices.append(occurrences.values)
        counts.append(occurrences.counts)
    unique_indices, inverse = np.unique_inverse(np.concatenate(flat_indices))
    values = np.log1p(np.bincount(inverse, np.concatenate(counts)))
    return (
        SparseRows(
            *np.divmod(unique_indices, num_columns), values, (len(texts), len(terms))
        ),
        has_words,
    )
