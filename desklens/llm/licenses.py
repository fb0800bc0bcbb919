"""Paragraph-level detection of licence notices in documents.

A logistic regression over word n-grams classifies each paragraph as a licence family or as
``unknown``. Positive examples are templates augmented with random surrounding text. Negative
examples are corpus paragraphs and hard negatives that only resemble notices. The probabilities are
then calibrated on held-out examples. A prediction is *confirmed* if a span of the paragraph matches
a template of that family, and no template of another family matches there better.

A paragraph ends at a blank line, or at a line that ends a sentence, so hard-wrapped notices are not
split. Scanning is a single pass over the full texts and needs no shuffle.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    coalesce,
    col,
    explode,
    length,
    lit,
    split,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from desklens.llm.license_templates import (
    NOTICE_SUFFIXES,
    NOTICE_PREFIXES,
    HARD_NEGATIVES,
    STOP_WORDS,
    SPELLING_VARIANTS,
    TEMPLATES,
)
from desklens.llm.linear import LinearModel, SparseRows, fit_logistic, log_probabilities
from desklens.llm.rows import bounded_sample, pack_rows, text_column, unpack_rows
from desklens.llm.text import (
    TokenizedTexts,
    iter_texts,
    iter_chunks,
    limit_arrow_batch_size,
)

UNKNOWN = "unknown"

_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"
# Longer paragraphs are split into overlapping windows so that a notice fits entirely within one.
_STRETCH, _OVERLAP = 4000, 400
_MAX_NGRAM_SIZE = 3
_MIN_SIMILARITY = 0.85
_EXAMPLES_PER_FAMILY = 120
_HOLD_OUT_EVERY = 5
_L2_PENALTY = 0.05

_FINDING_TYPE = pa.struct(
    {
        "family": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
        "confirmed": pa.bool_(),
    }
)


class Finding(NamedTuple):
    """A licence prediction with zero-based character offsets.

    The offsets cover the matched span, or the whole paragraph if no template matched.
    """

    family: str
    start: int
    end: int
    probability: float = 0.0
    similarity: float = 0.0
    confirmed: bool = False

    def overlaps(self, other: Finding) -> bool:
        """Return whether the two spans share at least one character."""
        return self.start < other.end and other.start < self.end


def train_scanner(
    docs_df: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    *,
    max_background: int = 1000,
    text: str = "text",
) -> LicenseScanner:
    """Train a scanner on the templates and up to ``max_background`` sampled document paragraphs.

    Sampled paragraphs that match a template are discarded; the rest are labelled ``unknown``.
    """
    sample_df = bounded_sample(
        docs_df.select(text_column(text).alias("text")), max_background, "text"
    )
    paragraphs_df = sample_df.select(
        explode(split("text", _PARAGRAPH_BREAK)).alias("text")
    )
    eligible_df = paragraphs_df.where(length("text").between(1, _STRETCH)).distinct()
    hash_ordered_df = eligible_df.orderBy(xxhash64("text"), "text")
    background = [row.text for row in hash_ordered_df.take(max_background)]

    vocabulary = TemplateVocabulary(templates)
    tokens = vocabulary.read(background)
    negatives = [
        p for i, p in enumerate(background) if not vocabulary.matches(tokens.of(i))
    ]
    examples, labels = _examples(templates, negatives)
    features = vocabulary.features(vocabulary.read(examples))
    held_out = np.arange(len(labels)) % _HOLD_OUT_EVERY == 0
    model = fit_logistic(
        features.only_rows(~held_out),
        labels[~held_out],
        len(templates) + 1,
        penalty=_L2_PENALTY,
    )
    calibrated_model = _calibrate(model, features.only_rows(held_out), labels[held_out])
    return LicenseScanner((UNKNOWN, *templates), vocabulary, calibrated_model)


def scan_licenses(
    docs_df: DataFrame, scanner: LicenseScanner, *, text: str = "text"
) -> DataFrame:
    """Add a ``license`` column and a ``findings`` array (see :class:`Finding`) in text order.

    ``license`` is the family of the longest confirmed finding, with ties going to the earliest.
    It is ``unknown`` if none is confirmed, as for null and empty texts, which have no findings.
    """
    limit_arrow_batch_size(docs_df.sparkSession)

    @arrow_udf(from_arrow_type(pa.list_(_FINDING_TYPE)))
    def find_notices(texts: pa.Array) -> pa.Array:
        return pa.array(scanner.scan(texts), pa.list_(_FINDING_TYPE))

    def build_sort_key(finding: Column) -> Column:
        start = finding["start"]
        family = finding["family"].alias("family")
        return struct(start - finding["end"], start, family)

    sort_keys = transform(
        F.filter("findings", lambda finding: finding["confirmed"]), build_sort_key
    )
    return unpack_rows(
        pack_rows(docs_df, findings=find_notices(text_column(text).cast("binary"))),
        license=coalesce(array_min(sort_keys)["family"], lit(UNKNOWN)),
        findings=col("findings"),
    )


@dataclass(frozen=True)
class LicenseScanner:
    """A trained classifier with its templates. Build it with :func:`train_scanner`."""

    classes: Sequence[str]
    wording: TemplateVocabulary
    model: LinearModel

    def probabilities(self, paragraphs: Sequence[str]) -> np.ndarray:
        """Return probabilities with one row per paragraph and one column per class."""
        return self._classify(self.wording.read(paragraphs))

    def scan(self, texts: pa.Array) -> list[list[Finding]]:
        """Return the findings for each text in a binary column."""
        findings = [[] for _ in range(len(texts))]
        for locations, paragraphs in iter_chunks(_iter_paragraphs(texts)):
            tokens = self.wording.read(paragraphs)
            probs = self._classify(tokens)
            for i in np.flatnonzero(probs[:, 0] < 0.5):
                text_idx, offset = locations[i]
                for finding in self._confirm(paragraphs[i], tokens.of(i), probs[i]):
                    _add_finding(
                        findings[text_idx],
                        finding._replace(
                            start=finding.start + offset, end=finding.end + offset
                        ),
                    )
        return findings

    def _classify(self, tokens: _EncodedParagraphs) -> np.ndarray:
        return np.exp(
            log_probabilities(self.model.log_odds(self.wording.features(tokens)))
        )

    def _confirm(
        self, paragraph: str, tokens: _EncodedParagraphs, paragraph_probs: np.ndarray
    ) -> Iterator[Finding]:
        """Validate one paragraph's prediction against the templates and yield its findings."""
        matches = self.wording.matches(tokens)
        if not matches:
            best_class = 1 + paragraph_probs[1:].argmax()
            yield Finding(
                self.classes[best_class], 0, len(paragraph), paragraph_probs[best_class]
            )
        # The model predicts one class per input, so multiple notices are classified separately.
        notices = [paragraph[match.start : match.end] for match in matches]
        match_probs = (
            self.probabilities(notices) if len(matches) > 1 else [paragraph_probs]
        )
        for match, probs in zip(matches, match_probs):
            probability = probs[self.classes.index(match.family)]
            yield match._replace(
                probability=probability, confirmed=probability == probs.max()
            )


class _EncodedParagraphs(NamedTuple):
    """Tokens of ``count`` paragraphs, encoded as vocabulary ids; 0 means out of vocabulary."""

    count: int
    owner: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def of(self, paragraph_idx: int) -> _EncodedParagraphs:
        span = slice(*self.owner.searchsorted([paragraph_idx, paragraph_idx + 1]))
        arrays = (
            self.owner[span] - paragraph_idx,
            self.numbers[span],
            self.starts[span],
            self.ends[span],
        )
        return _EncodedParagraphs(1, *arrays)


class TemplateVocabulary:
    """The token ids, n-gram features and bigram sets derived from a set of templates."""

    def __init__(self, templates: Mapping[str, Sequence[str]]) -> None:
        families, texts = zip(
            *(
                (family, text)
                for family, family_texts in templates.items()
                for text in family_texts
            )
        )
        token_hashes = pd.unique(
            TokenizedTexts(
                [*texts, *HARD_NEGATIVES, *SPELLING_VARIANTS.values()]
            ).hashes()
        )
        token_ids = {
            token_hash: token_id for token_id, token_hash in enumerate(token_hashes, 1)
        }
        for spellings in SPELLING_VARIANTS.items():
            variant, canonical = TokenizedTexts(spellings).hashes()
            token_ids[variant] = token_ids[canonical]
        self._numbers = pd.Series(
            token_ids | dict.fromkeys(TokenizedTexts(STOP_WORDS).hashes(), -1)
        )

        self._grams = pd.Index(
            np.unique(self._all_grams(self.read([*texts, *HARD_NEGATIVES]))[1])
        )
        tokens = self.read(texts)
        bigram_sets = (
            frozenset(pairwise(tokens.of(i).numbers.tolist()))
            for i in range(len(texts))
        )
        self._templates = [
            (family, bigrams)
            for family, bigrams in zip(families, bigram_sets)
            if bigrams
        ]

    def read(self, paragraphs: Sequence[str]) -> _EncodedParagraphs:
        """Encode paragraphs as token ids, dropping stop words."""
        tokens = TokenizedTexts(paragraphs)
        token_ids = self._numbers.reindex(tokens.hashes(), fill_value=0).to_numpy()
        arrays = tokens.owner, token_ids, tokens.starts, tokens.ends
        return _EncodedParagraphs(
            len(paragraphs), *(array[token_ids >= 0] for array in arrays)
        )

    def features(self, tokens: _EncodedParagraphs) -> SparseRows:
        """Build a sparse binary matrix of paragraphs (rows) by known n-grams (columns)."""
        paragraph_indices, ngrams = self._all_grams(tokens)
        columns = self._grams.get_indexer(ngrams)
        num_features = len(self._grams)
        flat_indices = pd.unique(
            (paragraph_indices * num_features + columns)[columns >= 0]
        )
        return SparseRows(
            *np.divmod(flat_indices, num_features),
            np.ones(len(flat_indices)),
            (tokens.count, num_features),
        )

    def matches(self, tokens: _EncodedParagraphs) -> list[Finding]:
        """Return the spans of one paragraph that match a template, in text order.

        Similarity is the number of bigrams shared by the span and the template, divided by the
        bigram count of the longer one. When spans overlap, the one with the highest count of shared
        minus unshared bigrams is kept.
        """
        bigrams = list(pairwise(tokens.numbers.tolist()))
        bigram_set, candidates = set(bigrams), []
        for family, template in self._templates:
            if len(template & bigram_set) < _MIN_SIMILARITY * len(template):
                continue
            first, last = _find_densest_span(
                [i for i, bigram in enumerate(bigrams) if bigram in template], template
            )
            num_shared = len(template.intersection(bigrams[first : last + 1]))
            max_length = max(len(template), last + 1 - first)
            if num_shared >= _MIN_SIMILARITY * max_length:
                span = int(tokens.starts[first]), int(tokens.ends[last + 1])
                match = Finding(family, *span, similarity=num_shared / max_length)
                candidates.append((max_length - 2 * num_shared, match))
        selected = []
        for _, match in sorted(candidates):
            if not any(map(match.overlaps, selected)):
                selected.append(match)
        return sorted(selected, key=lambda match: match.start)

    def _all_grams(self, tokens: _EncodedParagraphs) -> tuple[np.ndarray, np.ndarray]:
        """Return the paragraph index and id of each n-gram of up to three in-vocabulary tokens."""
        ends = np.flatnonzero(tokens.numbers)
        paragraph_indices = [tokens.owner[ends]]
        ngrams = [tokens.numbers[ends]]
        has_known_next = np.append(
            (tokens.numbers[1:] > 0) & (np.diff(tokens.owner) == 0), False
        )
        for _ in range(1, _MAX_NGRAM_SIZE):
            can_extend = has_known_next[ends]
            ends = ends[can_extend] + 1
            paragraph_indices.append(tokens.owner[ends])
            ngrams.append(
                ngrams[-1][can_extend] * (len(self._numbers) + 1) + tokens.numbers[ends]
            )
        return np.concatenate(paragraph_indices), np.concatenate(ngrams)


def _find_densest_span(positions: list[int], template: frozenset) -> tuple[int, int]:
    """Return the first and last position in the window containing the most ``positions``.

    The window is the longest span that could match the template. ``positions`` must be sorted.
    """
    max_span = int(len(template) / _MIN_SIMILARITY)
    windows = (
        (i, bisect_left(positions, start + max_span) - 1)
        for i, start in enumerate(positions)
    )
    first, last = max(windows, key=lambda window: window[1] - window[0])
    return positions[first], positions[last]


def _iter_paragraphs(texts: pa.Array) -> Iterator[tuple[tuple[int, int], str]]:
    """Yield ((text index, character offset), paragraph), splitting long paragraphs into windows."""
    break_pattern = re.compile(_PARAGRAPH_BREAK)
    for text_idx, raw in enumerate(iter_texts(texts)):
        text, start = raw.decode(errors="replace"), 0
        for break_match in break_pattern.finditer(f"{text}\n\n"):
            end = min(break_match.start(), len(text))
            while end - start > _STRETCH:
                yield (text_idx, start), text[start : start + _STRETCH]
                start += _STRETCH - _OVERLAP
            if end > start:
                yield (text_idx, start), text[start:end]
            start = break_match.end()


def _add_finding(findings: list[Finding], finding: Finding) -> None:
    """Append a finding, deduplicating matches from overlapping windows by keeping the longer."""
    for i in reversed(range(len(findings))):
        existing = findings[i]
        if existing.end + _STRETCH < finding.start:
            break
        if existing.similarity and finding.similarity and existing.overlaps(finding):
            findings[i] = max(
                existing, finding, key=lambda f: (f.end - f.start, f.confirmed)
            )
            return
    findings.append(finding)


def _examples(
    templates: Mapping[str, Sequence[str]], background: Sequence[str]
) -> tuple[list[str], np.ndarray]:
    """Generate training examples and labels, shuffled with a fixed seed. Label 0 is ``unknown``."""
    rng = np.random.default_rng(0)

    def maybe_sample(texts: Sequence[str], probability: float) -> str:
        return (
            texts[rng.integers(len(texts))]
            if texts and rng.random() < probability
            else ""
        )

    def augment(base_texts: Sequence[str], min_count: int) -> Iterator[str]:
        for i in range(max(min_count, 3 * len(base_texts))):
            prefixes = (
                maybe_sample(background, 0.3),
                maybe_sample(HARD_NEGATIVES, 0.1),
                maybe_sample(NOTICE_PREFIXES, 0.4),
            )
            suffixes = maybe_sample(NOTICE_SUFFIXES, 0.4), maybe_sample(background, 0.3)
            yield " ".join([*prefixes, base_texts[i % len(base_texts)], *suffixes])

    negatives = [*background, *augment([*HARD_NEGATIVES, ""], 3 * _EXAMPLES_PER_FAMILY)]
    examples_by_class = [
        negatives,
        *(
            augment(family_texts, _EXAMPLES_PER_FAMILY)
            for family_texts in templates.values()
        ),
    ]
    labelled = [
        (example, label)
        for label, class_examples in enumerate(examples_by_class)
        for example in class_examples
    ]
    examples, labels = zip(*(labelled[i] for i in rng.permutation(len(labelled))))
    return list(examples), np.array(labels)


def _calibrate(
    model: LinearModel, features: SparseRows, labels: np.ndarray
) -> LinearModel:
    """Calibrate on held-out examples by grid-searching the temperature and ``unknown`` logit shift.

    As in Platt scaling, the targets are smoothed so that perfect accuracy does not imply certainty.
    """
    log_odds = model.log_odds(features)
    num_classes = log_odds.shape[1] + 1
    smoothing = 1 / (len(labels) + 2)
    targets = np.eye(num_classes)[labels] * (1 - smoothing) + smoothing / num_classes

    def cross_entropy(params: tuple[float, float]) -> float:
        return -np.sum(targets * log_probabilities(log_odds / params[0] - params[1]))

    temperature, shift = min(
        product(np.geomspace(0.5, 4, 13), np.linspace(-3, 3, 13)), key=cross_entropy
    )
    return LinearModel(model.weights / temperature, model.bias / temperature - shift)
