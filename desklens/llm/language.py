"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts up to ``order`` bytes long. A byte is encoded in the
longest context in which it was observed, after an escape from every longer one. A context's escape
count is the number of distinct bytes that followed it (method C), and bytes ruled out by a longer
context are excluded from the shorter ones. The statistics are frozen after training, so a text's
code length is an exact sum over its bytes. The language with the shortest code length is predicted.

A byte string of up to seven bytes is packed into one integer: a sentinel 1 followed by its bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    shiftright,
    try_divide,
    when,
)

from desklens.llm.rows import pack_rows, text_column, unpack_rows
from desklens.llm.text import (
    SEGMENT_LENGTH,
    iter_texts,
    iter_chunks,
    limit_arrow_batch_size,
)
from desklens.operators.joins import lookup_join
from desklens.sources.sized import materialize, measure_size

UNDETERMINED = "und"
MAX_ORDER = 6

_START_MARKER = b"\xff"  # pads the start of every text; UTF-8 never uses this byte
_EMPTY_STRING = 1
_CHUNK_BYTES = 4 * SEGMENT_LENGTH


def count_contexts(
    docs_df: DataFrame,
    *,
    order: int = 3,
    min_share: float = 1e-6,
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Count byte n-grams per language over all rows with a non-null text and language.

    The result is the model and can be saved as a table. It has one row per ``language`` and
    ``gram`` (a context plus its next byte), with the n-gram's ``count`` and the context's ``total``
    including escape counts.

    An n-gram that accounts for less than ``min_share`` of its language's bytes is pruned. Its count
    goes to its context's escape, so it is encoded in a shorter context. This caps each language at
    ``(order + 1) / min_share`` rows regardless of corpus size.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    limit_arrow_batch_size(docs_df.sparkSession)
    labelled_df = docs_df.select(
        text_column(language).alias("language"),
        text_column(text).cast("binary").alias("text"),
    ).dropna()

    def count_max_order_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], lang))
                for _, segments in iter_chunks(
                    _split_with_context(texts, order), _CHUNK_BYTES
                ):
                    ngrams, counts = np.unique_counts(_grams(segments, order))
                    yield pa.record_batch(
                        {
                            "language": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    count_sum = F.sum("count").alias("count")
    suffixes = [col("gram") % 256**length + 256**length for length in range(order + 2)]
    counts_df = materialize(
        labelled_df.mapInArrow(
            count_max_order_ngrams, "language string, gram long, count long"
        )
        .groupBy("language", "gram")
        .agg(count_sum)
        .withColumn("gram", explode(array(*suffixes)))
        .groupBy("language", "gram")
        .agg(count_sum)
    ).frame

    is_root = col("gram") == _EMPTY_STRING
    language_sizes = measure_size(
        counts_df.where(is_root).select("language", col("count").alias("bytes"))
    )
    context_window = Window.partitionBy(
        "language", shiftright("gram", 8)
    )  # at most 256 rows each
    ngrams_df = counts_df.where(~is_root).withColumn(
        "total", F.sum(col("count") + 1).over(context_window)
    )
    is_frequent = col("count") >= col("bytes") * min_share
    return (
        lookup_join(ngrams_df, language_sizes, ["language"])
        .where(is_frequent)
        .drop("bytes")
    )


def load_model(contexts_df: DataFrame, *, max_grams: int = 10_000_000) -> LanguageModel:
    """Collect the output of :func:`count_contexts` into a model that fits in each task's memory.

    Raises ``ValueError`` if it exceeds ``max_grams`` rows; recount with a higher ``min_share``.
    """
    materialized = materialize(contexts_df.select("language", "gram", "count", "total"))
    if materialized.rows > max_grams:
        raise ValueError(
            f"the model has {materialized.rows} grams; raise min_share or max_grams"
        )
    counts_pdf = (
        materialized.frame.toArrow()
        .to_pandas(strings_to_categorical=True)
        .sort_values("gram")
    )
    trees = {
        lang: ContextTree.of(
            *(lang_pdf[col_name].to_numpy() for col_name in ("gram", "count", "total"))
        )
        for lang, lang_pdf in counts_pdf.groupby("language", observed=True)
    }
    order = int(counts_pdf["gram"].max()).bit_length() // 8 - 1 if trees else 0
    return LanguageModel(dict(sorted(trees.items())), order)


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` columns, computed from the full text.

    The score is the language's posterior probability under uniform priors. Ties go to the language
    that sorts first. A text that is null or has no letters gets ``und``, a score of 0 and null
    ``bits_per_byte``, as does every text if the model has no languages.
    """
    limit_arrow_batch_size(docs_df.sparkSession)

    @arrow_udf("language string, score double, bits double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    full_text = text_column(text)
    text_with_letters = when(full_text.rlike(r"\p{L}"), full_text.cast("binary"))
    return unpack_rows(
        pack_rows(
            docs_df,
            best=predict_language(text_with_letters),
            length=octet_length(full_text),
        ),
        lang_pred=coalesce("best.language", lit(UNDETERMINED)),
        score=coalesce("best.score", lit(0.0)),
        bits_per_byte=try_divide("best.bits", "length"),
    )


@dataclass(frozen=True)
class ContextTree:
    """Static PPM model for one language: the cost in bits of each known n-gram and each escape."""

    gram_bits: pd.Series
    escape_bits: pd.Series

    @classmethod
    def of(
        cls, ngrams: np.ndarray, counts: np.ndarray, totals: np.ndarray
    ) -> ContextTree:
        """Build the tree from one language's rows in the output of :func:`count_contexts`.

        Every byte observed in a context was also observed in the next shorter one. An escape thus
        always excludes the same bytes there, and the saving can be subtracted from its own cost.
        """
        probs = pd.Series(counts / totals, ngrams)
        sentinel = 256 ** np.searchsorted(
            256 ** np.arange(2, MAX_ORDER + 2), ngrams, side="right"
        )
        backoff_probs = probs.reindex(ngrams % sentinel + sentinel, fill_value=1 / 256)
        escape_probs = 1 - probs.groupby(ngrams >> 8).sum()
        remaining_mass = 1 - backoff_probs.groupby(ngrams >> 8).sum()
        return cls(
            -np.log2(probs),
            np.log2(remaining_mass.where(remaining_mass > 0, 1) / escape_probs),
        )

    def bits(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length of each n-gram's last byte given the preceding ``order`` bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(order + 1, 0, -1):
            suffixes = ngrams[pending] % 256**length + 256**length
            suffix_bits = self.gram_bits.reindex(suffixes).to_numpy()
            is_known = ~np.isnan(suffix_bits)
            bits[pending[is_known]] += suffix_bits[is_known]
            pending = pending[~is_known]
            bits[pending] += self.escape_bits.reindex(
                suffixes[~is_known] >> 8, fill_value=0
            ).to_numpy()
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """The context trees of all languages. Build it with :func:`load_model`."""

    trees: Mapping[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (row) in each language (column)."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for text_indices, segments in iter_chunks(
            _split_with_context(texts, self.order), _CHUNK_BYTES
        ):
            ngram_indices, unique_ngrams = pd.factorize(_grams(segments, self.order))
            starts = np.cumsum(
                [0, *(len(segment) - self.order for segment in segments[:-1])]
            )
            for lang_idx, tree in enumerate(self.trees.values()):
                segment_bits = np.add.reduceat(
                    tree.bits(unique_ngrams, self.order).take(ngram_indices), starts
                )
                np.add.at(lengths[:, lang_idx], text_indices, segment_bits)
        return lengths

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's ``language``, with ``score`` and ``bits``. Null texts return null."""
        fields = {"language": pa.string(), "score": pa.float64(), "bits": pa.float64()}
        if not self.trees:
            return pa.nulls(len(texts), pa.struct(fields))
        lengths = self.code_lengths(texts)
        min_lengths = lengths.min(axis=1)
        language = pa.array(list(self.trees)).take(lengths.argmin(axis=1))
        score = 1 / np.exp2(min_lengths[:, None] - lengths).sum(axis=1)
        return pa.StructArray.from_arrays(
            [language, score, min_lengths], list(fields), mask=texts.is_null()
        )


def _split_with_context(texts: pa.Array, order: int) -> Iterable[tuple[int, bytes]]:
    """Yield (text index, segment) pairs, prefixing each segment with ``order`` bytes of context."""
    for text_idx, text in enumerate(iter_texts(texts)):
        padded = _START_MARKER * order + text
        for start in range(0, len(text), SEGMENT_LENGTH):
            yield text_idx, padded[start : start + order + SEGMENT_LENGTH]


def _grams(segments: list[bytes], order: int) -> np.ndarray:
    """Pack each byte of the segments and its preceding context into an integer n-gram."""
    data = np.frombuffer(b"".join(segments), np.uint8)
    ngrams = np.ones(len(data) - order, np.int64)
    for offset in range(order + 1):
        ngrams <<= 8
        ngrams |= data[offset : offset + len(ngrams)]
    boundaries = np.cumsum([len(segment) for segment in segments[:-1]], dtype=np.int64)
    return np.delete(ngrams, (boundaries[:, None] - np.arange(1, order + 1)).ravel())
