"""Detect benchmark contamination in training documents using only DataFrame functions.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A *window*
is an n-gram of ``window_words`` words from a benchmark item; a shorter item is a single window. A
document word is a *hit* if it falls inside any occurrence of a window. A document is
*contaminated* if it has hits and they make up at least ``min_percent`` of its words.

Window hashes are broadcast, and every position of every document is looked up map-side. The few
candidate matches are verified word for word, so a hash collision cannot cause a false positive.
The search does not shuffle documents, and duplicate texts are verified only once.

Null and blank texts have no words, in both documents and items. Items that share an id count as
one. An item with a null id still produces hits, but is omitted from ``item_ids``.
"""

import math
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from desklens import settings
from desklens.llm.rows import column, pack_rows, text_column, unpack_rows
from desklens.llm.text import lower_ascii
from desklens.operators.joins import lookup_join
from desklens.sources.sized import SizedFrame, materialize

# Use named character classes: Java 17 can be much slower on a union of ranges when multithreaded.
_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
_SEPARATOR_PATTERN = r"[^\p{Alnum}\P{ASCII}]*"
_BYTES_PER_HASH = 16


class BenchmarkWindows:
    """The n-gram windows of a benchmark's items, materialised once and reusable across corpora."""

    def __init__(
        self,
        items_df: DataFrame,
        *,
        window_words: int = 13,
        id_column: str = "item_id",
        text: str = "text",
    ) -> None:
        if window_words < 1:
            raise ValueError("a window needs at least one word")
        length = least(size("words"), lit(window_words))
        windows_df = (
            items_df.select(
                column(id_column).alias("item"),
                _tokenize(text_column(text)).alias("words"),
            )
            .where(size("words") > 0)
            .withColumn("start", explode(sequence(lit(0), size("words") - length)))
            .select("item", length.alias("length"), _window(length).alias("window"))
        )
        self._windows = materialize(
            windows_df.distinct(), lengths=collect_set("length")
        )

    def mark(
        self, docs: DataFrame, *, min_percent: int = 5, text: str = "text"
    ) -> DataFrame:
        """Add ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` to every row.

        ``hit_words`` holds zero-based word positions, and ``item_ids`` the matched benchmark items.
        Both are sorted, and empty for a document without hits.
        """
        n_words = zeroifnull(regexp_count(text_column(text), lit(_WORD_PATTERN))).cast(
            "long"
        )
        overlaps_df = self._overlaps(docs, text, with_items=True).drop("n_words")
        return unpack_rows(
            _join_overlaps(docs, overlaps_df, text, n_words=n_words),
            "n_words",
            hit_words=coalesce("hit_words", array()),
            item_ids=coalesce("item_ids", array()),
            contaminated=col("hit_words").isNotNull()
            & _meets_overlap_threshold(min_percent),
        )

    def drop_contaminated(
        self, docs: DataFrame, *, min_percent: int = 5, text: str = "text"
    ) -> DataFrame:
        """Return the uncontaminated rows unchanged."""
        overlaps_df = self._overlaps(docs, text).where(
            _meets_overlap_threshold(min_percent)
        )
        joined_df = _join_overlaps(docs, overlaps_df.select("digest", "copies"), text)
        return unpack_rows(joined_df.where(col("copies").isNull()))

    def cut_spans(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Remove each hit word and its trailing separators from the text of every row.

        Other columns are left unchanged, even if they are derived from the text.
        """
        original_text = col("row")[text].cast("string")
        words = regexp_extract_all(
            original_text, lit(_WORD_PATTERN + _SEPARATOR_PATTERN), 0
        )
        joined_df = _join_overlaps(
            docs, self._overlaps(docs, text).drop("n_words"), text
        )
        joined_df = joined_df.withColumn(
            "words", when(col("hit_words").isNotNull(), words)
        )
        unmatched_positions = array_except(
            sequence(lit(0), size("words") - 1), "hit_words"
        )
        unmatched_text = array_join(
            transform(unmatched_positions, lambda position: get("words", position)), ""
        )
        cleaned_text = concat(
            regexp_extract(original_text, f"^{_SEPARATOR_PATTERN}", 0), unmatched_text
        )
        return unpack_rows(
            joined_df, **{text: coalesce(cleaned_text, original_text)}
        ).select(*map(column, docs.columns))

    def _overlaps(
        self, docs: DataFrame, text: str, with_items: bool = False
    ) -> DataFrame:
        """Return ``digest``, ``n_words``, ``copies`` and ``hit_words`` per distinct text with hits.

        ``with_items`` adds ``item_ids``. Only then is a match joined to every item with its window.
        """
        join_keys = ["window", "length"]
        windows = self._windows
        spans = collect_set(struct("start", "length"))
        hit_positions = transform(
            spans, lambda span: sequence(span.start, span.start + span.length - 1)
        )
        aggregates = [
            sort_array(array_distinct(flatten(hit_positions))).alias("hit_words")
        ]
        if with_items:
            aggregates.append(sort_array(collect_set("item")).alias("item_ids"))
        else:
            windows = windows.select(*join_keys).view(DataFrame.distinct)
        verified_df = lookup_join(self._candidates(docs, text), windows, join_keys)
        return verified_df.groupBy("digest", "n_words", "copies").agg(*aggregates)

    def _candidates(self, docs: DataFrame, text: str) -> DataFrame:
        """Return the spans of each distinct text that match a window hash, with their ``copies``.

        If the hashes are too large for one broadcast, they are partitioned, with one scan each.
        """
        lengths = sorted(self._windows.metrics["lengths"]) or [1]
        text_col = text_column(text)
        tokenized_df = docs.select(
            _digest(text_col).alias("digest"), _tokenize(text_col).alias("words")
        )
        ngrams_df = _explode_ngrams(
            self._windows.frame.select(split("window", " ").alias("words")), lengths
        )
        is_full_window = (col("start") == 0) & (col("length") == size("words"))
        hashes_df = ngrams_df.where(is_full_window).select("hash").distinct()
        max_broadcast_bytes = settings.join_table_bytes(docs.sparkSession)
        num_partitions = max(
            1, math.ceil(self._windows.rows * _BYTES_PER_HASH / max_broadcast_bytes)
        )

        def match_hash_partition(partition_id: int) -> SizedFrame:
            broadcast_df = broadcast(
                hashes_df.where(pmod("hash", lit(num_partitions)) == partition_id)
            )
            matched_df = _explode_ngrams(tokenized_df, lengths).join(
                broadcast_df, "hash", "left_semi"
            )
            window = _window(col("length")).alias("window")
            n_words = size("words").cast("long").alias("n_words")
            grouped_spans = matched_df.groupBy(
                "digest", n_words, "start", "length", window
            )
            return materialize(grouped_spans.agg(count("*").alias("copies")))

        return reduce(
            DataFrame.union,
            (
                match_hash_partition(partition_id).frame
                for partition_id in range(num_partitions)
            ),
        )


def _explode_ngrams(tokenized_df: DataFrame, lengths: list[int]) -> DataFrame:
    """Explode ``words`` into one row per n-gram, with its ``start``, ``length`` and ``hash``.

    The hash XORs the word hashes, each shifted by its offset; it is 0 if the n-gram runs past the
    last word. The rows exist only inside one codegen loop, which shares ``words`` without copying.
    """
    last_start = greatest(size("words") - lengths[0], lit(0))
    hashed_df = (
        tokenized_df.withColumn(
            "word_hashes", transform("words", lambda word: xxhash64(word))
        )
        .withColumn("start", explode(sequence(lit(0), last_start)))
        .withColumn("hash_0", lit(0).cast("long"))
    )
    # Build each hash on the previous length's, to keep the generated loop small enough to compile.
    for prev_length, length in pairwise([0, *lengths]):
        ngram_hash = col(f"hash_{prev_length}")
        for offset in range(prev_length, length):
            word_hash = get("word_hashes", col("start") + offset)
            ngram_hash = ngram_hash.bitwiseXOR(shiftleft(word_hash, offset % 32))
        hashed_df = hashed_df.withColumn(f"hash_{length}", ngram_hash)
    hashes = array(*(zeroifnull(f"hash_{length}") for length in lengths))
    ngrams_df = hashed_df.select(
        *tokenized_df.columns, "start", posexplode(hashes).alias("kind", "hash")
    )
    return ngrams_df.withColumn("length", get(lit(lengths), "kind"))


def _join_overlaps(
    docs: DataFrame, overlaps_df: DataFrame, text: str, **extra_columns: Column
) -> DataFrame:
    """Pack the document rows and left-join them to their overlaps on the text digest."""
    packed_df = pack_rows(docs, digest=_digest(text_column(text)), **extra_columns)
    return lookup_join(
        packed_df, materialize(overlaps_df), ["digest"], "left", row_counts="copies"
    )


def _meets_overlap_threshold(min_percent: int) -> Column:
    return size("hit_words").cast("long") * 100 >= col("n_words") * min_percent


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower_ascii(text), lit(_WORD_PATTERN), 0)


def _window(length: Column) -> Column:
    return array_join(F.slice("words", col("start") + 1, length), " ")


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))
