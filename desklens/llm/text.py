"""Word tokenization in bounded memory, one Arrow batch at a time."""

import re
import string
import unicodedata
from collections.abc import Iterable, Iterator, Sequence, Sized
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import translate

SEGMENT_LENGTH = 1 << 19

Tag = TypeVar("Tag")
Piece = TypeVar("Piece", bound=Sized)

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_HASH_BASE = 0x9E3779B97F4A7C15
_SEGMENT_PATTERN = re.compile(rb".{1,%d}\S*" % SEGMENT_LENGTH, re.DOTALL)
# Maps each Basic Multilingual Plane code point to its lowercase form, or 0 for non-word characters.
_CASE_FOLD_TABLE = np.array(
    [
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
        for character in map(chr, range(1 << 16))
    ],
    np.uint16,
)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")


def iter_texts(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over the values of a binary column, treating null as empty bytes."""
    return (text.as_py() or b"" for text in texts)


def split_at_word_boundaries(text: bytes) -> Iterable[bytes]:
    """Split text into segments of about :data:`SEGMENT_LENGTH` bytes, only at ASCII whitespace."""
    if len(text) <= SEGMENT_LENGTH:
        return [text]
    return (match[0] for match in _SEGMENT_PATTERN.finditer(text))


def iter_chunks(
    tagged_segments: Iterable[tuple[Tag, Piece]], target_length: int = SEGMENT_LENGTH
) -> Iterator[tuple[list[Tag], list[Piece]]]:
    """Batch tagged segments into chunks with a total length of about ``target_length``."""
    tags, segments, chunk_length = [], [], 0
    for tag, segment in tagged_segments:
        tags.append(tag)
        segments.append(segment)
        chunk_length += len(segment)
        if chunk_length >= target_length:
            yield tags, segments
            tags, segments, chunk_length = [], [], 0
    if segments:
        yield tags, segments


class TokenizedTexts:
    """A batch of texts tokenized into lowercase words: runs of letters, marks and digits.

    ``owner`` is the index of each word's text; ``starts`` and ``ends`` are offsets in that text.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        joined = " " + "  ".join([*texts, ""])
        self._codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        lowercased = _CASE_FOLD_TABLE.take(self._codes, mode="clip")
        word_boundaries = np.flatnonzero(np.diff(lowercased != 0))
        self._first = word_boundaries[::2]
        self._last = word_boundaries[1::2]

        text_offsets = np.cumsum([0, *(len(text) + 2 for text in texts)])
        self.owner = np.repeat(
            np.arange(len(texts)), np.diff(self._first.searchsorted(text_offsets))
        )
        self.starts = self._first - text_offsets[self.owner]
        self.ends = self._last - text_offsets[self.owner]

        # Prefix sums of a polynomial hash give the hash of any span with two lookups.
        powers = np.full(len(lowercased), _HASH_BASE, np.uint64).cumprod()
        self._sums = (powers * lowercased).cumsum()
        self._rebase = powers[::-1][self._first] * np.uint64(
            pow(_HASH_BASE, -len(lowercased), 1 << 64)
        )

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_length`` characters."""
        last = (
            self._last
            if prefix_length is None
            else np.minimum(self._last, self._first + prefix_length)
        )
        return ((self._sums[last] - self._sums[self._first]) * self._rebase).view(
            np.int64
        )

    def punctuation(self) -> np.ndarray:
        """Encode the first two separators after each word as an integer, or 0 if only spaces."""
        first, second = (
            self._codes[self._last + step].astype(np.int64) for step in (1, 2)
        )
        second[_CASE_FOLD_TABLE.take(second, mode="clip") != 0] = ord(" ")
        return (first ^ ord(" ")) << 32 | second ^ ord(" ")
