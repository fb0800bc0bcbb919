"""Text normalisation for ids, labels and descriptions."""

import json
from collections.abc import Mapping, Sequence
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    from_json,
    greatest,
    length,
    lit,
    lower,
    lpad,
    nullif,
    octet_length,
    regexp_extract_all,
    translate,
    trim,
    try_element_at,
    upper,
    when,
)

WORD_PATTERN = r"\p{L}{2,}"

_ERROR_CODE_PATTERN = r"(?<![A-Za-z0-9])ERR-[0-9]{4}(?![A-Za-z0-9])"


def string_array(values: Sequence[str]) -> Column:
    """Build an array literal that is sent to the JVM in one call instead of several per element."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def map_lookup(key: Column, mapping: Mapping[str, object], value_type: str) -> Column:
    """Look up a string key in a small mapping, returning null if it is missing."""
    map_col = from_json(lit(json.dumps(dict(mapping))), f"map<string, {value_type}>")
    return try_element_at(map_col, key)


def format_template(template: str, *values: Column) -> Column:
    """Fill the template's ``{}`` placeholders in order. Much faster than ``format_string``."""
    prefix, *segments = template.split("{}")
    pairs = zip(values, map(lit, segments), strict=True)
    return concat(lit(prefix), *chain.from_iterable(pairs))


def zero_pad(number: Column, min_width: int) -> Column:
    """Left-pad a non-negative number with zeros to ``min_width`` digits, without truncating."""
    number_str = number.cast("string")
    return lpad(number_str, greatest(length(number_str), lit(min_width)), "0")


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces (U+0020 only), returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters and leave all other characters unchanged."""
    # ``upper`` is several times faster than ``translate`` and is equivalent on ASCII text.
    return when(octet_length(text) == length(text), upper(text)).otherwise(
        translate(text, ascii_lowercase, ascii_uppercase)
    )


def normalize_label(label: Column, canonical_labels: Sequence[str]) -> Column:
    """Trim a label and map it to its canonical form if one matches, ignoring ASCII case."""
    trimmed = trim_to_null(label)
    canonical_by_upper = {
        canonical.upper(): canonical for canonical in canonical_labels
    }
    normalized = coalesce(
        map_lookup(ascii_upper(trimmed), canonical_by_upper, "string"), trimmed
    )
    return when(label.isin(*canonical_labels), label).otherwise(normalized)


def extract_error_codes(text: Column) -> Column:
    """Extract distinct standalone error codes such as ``ERR-2074``; null or empty if none."""
    codes = array_distinct(regexp_extract_all(text, lit(_ERROR_CODE_PATTERN), 0))
    return when(text.contains("ERR-"), codes)


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase tokens of two or more letters, preserving their order."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)
