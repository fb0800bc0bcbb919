"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Text is tokenized on ASCII whitespace, and ASCII letters are lowercased. A shingle is a word n-gram
joined by spaces; a text with too few words forms a single shingle. A fingerprint bit is set if it
is set in the XXH64 hashes of more than half the shingles, counting repeats. Null and blank texts
have fingerprint zero, which is matched like any other fingerprint.

Fingerprints within a Hamming distance of ``max_distance`` share an edge, and each connected
component is a group. Fingerprints are deduplicated first, so exact duplicates add no search cost.
"""

from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, struct
from xxhash import xxh64_intdigest

from desklens.llm.gray_index import find_near_duplicate_edges
from desklens.llm.rows import (
    ROW_KEY_COLUMNS,
    column,
    pack_with_row_key,
    materialize_extract,
    unpack_rows,
)
from desklens.llm.text import (
    iter_texts,
    limit_arrow_batch_size,
    split_at_word_boundaries,
)
from desklens.operators.graphs import connected_components
from desklens.operators.joins import join_null_safe, lookup_join
from desklens.sources.sized import SizedFrame, materialize

HASH_SEED = 42
MAX_GROUP_SIZE = 1 << 19

_SHINGLE_BATCH_SIZE = 1 << 15


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_group: int = MAX_GROUP_SIZE,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return only the id, ``fingerprint`` (signed 64-bit integer) and ``component_id`` of each row.

    ``component_id`` is the minimum id in the row's group, or null if all its ids are null.
    ``max_group`` is the maximum number of fingerprints per index tree. Larger sets are split
    losslessly, so it bounds task memory without affecting the result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    fingerprint_col = fingerprint(column(text), shingle_words).alias("fingerprint")
    fingerprints = materialize_extract(
        docs.select(column(id_column).alias("id"), fingerprint_col)
    )
    grouped = _with_group_min_rank(fingerprints, col("id"), max_distance, max_group)
    return grouped.select("id", "fingerprint", "least").toDF(
        id_column, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_group: int = MAX_GROUP_SIZE,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per group: the row with the minimum id, ordering null ids last.

    Ties between rows with the same id are broken deterministically.
    """
    limit_arrow_batch_size(docs.sparkSession)
    rows = pack_with_row_key(docs, id_column)
    fingerprint_col = fingerprint(col("row")[text], shingle_words).alias("fingerprint")
    fingerprints = materialize_extract(rows.select(*ROW_KEY_COLUMNS, fingerprint_col))
    rank = struct(col("id").isNull().alias("nameless"), *ROW_KEY_COLUMNS)
    grouped = _with_group_min_rank(fingerprints, rank, max_distance, max_group)
    duplicates = materialize(
        grouped.where(col("least") != rank).select(*ROW_KEY_COLUMNS)
    )
    return unpack_rows(
        join_null_safe(rows, duplicates.join_side(), ROW_KEY_COLUMNS, "left_anti")
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text column as a signed 64-bit integer."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in iter_texts(texts)], pa.int64()
        )

    return simhash(text.cast("string").cast("binary"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = chain.from_iterable(
        segment.lower().split() for segment in split_at_word_boundaries(text)
    )
    first_words = list(islice(words, shingle_words))
    streams = tee(chain(first_words, words), len(first_words))
    shingles = map(
        b" ".join, zip(*(islice(s, offset, None) for offset, s in enumerate(streams)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))

    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little"),
        "little",
        signed=True,
    )


def _with_group_min_rank(
    fingerprints: SizedFrame, rank: Column, max_distance: int, max_group: int
) -> DataFrame:
    """Add ``least``, the minimum rank in the row's group, to rows with a ``fingerprint`` column."""
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15 bits")
    aggregates = F.min(rank).alias("least"), count("*").alias("copies")
    distinct = materialize(fingerprints.frame.groupBy("fingerprint").agg(*aggregates))
    edges = materialize(
        find_near_duplicate_edges(
            distinct.select("fingerprint"), max_distance, max_group
        )
    )
    components = connected_components(edges.frame).select(
        "component", fingerprint="node"
    )

    # Most documents are in singleton groups, which need no entry in the lookup table.
    duplicates = materialize(
        distinct.frame.join(components.join_side(), "fingerprint", "left")
        .where(col("component").isNotNull() | (col("copies") > 1))
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    min_ranks = duplicates.view(
        lambda df: df.groupBy("component").agg(F.min("least").alias("least"))
    )
    groups = duplicates.view(
        lambda df: lookup_join(df.drop("least"), min_ranks, ["component"])
    )
    grouped = lookup_join(
        fingerprints.frame, groups, ["fingerprint"], "left", row_counts="copies"
    )
    return grouped.select(
        *fingerprints.frame.columns, coalesce("least", rank).alias("least")
    )
