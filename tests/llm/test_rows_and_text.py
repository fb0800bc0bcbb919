import re

import pytest
from pyspark.sql.functions import col, lit

from desklens.llm import text
from desklens.llm.rows import (
    bounded_sample,
    pack_with_row_key,
    pack_rows,
    materialize_extract,
    unpack_rows,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    to_multiset,
    table,
    add_extra_columns,
)


def test_result_columns_overwrite_only_columns_with_same_name(spark):
    docs = add_extra_columns(table(spark, [(1, "a")]), "Score")
    rows = unpack_rows(pack_rows(docs, count=lit(7)), score=col("count")).collect()
    assert_extra_columns_preserved(rows)
    assert rows[0].score == 7 and "Score" not in rows[0].asDict()


def test_row_keys_for_duplicate_ids_are_independent_of_partitioning(spark, either_size):
    rows = [(1, "same")] * 40 + [(1, "other"), (None, "x"), (None, None), (2, "alone")]
    docs = table(spark, rows)
    results = [
        to_multiset(pack_with_row_key(df, "doc_id").select("id", "twin", "row.text"))
        for df in (docs, docs.repartition(5))
    ]
    assert results[0] == results[1]
    row_keys = {(doc_id, duplicate_index) for doc_id, duplicate_index, _ in results[0]}
    assert row_keys == {*((1, n) for n in range(41)), (None, 0), (None, 1), (2, 0)}


@pytest.mark.parametrize(("rows", "expected"), [(0, 0), (30, 30), (5000, 100)])
def test_sample_is_bounded_and_deterministic(spark, rows, expected):
    samples = [
        to_multiset(bounded_sample(spark.range(0, rows, 1, n), 100, "id"))
        for n in (1, 4)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == expected


@pytest.mark.parametrize("rows", [0, 1000])
def test_materialize_extract_writes_all_partitions_to_one_file(spark, rows):
    materialized = materialize_extract(spark.range(0, rows, 1, 50))
    assert materialized.rows == rows and to_multiset(materialized.frame) == to_multiset(
        spark.range(rows)
    )
    assert len(materialized.frame.inputFiles()) == 1


def test_tokens_have_correct_offsets_and_consistent_hashes():
    texts = ["Größe, GRÖSSE; größe!", "", "“größe” x1 __ İ", "..."]
    tokens = text.TokenizedTexts(texts)
    actual = [
        texts[text_index][start:end]
        for text_index, start, end in zip(tokens.owner, tokens.starts, tokens.ends)
    ]
    assert actual == [
        word for doc_text in texts for word in re.findall(r"[^\W_]+", doc_text)
    ]
    hashes = tokens.hashes()
    assert (
        hashes[0]
        == hashes[2]
        == hashes[3]
        == text.TokenizedTexts(["größe"]).hashes()[0]
        != hashes[1]
    )
    assert (
        tokens.hashes(3)[0]
        == tokens.hashes(3)[1]
        == text.TokenizedTexts(["grö"]).hashes()[0]
    )


def test_punctuation_does_not_depend_on_the_next_word_or_text():
    double_exclamation, space_only, triple_exclamation, end_of_text, comma = (
        text.TokenizedTexts(["a!! b c!!! d", "?e, "]).punctuation()
    )
    assert (
        space_only == end_of_text == 0
        and 0 != double_exclamation == triple_exclamation != comma
    )


def test_long_texts_are_split_only_at_word_boundaries():
    long_text = b"abc defgh\nij " * 150_000 + b"x" * (2 * text.SEGMENT_LENGTH) + b" end"
    segments = list(text.split_at_word_boundaries(long_text))
    assert len(segments) > 3
    assert [
        word for segment in segments for word in segment.split()
    ] == long_text.split()
