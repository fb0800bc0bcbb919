import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from desklens import settings
from desklens.llm import decontamination
from desklens.llm.decontamination import BenchmarkWindows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    to_multiset,
    get_physical_plan,
    generate_text,
    table,
    add_extra_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = generate_text(30, "question")
OTHER = generate_text(13, "other")
BENCHMARK = [
    (9, QUESTION),
    (10, f"{generate_text(5, 'lead')} {QUESTION}"),
    (11, OTHER),
    (11, "Ünï short one"),
    (12, "Solo"),
    (13, None),
    (14, "?!"),
    (None, "item without id"),
]
DOCUMENTS = [
    (0, generate_text(200, 0)),
    (
        1,
        f"{generate_text(40, 1)}. {QUESTION.upper().replace(' ', ', ')}\n{generate_text(40, 2)}",
    ),
    (2, " ".join(QUESTION.split()[:12])),
    (3, f"{OTHER} {generate_text(247, 3)}"),
    (4, f"{generate_text(248, 4)} {OTHER}"),
    (5, "ünï short one; Ünï_SHORT-one, solo Solos"),
    (6, None),
    (7, ""),
    (8, "an item without id"),
    (None, OTHER),
    (9, OTHER),
    (9, OTHER),
    (9, "clean text under a used id"),
]


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_contamination_result(text):
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in BENCHMARK
    ):
        length = min(len(item_words), 13)
        ngrams = (
            [item_words[n : n + length] for n in range(len(item_words) - length + 1)]
            if item_words
            else []
        )
        for start in range(len(words)):
            if words[start : start + length] in ngrams:
                hit_positions.update(range(start, start + length))
                item_ids.add(item_id)
    contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        len(words),
        tuple(sorted(hit_positions)),
        tuple(sorted(item_ids - {None})),
        contaminated,
    )


def collect_contamination_results(marked_df):
    return to_multiset(
        (r.doc_id, r.n_words, tuple(r.hit_words), tuple(r.item_ids), r.contaminated)
        for r in marked_df.collect()
    )


EXPECTED = to_multiset(
    (doc_id, *reference_contamination_result(text)) for doc_id, text in DOCUMENTS
)


@pytest.fixture(scope="module")
def windows(spark):
    return BenchmarkWindows(table(spark, BENCHMARK, BENCHMARK_SCHEMA))


@pytest.fixture
def stored(monkeypatch):
    """Record the DataFrames passed to subsequent `decontamination.materialize` calls."""
    materialized_dfs = []
    original_materialize = decontamination.materialize

    def materialize_spy(df, **metrics):
        materialized_dfs.append(df)
        return original_materialize(df, **metrics)

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    return materialized_dfs


def test_mark_matches_reference_implementation(spark, windows, either_size):
    assert (
        collect_contamination_results(windows.mark(table(spark, DOCUMENTS))) == EXPECTED
    )


def test_only_non_alphanumeric_ascii_characters_delimit_words(spark, windows):
    code_points = [
        *range(0x100),
        0x130,
        0x212A,
        0x2028,
        0x3000,
        0xFFFD,
        0x1F600,
        0x10FFFF,
    ]
    rows = [(code, f"x{chr(code)}SOLO{chr(code)}y") for code in code_points]
    docs = table(spark, rows)
    assert collect_contamination_results(windows.mark(docs)) == to_multiset(
        (code, *reference_contamination_result(text)) for code, text in rows
    )
    expected = {
        code: f"x{chr(code)}y" if "solo" in tokenize(text) else text
        for code, text in rows
    }
    assert dict(windows.cut_spans(docs).collect()) == expected


def test_five_percent_contamination_threshold_is_inclusive():
    assert [reference_contamination_result(text)[-1] for _, text in DOCUMENTS[3:5]] == [
        True,
        False,
    ]


def test_hashes_exceeding_broadcast_limit_are_scanned_in_batches(
    spark, windows, configure
):
    configure(settings.JOIN_TABLE_BYTES, 300)
    assert (
        collect_contamination_results(windows.mark(table(spark, DOCUMENTS))) == EXPECTED
    )


def test_hash_collisions_do_not_cause_false_positives(spark, windows, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *cols: pmod(F.hash(*cols), lit(3)))
    assert (
        collect_contamination_results(windows.mark(table(spark, DOCUMENTS))) == EXPECTED
    )


def test_only_contaminated_rows_are_dropped(spark, windows):
    docs = add_extra_columns(table(spark, DOCUMENTS), "n_words", "contaminated")
    clean_df = windows.drop_contaminated(docs)
    assert clean_df.columns == docs.columns
    rows = clean_df.collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        d for d in DOCUMENTS if not reference_contamination_result(d[1])[-1]
    )
    assert_extra_columns_preserved(rows)


def test_cut_spans_removes_matches_and_preserves_remaining_text(spark, windows):
    rows = [
        (1, f"  Before, {OTHER.title()}!\nAfter É."),
        (2, OTHER),
        (3, " Clean. "),
        (4, None),
    ]
    clean_df = windows.cut_spans(table(spark, rows))
    assert dict(clean_df.collect()) == {
        1: "  Before, After É.",
        2: "",
        3: " Clean. ",
        4: None,
    }


def test_finds_matches_at_end_of_long_text(spark, windows):
    text = " ".join([generate_text(150_000, 5), *[QUESTION] * 2_000])
    marked_row = windows.mark(table(spark, [(1, text)])).first()
    assert marked_row.hit_words == list(range(150_000, 210_000))


def test_duplicate_texts_are_verified_once(spark, windows, stored):
    duplicates = [(doc_id, QUESTION) for doc_id in range(3000)]
    assert (
        windows.drop_contaminated(table(spark, [*duplicates, DOCUMENTS[0]])).count()
        == 1
    )
    assert [row.copies for row in stored[0].collect()] == [3000] * (30 - 12)


def test_handles_ngram_shared_by_many_benchmark_items(spark, either_size):
    windows = BenchmarkWindows(
        table(spark, [(n, f"{OTHER} q{n}") for n in range(2000)], BENCHMARK_SCHEMA)
    )
    docs = table(spark, [(1, f"{OTHER} q7 end"), (2, "clean")])
    assert collect_contamination_results(windows.mark(docs)) == to_multiset(
        [(1, 15, tuple(range(14)), tuple(range(2000)), True), (2, 1, (), (), False)]
    )
    assert dict(windows.cut_spans(docs).collect()) == {1: "end", 2: "clean"}


def test_handles_empty_corpus_and_empty_benchmark(spark, windows):
    assert windows.mark(table(spark, [])).collect() == []
    empty_windows = BenchmarkWindows(table(spark, [], BENCHMARK_SCHEMA))
    assert to_multiset(
        empty_windows.drop_contaminated(table(spark, DOCUMENTS))
    ) == to_multiset(DOCUMENTS)


def test_all_item_lengths_are_matched_in_one_codegen_stage(spark, tmp_path, stored):
    items = [
        (length, " ".join(f"w{length}x{n}" for n in range(length)))
        for length in range(1, 15)
    ]
    windows = BenchmarkWindows(table(spark, items, BENCHMARK_SCHEMA))
    table(spark, [(length, f"before {text}") for length, text in items]).write.save(
        f"{tmp_path}/d"
    )

    stored.clear()
    marked_rows = windows.mark(spark.read.load(f"{tmp_path}/d")).collect()
    assert all(row.hit_words == list(range(1, row.doc_id + 1)) for row in marked_rows)

    stored[0].collect()
    scan_plan = (
        get_physical_plan(stored[0])
        .partition("partial_count")[2]
        .partition("BroadcastQueryStage")[0]
    )
    assert scan_plan.count("regexp_extract_all") == 1 and "Exchange" not in scan_plan
    stage_ids = re.findall(r"\*\((\d+)\) (?:Generate|BroadcastHashJoin)", scan_plan)
    assert len(stage_ids) == 3 and len(set(stage_ids)) == 1
