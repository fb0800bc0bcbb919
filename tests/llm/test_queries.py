"""Test the built-in queries and the corpus pipeline against the sample tables."""

import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from desklens.llm import queries
from desklens.llm.toxicity import score_toxicity
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    to_multiset,
    add_extra_columns,
)

TABLES = ["documents", "labels", "benchmark", "embeddings", "pages"]
SQL_BY_QUERY = {
    queries.contamination_report: queries.CONTAMINATION_SQL,
    queries.nearest_vectors: queries.NEAREST_VECTORS_SQL,
    queries.archive_round_trip: queries.ARCHIVED_RECORDS_SQL,
    queries.url_verdicts: queries.URL_VERDICTS_SQL,
}
QUERIES_WITHOUT_SQL = [
    queries.simhash_groups,
    queries.license_report,
    queries.language_predictions,
    queries.mixture_plan,
    queries.toxicity_scores,
    queries.shard_placement,
]
RESULT_COLUMNS = [
    "fingerprint",
    "license",
    "held_out",
    "score",
    "n_words",
    "target",
    "junk",
    "rule",
]


def write_transformed_copy(source_dir, target_dir, transform):
    for name in TABLES:
        pq.write_table(
            transform(pq.read_table(f"{source_dir}/{name}.parquet")),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


@pytest.fixture(scope="module")
def messy_dir(small_dir, tmp_path_factory):
    """Copy the smallest tables, adding duplicate rows, nulls in each column, and extra columns."""

    def add_dirty_data(arrow_table):
        null_slices = [
            arrow_table.slice(10 + 2 * n, 2).set_column(
                n, field, pa.nulls(2, field.type)
            )
            for n, field in enumerate(arrow_table.schema)
        ]
        arrow_table = pa.concat_tables(
            [arrow_table, arrow_table.slice(0, 5), *null_slices]
        )
        for name in RESULT_COLUMNS:
            arrow_table = arrow_table.append_column(
                name, pa.repeat(name, len(arrow_table))
            )
        return arrow_table

    return write_transformed_copy(
        small_dir, tmp_path_factory.mktemp("messy"), add_dirty_data
    )


@pytest.fixture(scope="module")
def rowless_dir(small_dir, tmp_path_factory):
    return write_transformed_copy(
        small_dir,
        tmp_path_factory.mktemp("rowless"),
        lambda arrow_table: arrow_table[:0],
    )


@pytest.mark.parametrize(
    "query", [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL, corpus_pipeline.run]
)
def test_empty_input_returns_no_rows(spark, rowless_dir, query):
    assert query(spark, rowless_dir).collect() == []


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_queries_return_one_row_per_input_row_on_dirty_data(spark, messy_dir, query):
    expected_ids = to_multiset(
        queries.read(spark, messy_dir, "documents").select("doc_id")
    )
    rows = query(spark, messy_dir).collect()
    assert to_multiset(row[:1] for row in rows) == expected_ids
    assert not {value for row in rows for value in row} & set(RESULT_COLUMNS)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_queries_match_reference_sql(spark, messy_dir, query):
    assert_matches_sql(query(spark, messy_dir), SQL_BY_QUERY[query], messy_dir)


def test_duplicate_texts_share_component_id(spark, small_dir):
    texts = dict(
        queries.read(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    rows = queries.simhash_groups(spark, small_dir).collect()
    assert all(f"{int(row.fingerprint, 16):016x}" == row.fingerprint for row in rows)
    grouped_texts = {(texts[row.doc_id], row.component_id) for row in rows}
    assert len(grouped_texts) == len(set(texts.values())) < len(rows)


def test_license_report_detects_notices_without_false_positives(spark, medium_dir):
    family_by_notice = {
        "Apache License": "Apache",
        "CC BY-NC": "CC-BY-NC",
        "GNU General Public License": "GPL",
        "MIT License": "MIT",
        "All rights reserved": "proprietary",
    }
    texts = dict(
        queries.read(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    rows = queries.license_report(spark, medium_dir).collect()
    assert {row.license for row in rows} == {*family_by_notice.values(), "unknown"}
    for row in rows:
        assert row.families == ",".join(
            family_by_notice[notice]
            for notice in family_by_notice
            if notice in texts[row.doc_id]
        )


def test_language_predictions_are_accurate_on_held_out_documents(spark, medium_dir):
    docs = queries.read(spark, medium_dir, "documents")
    rows = (
        queries.language_predictions(spark, medium_dir).join(docs, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_toxicity_predictions_are_accurate_on_held_out_documents(spark, data_root):
    docs, labels = (
        queries.read(spark, data_root / "sf0.1", name) for name in TABLES[:2]
    )
    is_held_out = col("doc_id") % 5 == 0
    chain = queries.train_toxicity_chain(docs, labels.where(~is_held_out))
    held_out_df = docs.join(
        labels.where(is_held_out).withColumnRenamed("toxic", "label"), "doc_id"
    )
    confusion_matrix = to_multiset(
        score_toxicity(held_out_df, chain, reject=["toxic"]).select("label", "toxic")
    )
    assert confusion_matrix[1, True] >= 9 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] >= 200 * confusion_matrix[0, True]


def test_shard_placement_reports_sizes_and_moves_rows_only_to_new_shard(
    spark, messy_dir
):
    docs = queries.read(spark, messy_dir, "documents").collect()
    encoded_docs = [(doc.doc_id, (doc.text or "").encode()) for doc in docs]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded_docs
    ]
    rows = queries.shard_placement(spark, messy_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {
        queries.NUM_SHARDS
    }


def test_mixture_plan_allocates_full_budget(spark, messy_dir):
    rows = queries.mixture_plan(spark, messy_dir).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_pipeline_applies_every_stage_and_resumes_from_checkpoints(
    spark, messy_dir, tmp_path, monkeypatch
):
    input_dir = tmp_path / "tables"
    work_dir = tmp_path / "work"
    docs = add_extra_columns(
        queries.read(spark, messy_dir, "documents"), "toxic", "size"
    )
    docs.write.parquet(str(input_dir / "documents.parquet"))
    for name in ("labels.parquet", "benchmark.parquet"):
        (input_dir / name).write_bytes((Path(messy_dir) / name).read_bytes())

    result = corpus_pipeline.run(spark, str(input_dir), str(work_dir)).collect()
    stage_dfs = [spark.read.parquet(str(path)) for path in sorted(work_dir.iterdir())]
    assert [df.columns for df in stage_dfs[:-1]] == [docs.columns] * 4
    assert stage_dfs[-1].columns == [*docs.columns, "shard", "slot"]
    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = (
        to_multiset(df.select("doc_id", "text")) for df in [docs, *stage_dfs]
    )
    assert raw > non_toxic > deduplicated > decontaminated
    assert len({text for _, text in deduplicated}) == deduplicated.total()
    assert set(mixed) <= set(decontaminated) and set(mixed.values()) == {1, 2}
    assert sharded == mixed == to_multiset(row[:2] for row in result)
    assert_extra_columns_preserved(result)

    non_callable_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", non_callable_stages)
    corpus_pipeline.main([str(input_dir), str(work_dir), str(tmp_path / "shards")])
    assert (
        to_multiset(
            spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text")
        )
        == sharded
    )
