"""Tests for the batch pipeline: output tables, validation and failure recovery."""

from datetime import timedelta
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from desklens import schema
from desklens.operators import marts
from desklens.operators.enrich import enrich_tickets, process_tickets
from desklens.operators.summaries import headline_figures
from desklens.plans import etl
from desklens.plans.backfill import DAYS_PER_COMMIT, UNDATED, DailyBackfill
from desklens.plans.dashboard import Dashboard, DashboardSession
from desklens.queries.inputs import TICKETS, table_path
from desklens.sources import parquet
from desklens.sources.parquet import TableError
from desklens.sources.synthetic import generate_tickets
from tests.builders import (
    START,
    timestamp_at,
    frame,
    collect_sorted_rows,
    make_ticket,
    write_parquet_file,
)
from tests.faults import get_parquet_mtimes, stopping_at


@pytest.fixture(scope="module")
def export(awkward_dir):
    return table_path(awkward_dir, TICKETS)


@pytest.fixture(scope="module")
def expected(spark, export):
    raw_df = parquet.read_tickets(spark, export)
    return {
        etl.PROCESSED_TICKETS: collect_sorted_rows(process_tickets(raw_df)),
        etl.DAILY_METRICS: collect_sorted_rows(
            marts.daily_metrics(enrich_tickets(raw_df))
        ),
        etl.CATEGORY_METRICS: collect_sorted_rows(
            marts.category_metrics(enrich_tickets(raw_df))
        ),
    }


def read_output_tables(spark, output_dir, table_names):
    return {
        name: collect_sorted_rows(spark.read.parquet(f"{output_dir}/{name}"))
        for name in table_names
    }


def test_etl_overwrites_all_output_tables(spark, export, expected, tmp_path):
    output_dir = f"{tmp_path}/output"
    etl.run_etl(
        spark,
        write_parquet_file(tmp_path / "older.parquet", [make_ticket("OLD-1")]),
        output_dir,
    )
    etl.run_etl(spark, export, output_dir)
    assert read_output_tables(spark, output_dir, expected) == expected


@pytest.mark.parametrize("write", [2, 4])
def test_rerun_recovers_from_interrupted_run(spark, export, expected, tmp_path, write):
    with stopping_at(parquet, "store", call=write):
        etl.run_all(spark, export, str(tmp_path))
    reconciliation_df = etl.run_all(spark, export, str(tmp_path)).where(
        col("dataset") != etl.RAW
    )
    assert (
        len(set(collect_sorted_rows(reconciliation_df, "tickets", "sla_breaches"))) == 1
    )
    assert read_output_tables(spark, tmp_path, expected) == expected


def test_jobs_reject_overlapping_input_and_output_paths(spark, tmp_path):
    input_path = write_parquet_file(
        tmp_path / etl.DAILY_METRICS / "export.parquet", [make_ticket("T-1")]
    )
    with pytest.raises(TableError, match="overlap"):
        etl.run_etl(spark, input_path, f"file://{tmp_path}")
    with pytest.raises(TableError, match="overlap"):
        etl.run_raw_load(spark, input_path, str(tmp_path))
    assert spark.read.parquet(input_path).count() == 1


def test_job_does_not_overwrite_non_table_paths(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    for non_table_path in (tmp_path, notes_path):
        with pytest.raises(TableError, match="not replaced"):
            etl.write_sample_tickets(spark, 1, 0, START, str(non_table_path))
    assert notes_path.read_text() == "keep me"


@pytest.mark.parametrize(
    ("spoil", "complaint"),
    [
        (lambda df: df.drop("status"), "status:string"),
        (
            lambda df: df.withColumn("satisfaction_score", lit("5")),
            "satisfaction_score:int",
        ),
        (lambda df: df.withColumn("agent", lit("A-1")), "agent"),
        (lambda df: df.replace("T-2", None), "without a ticket_id"),
    ],
)
def test_rejected_load_preserves_existing_data(spark, tmp_path, spoil, complaint):
    etl.store_raw(frame(spark, [make_ticket("T-1")]), str(tmp_path))
    with pytest.raises(TableError, match=complaint):
        etl.store_raw(
            spoil(frame(spark, [make_ticket("T-2"), make_ticket("T-3")])), str(tmp_path)
        )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)), "ticket_id") == [
        ("T-1",)
    ]


FILE_CORRUPTIONS = {
    "lacks priority": lambda table: table.drop_columns("priority"),
    "lacks creation_date": lambda table: table.drop_columns("creation_date"),
    "lacks satisfaction_score": lambda table: table.drop_columns("satisfaction_score"),
    "disagree on the type": lambda table: table.set_column(
        7, "satisfaction_score", [["5"]]
    ),
    "should not: agent": lambda table: table.append_column("agent", [["A-1"]]),
}


@pytest.mark.parametrize("name", ["first", "last"])
@pytest.mark.parametrize("complaint", FILE_CORRUPTIONS)
def test_schema_mismatch_in_one_file_fails_job_before_overwrite(
    spark, tmp_path, complaint, name
):
    export_dir = tmp_path / "export"
    target_path = f"{tmp_path}/output/{etl.PROCESSED_TICKETS}"
    frame(spark, [make_ticket("T-0")]).write.parquet(target_path)
    valid_table = pq.read_table(
        write_parquet_file(export_dir / "good.parquet", [make_ticket("T-1")])
    )
    pq.write_table(
        FILE_CORRUPTIONS[complaint](valid_table), export_dir / f"{name}.parquet"
    )

    with pytest.raises(TableError, match=complaint):
        etl.run_raw_load(spark, str(export_dir), target_path)
    if "agent" not in complaint:
        with pytest.raises(TableError, match=complaint):
            etl.run_etl(spark, str(export_dir), f"{tmp_path}/output")
    assert collect_sorted_rows(spark.read.parquet(target_path), "ticket_id") == [
        ("T-0",)
    ]


def test_nulls_and_extreme_values_are_not_treated_as_missing_columns(spark, tmp_path):
    scores = [2**31 - 2, 2**31 - 1]
    boundary_rows = [
        make_ticket(f"T-{score}", satisfaction_score=score) for score in scores
    ]
    write_parquet_file(tmp_path / "export" / "0.parquet", [{"ticket_id": "T-0"}])
    write_parquet_file(tmp_path / "export" / "1.parquet", boundary_rows)
    assert etl.run_raw_load(spark, f"{tmp_path}/export", f"{tmp_path}/raw").count() == 3


def test_timestamp_ntz_is_interpreted_as_utc(spark, tmp_path):
    ntz_timestamp = expr("timestamp_ntz '2024-01-08 23:00:00'")
    tickets_df = frame(spark, [make_ticket("T-1")]).withColumn(
        "creation_date", ntz_timestamp
    )
    tickets_df.write.parquet(f"{tmp_path}/export")
    loaded_df = etl.run_raw_load(spark, f"{tmp_path}/export", f"{tmp_path}/raw")
    assert collect_sorted_rows(loaded_df, "creation_date") == [
        (timestamp_at(hours=23),)
    ]
    output = etl.run_etl(spark, f"{tmp_path}/export", f"{tmp_path}/output")
    assert collect_sorted_rows(output.processed_tickets, "creation_date") == [
        (timestamp_at(hours=23),)
    ]


def test_dashboard_metrics_are_consistent_for_each_priority_filter(
    spark, export, tmp_path
):
    etl.write_processed_tickets(spark, export, str(tmp_path))
    with Dashboard(spark, f"{tmp_path}/{etl.PROCESSED_TICKETS}") as dashboard:
        all_priorities = [
            priority for (priority,) in collect_sorted_rows(dashboard.priorities())
        ]
        assert collect_sorted_rows(
            dashboard.series(all_priorities)
        ) == collect_sorted_rows(dashboard.series())
        for priority_filter in (["High", None], ["Blocker"]):
            expected_kpis = headline_figures(
                dashboard.detail_rows(priority_filter)
            ).first()
            assert dashboard.headline_figures(priority_filter).first() == expected_kpis
            overall_df = dashboard.series(priority_filter).where(col("label").isNull())
            assert (
                dict(collect_sorted_rows(overall_df, "series", "value"))
                == expected_kpis.asDict()
            )


@pytest.mark.parametrize("kind", [Dashboard, DashboardSession])
def test_refreshes_within_session_use_cached_table(spark, export, tmp_path, kind):
    etl.write_processed_tickets(spark, export, str(tmp_path))
    with kind(spark, f"{tmp_path}/{etl.PROCESSED_TICKETS}") as dashboard:
        assert collect_sorted_rows(dashboard.series())
        for parquet_file in get_parquet_mtimes(tmp_path):
            parquet_file.unlink()
        assert dashboard.headline_figures(["High"]).first().total_tickets > 0
        if kind is DashboardSession:
            assert all(
                collect_sorted_rows(df)
                for df in dashboard.serve(["Low", None], 2, page_size=5)
            )
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        dashboard.series().collect()


def test_pagination_returns_each_selected_row_once_in_order(spark, tmp_path):
    rows = [
        make_ticket("T-1"),
        *[make_ticket("T-10", priority=None)] * 6,
        make_ticket("T-2"),
        make_ticket("T-3"),
    ]
    export_path = write_parquet_file(
        tmp_path / "export.parquet", [make_ticket("T-11", priority="Low"), *rows[::-1]]
    )
    etl.write_processed_tickets(spark, export_path, f"{tmp_path}/output")
    with DashboardSession(
        spark, f"{tmp_path}/output/{etl.PROCESSED_TICKETS}"
    ) as session:
        pages = [
            session.page(["High", None], page_number, page_size=4)
            for page_number in range(1, 5)
        ]
        assert pages[0].columns == schema.PROCESSED_TICKET.names
        ids_by_page = [[row.ticket_id for row in page.collect()] for page in pages]
    assert ids_by_page == [
        [row["ticket_id"] for row in rows[n : n + 4]] for n in range(0, 16, 4)
    ]


def test_dashboard_raises_on_missing_or_invalid_table(spark, tmp_path):
    processed_rows = (
        process_tickets(frame(spark, [make_ticket("T-1")])).toArrow().to_pylist()
    )
    write_parquet_file(
        tmp_path / "unfinished" / "part.parquet",
        processed_rows,
        schema.PROCESSED_TICKET,
    )
    frame(spark, [make_ticket("T-1")]).write.parquet(f"{tmp_path}/raw")
    (tmp_path / "garbled").mkdir()
    (tmp_path / "garbled" / "_SUCCESS").touch()
    (tmp_path / "garbled" / "part.parquet").write_text(
        "made up for the test, and not Parquet"
    )
    for name in ("missing", "unfinished", "raw", "garbled"):
        with pytest.raises(TableError, match=name):
            Dashboard(spark, f"{tmp_path}/{name}")


def test_restarted_backfill_rewrites_only_incomplete_partitions(
    spark, export, expected, tmp_path
):
    backfill = DailyBackfill(spark, str(tmp_path))
    with stopping_at(DailyBackfill, "_record", call=2):
        backfill.run(export)
    completed_days = backfill.complete_days()
    mtimes_before = get_parquet_mtimes(tmp_path / "tickets")
    assert len(completed_days) == DAYS_PER_COMMIT
    assert {
        day for (day,) in collect_sorted_rows(backfill.read(), "date")
    } == completed_days

    written_days = DailyBackfill(spark, str(tmp_path)).run(export, days_per_commit=5)
    assert UNDATED in written_days and completed_days.isdisjoint(written_days)
    unchanged_files = (
        mtimes_before.items() & get_parquet_mtimes(tmp_path / "tickets").items()
    )
    assert {path.parent.name for path, _ in unchanged_files} == {
        f"date={day}" for day in completed_days
    }
    assert (
        collect_sorted_rows(backfill.read().drop("date"))
        == expected[etl.PROCESSED_TICKETS]
    )
    assert backfill.run(export) == []


def test_sample_tickets_are_valid_and_uniformly_distributed(spark, tmp_path):
    num_tickets = 100_500
    pdf = (
        etl.write_sample_tickets(spark, num_tickets, 7, START, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert list(pdf.columns) == schema.TICKET.names
    assert sorted(pdf.ticket_id) == sorted(
        f"TICK-{number:05d}" for number in range(num_tickets)
    )
    assert pdf.creation_date.between(timestamp_at(days=-30), START).all()
    is_finished = pdf.status.isin(schema.FINISHED_STATUSES)
    assert (pdf.resolution_date.notna() == is_finished).all()
    assert (pdf.satisfaction_score.notna() == is_finished).all()
    description_suffix = (
        pdf.issue_category.str.lower() + " issue - Priority: " + pdf.priority
    )
    assert (pdf.description == "Customer reported " + description_suffix).all()

    label_pairs = product(schema.CATEGORIES, schema.PRIORITIES)
    distribution_checks = [
        (pdf.customer_id, [f"CUST-{number:03d}" for number in range(1, 101)]),
        (pdf.status, schema.STATUSES),
        (pdf.satisfaction_score, range(1, 6)),
        ((pdf.resolution_date - pdf.creation_date) / timedelta(hours=1), range(1, 73)),
        (pdf.issue_category + pdf.priority, map("".join, label_pairs)),
    ]
    for values, expected_values in distribution_checks:
        counts = values.value_counts()
        assert set(counts.index) == set(expected_values)
        assert (counts - counts.mean()).abs().max() < 5 * counts.mean() ** 0.5


def test_sample_tickets_are_deterministic_for_a_given_seed(spark):
    baseline_rows = collect_sorted_rows(generate_tickets(spark, 50, 1, START))
    assert (
        collect_sorted_rows(generate_tickets(spark, 90, 1, START))[:50] == baseline_rows
    )
    assert collect_sorted_rows(generate_tickets(spark, 50, 2, START)) != baseline_rows
    assert collect_sorted_rows(generate_tickets(spark, 0, 1, START)) == []
