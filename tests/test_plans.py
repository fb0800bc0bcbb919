"""Query plan tests for scan counts, column pruning, predicate pushdown and shuffles."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from desklens.plans import etl
from desklens.plans.backfill import DailyBackfill
from desklens.plans.dashboard import Dashboard
from desklens.queries import (
    analysis,
    changes,
    customers,
    dashboard,
    estimates,
    performance,
    sla,
    volume,
)
from desklens.queries.inputs import TICKETS, table_path
from desklens.sources import parquet


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def extract_file_scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line]


def extract_pushed_filters(plan: str) -> str:
    return " ".join(re.findall(r"PushedFilters: \[(.*)\], ReadSchema", plan))


def test_etl_scans_raw_tickets_twice_and_description_once(
    spark, small_dir, tmp_path, plan_of, monkeypatch
):
    plans, write_table = {}, parquet.write_table

    def record_plan_and_write(df, path):
        plans[path] = plan_of(df)
        write_table(df, path)

    monkeypatch.setattr(parquet, "write_table", record_plan_and_write)
    etl.run_etl(spark, table_path(small_dir, TICKETS), str(tmp_path))
    raw_scans = [
        scan
        for plan in plans.values()
        for scan in extract_file_scans(plan)
        if TICKETS in scan
    ]
    assert ["description" in scan for scan in raw_scans] == [False, True]
    assert (
        "Exchange hashpartitioning" not in plans[f"{tmp_path}/{etl.PROCESSED_TICKETS}"]
    )


@pytest.mark.parametrize(
    "query",
    [
        analysis.analysis_report,
        analysis.breach_rate_by_priority,
        dashboard.dashboard_refresh,
        dashboard.kpi_cube,
        performance.satisfaction_and_breaches_by_category,
        sla.breach_rate_change,
        sla.sla_limit_what_if,
        volume.weekday_hour_load,
        estimates.approx_active_customers,
    ],
)
def test_reports_scan_tickets_once_with_column_pruning(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    (scan,) = [scan for scan in extract_file_scans(plan) if "_tickets" in scan]
    assert "description" not in scan and "ticket_id" not in scan
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_filters_are_pushed_down(spark, small_dir, tmp_path, plan_of):
    assert "IsNull(resolution_date)" in extract_pushed_filters(
        plan_of(sla.backlog_aging(spark, small_dir))
    )
    etl.write_processed_tickets(spark, table_path(small_dir, TICKETS), str(tmp_path))
    detail_df = Dashboard(spark, f"{tmp_path}/{etl.PROCESSED_TICKETS}").detail_rows(
        ["High", None]
    )
    assert (
        extract_pushed_filters(plan_of(detail_df))
        == "Or(EqualTo(priority,High),IsNull(priority))"
    )


def test_upsert_does_not_shuffle_large_target_table(
    spark, small_dir, as_if_large, plan_of
):
    plan = plan_of(changes.ticket_upsert(spark, small_dir))
    assert "Bucketed: true" in plan
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["_other_ticket_id"]
    assert spark.catalog.listTables() == []


def test_backfill_commit_pushes_down_date_range(
    spark, small_dir, tmp_path, plan_of, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        DailyBackfill, "_write", lambda _, df, _days: plans.append(plan_of(df))
    )
    DailyBackfill(spark, str(tmp_path)).run(table_path(small_dir, TICKETS), max_days=3)
    assert "LessThanOrEqual(creation_date" in extract_pushed_filters(*plans)


@pytest.mark.parametrize(
    "query",
    [
        performance.slowest_tickets,
        customers.top_breached_customers,
        estimates.review_sample,
    ],
)
def test_top_n_queries_apply_limit_before_shuffle(spark, small_dir, plan_of, query):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(query(spark, small_dir)))


def test_only_single_medium_sized_file_is_repartitioned(
    spark, tmp_path, plan_of, monkeypatch
):
    numbers = pa.table({"number": np.random.default_rng(0).random(200_000)})
    pq.write_table(numbers, tmp_path / "middling.parquet")
    pq.write_table(numbers[:10], tmp_path / "tiny.parquet")

    def is_shuffled(path) -> bool:
        return "Exchange" in plan_of(parquet.read_parallelized(spark, str(path)))

    repartitioned_df = parquet.read_parallelized(spark, f"{tmp_path}/middling.parquet")
    assert (
        repartitioned_df.toArrow().sort_by("number").equals(numbers.sort_by("number"))
    )
    assert ("Exchange" in plan_of(repartitioned_df)) == (
        spark.sparkContext.defaultParallelism > 1
    )
    assert not is_shuffled(tmp_path / "tiny.parquet")
    assert not is_shuffled(tmp_path)
    monkeypatch.setattr(parquet, "_ROW_GROUP_BYTES", 1 << 20)
    assert not is_shuffled(tmp_path / "middling.parquet")
