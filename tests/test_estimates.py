"""Check that approximate queries match exact results within their documented error bounds."""

import math
from datetime import timedelta

import pandas as pd
import pytest

from desklens.functions.sla import BREACHED
from desklens.operators.estimates import heavy_hitter_customers
from desklens.queries import estimates
from desklens.queries.inputs import read_enriched_tickets
from tests.builders import frame, collect_sorted_rows, make_ticket


@pytest.fixture(scope="module", params=["awkward", "sf0.1"])
def data_dir(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


@pytest.fixture(scope="module")
def exact(spark, data_dir) -> pd.DataFrame:
    return (
        read_enriched_tickets(spark, data_dir).drop("description").toArrow().to_pandas()
    )


def test_active_customers(spark, data_dir, exact):
    valid_pdf = exact.dropna(subset=["customer_id", "creation_date"])
    customers_by_day = (
        valid_pdf.groupby(valid_pdf.creation_date.dt.date)
        .customer_id.agg(list)
        .to_dict()
    )
    estimated = collect_sorted_rows(estimates.approx_active_customers(spark, data_dir))
    assert [row[:2] for row in estimated] == [
        (day, len(ids)) for day, ids in customers_by_day.items()
    ]
    for day, _ticket_count, *counts in estimated:
        for count, window_days in zip(counts, (1, 30), strict=True):
            active_ids = set().union(
                *(
                    customers_by_day.get(day - timedelta(lag), ())
                    for lag in range(window_days)
                )
            )
            assert count == pytest.approx(len(active_ids), rel=0.05, abs=2)


def test_resolution_percentiles(spark, data_dir, exact):
    group_cols = ["issue_category", "priority"]
    null_label = "(none)"
    resolved_pdf = exact.dropna(subset="resolution_time_hours").fillna(
        dict.fromkeys(group_cols, null_label)
    )
    hours_by_group = (
        resolved_pdf.groupby(group_cols).resolution_time_hours.agg(sorted).to_dict()
    )
    estimated = collect_sorted_rows(
        estimates.approx_resolution_percentiles(spark, data_dir).fillna(null_label)
    )
    assert [row[:3] for row in estimated] == [
        (*key, len(hours)) for key, hours in hours_by_group.items()
    ]
    for category, priority, count, *percentiles in estimated:
        assert percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = math.ceil((quantile + 0.005) * count)
            assert value in hours_by_group[category, priority][min_rank - 1 : max_rank]


def test_heavy_hitter_customers(spark, data_dir, exact):
    exact_counts = exact.customer_id.value_counts()
    estimated = collect_sorted_rows(estimates.approx_heavy_customers(spark, data_dir))
    assert {row[0] for row in estimated} >= set(
        exact_counts.index[exact_counts >= 0.01 * exact_counts.sum()]
    )
    for customer_id, ticket_count, total_tickets in estimated:
        assert total_tickets == exact_counts.sum()
        assert exact_counts[customer_id] >= 0.005 * total_tickets
        assert ticket_count == pytest.approx(
            exact_counts[customer_id], abs=0.0025 * total_tickets
        )


def test_detects_heavy_hitter_in_long_tail_distribution(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    customers = (
        [""] * 1000 + ["LIGHT"] * 499 + [f"C-{number}" for number in range(98_501)]
    )
    tickets_df = frame(
        spark,
        [
            make_ticket(f"T-{n}", customer_id=customer)
            for n, customer in enumerate(customers)
        ],
    )
    estimated = collect_sorted_rows(
        heavy_hitter_customers(tickets_df.repartition(5, "ticket_id"))
    )
    assert estimated == [("", pytest.approx(1000, abs=250), 100_000)]


def test_dashboard_preview(spark, data_dir, exact):
    is_breached = exact.dropna(subset="customer_id").sla_status == BREACHED
    preview = estimates.approx_dashboard_preview(spark, data_dir).first()
    assert preview.sample_rows == pytest.approx(
        len(is_breached) / 10, abs=1.5 * len(is_breached) ** 0.5
    )
    assert preview.estimated_tickets == 10 * preview.sample_rows
    assert preview.margin == pytest.approx(250 / preview.sample_rows**0.5)
    assert preview.breach_rate == pytest.approx(
        100 * is_breached.mean(), abs=preview.margin
    )


def test_estimates_handle_empty_input(spark, empty_dir):
    assert (
        collect_sorted_rows(estimates.approx_active_customers(spark, empty_dir)) == []
    )
    assert (
        collect_sorted_rows(estimates.approx_resolution_percentiles(spark, empty_dir))
        == []
    )
    assert collect_sorted_rows(estimates.approx_heavy_customers(spark, empty_dir)) == []
    assert collect_sorted_rows(
        estimates.approx_dashboard_preview(spark, empty_dir)
    ) == [(0, 0, None, None)]
