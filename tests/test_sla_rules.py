"""Test the SLA rules on ten tickets against hand-calculated results."""

from datetime import UTC, datetime
from zoneinfo import available_timezones

import pytest
from pyspark.sql.functions import col, count, lit

from desklens import schema
from desklens.functions import clock
from desklens.functions.sla import BREACHED, UNKNOWN, WITHIN
from desklens.operators import compliance, filters, marts, summaries
from desklens.operators.enrich import customer_metrics, enrich_tickets, process_tickets
from desklens.operators.satisfaction import satisfaction_and_breaches_by_category
from desklens.sources.synthetic import tickets_from_rows
from tests.builders import frame, collect_sorted_rows, make_ticket


def january_timestamp(*day_and_time: int) -> datetime:
    return datetime(2024, 1, *day_and_time, tzinfo=UTC)


TICKETS = [
    (
        "T01",
        "C1",
        "Billing",
        "Critical",
        "Resolved",
        january_timestamp(7),
        january_timestamp(7, 4),
        5,
    ),
    (
        "T02",
        "C1",
        "Billing",
        "Critical",
        "Closed",
        january_timestamp(7),
        january_timestamp(7, 4, 0, 1),
        3,
    ),
    ("T03", "C2", "Security", "High", "New", january_timestamp(7, 13, 30), None, None),
    (
        "T04",
        None,
        "Billing",
        "Low",
        "Resolved",
        january_timestamp(8),
        january_timestamp(10),
        2,
    ),
    (
        "T05",
        "C2",
        "Security",
        "Medium",
        "Resolved",
        january_timestamp(8),
        january_timestamp(9, 0, 0, 0, 900_000),
        4,
    ),
    ("T06", "C3", "Billing", None, "New", january_timestamp(8, 23, 59, 59), None, None),
    (
        "T07",
        "C3",
        "Storage",
        "critical",
        "Escalated",
        january_timestamp(9, 5),
        None,
        None,
    ),
    (
        "T08",
        "C4",
        "Storage",
        "Low",
        "Closed",
        january_timestamp(9, 10),
        january_timestamp(9, 8, 30),
        1,
    ),
    (
        "T09",
        "C4",
        None,
        "High",
        "Closed",
        january_timestamp(9, 10),
        january_timestamp(9, 18),
        2,
    ),
    (
        "T10",
        "C4",
        "Security",
        "Low",
        "Escalated",
        january_timestamp(10, 12),
        None,
        None,
    ),
]
JUST_OVER_FOUR_HOURS = pytest.approx(4 + 0.5 / 3600)


@pytest.fixture(scope="module")
def raw(spark):
    return tickets_from_rows(spark, [(*row, "Something is wrong.") for row in TICKETS])


@pytest.fixture(scope="module")
def processed(raw):
    return process_tickets(raw)


def test_enrichment_adds_resolution_hours_calendar_fields_and_sla_status(raw):
    columns = [
        "ticket_id",
        "resolution_time_hours",
        "creation_hour",
        "creation_day",
        "sla_status",
    ]
    assert collect_sorted_rows(enrich_tickets(raw), *columns) == [
        ("T01", 4, 0, 1, WITHIN),  # exactly at the SLA limit
        ("T02", 14401 / 3600, 0, 1, BREACHED),
        ("T03", None, 13, 1, BREACHED),  # unresolved
        ("T04", 48, 0, 2, WITHIN),
        ("T05", 24, 0, 2, WITHIN),  # fractional seconds are truncated
        ("T06", None, 23, 2, UNKNOWN),
        ("T07", None, 5, 3, UNKNOWN),  # priority is case-sensitive
        ("T08", -1.5, 10, 3, WITHIN),  # resolved before it was created
        ("T09", 8, 10, 3, WITHIN),
        ("T10", None, 12, 4, BREACHED),
    ]


def test_enrichment_accepts_custom_sla_limits(raw):
    breached_df = filters.breached(enrich_tickets(raw, {"Medium": 23, "critical": 1}))
    assert collect_sorted_rows(breached_df, "ticket_id") == [("T05",), ("T07",)]


def test_customer_metrics_include_null_customer_id(raw):
    assert collect_sorted_rows(customer_metrics(enrich_tickets(raw))) == [
        (None, 1, 2.0, 0),
        ("C1", 2, 4.0, 1),
        ("C2", 2, 4.0, 1),
        ("C3", 2, None, 0),
        ("C4", 3, 1.5, 1),
    ]


def test_processing_drops_tickets_without_a_customer(processed):
    assert processed.schema.simpleString() == schema.PROCESSED_TICKET.simpleString()
    assert collect_sorted_rows(summaries.headline_figures(processed)) == [
        (9, pytest.approx((38.5 + 1 / 3600) / 5), pytest.approx(100 / 3), 3.0)
    ]


def test_daily_and_category_marts(raw):
    assert collect_sorted_rows(marts.daily_metrics(enrich_tickets(raw))) == [
        ("2024-01-07", 3, JUST_OVER_FOUR_HOURS, 4.0, 2),
        ("2024-01-08", 2, 24.0, 4.0, 0),
        ("2024-01-09", 3, 3.25, 1.5, 0),
        ("2024-01-10", 1, None, None, 1),
    ]
    assert collect_sorted_rows(marts.category_metrics(enrich_tickets(raw))) == [
        (None, 1, 8.0, 2.0, 0),
        ("Billing", 3, JUST_OVER_FOUR_HOURS, 4.0, 1),
        ("Security", 3, 24.0, 4.0, 2),
        ("Storage", 2, -1.5, 1.0, 0),
    ]


def test_customer_breach_total_is_added_once_per_ticket(processed):
    expected = [(None, 1), ("Billing", 2), ("Security", 3), ("Storage", 1)]
    report_df = satisfaction_and_breaches_by_category(processed)
    assert (
        collect_sorted_rows(report_df, "issue_category", "customer_breach_sum")
        == expected
    )
    assert (
        collect_sorted_rows(processed.groupBy("issue_category").sum("sla_breaches"))
        == expected
    )


def test_pivot_keeps_priorities_without_an_sla(processed):
    assert collect_sorted_rows(summaries.sla_pivot(processed)) == [
        (None, 0, 0),
        ("Critical", 1, 1),
        ("High", 1, 1),
        ("Low", 1, 1),
        ("Medium", 1, 0),
        ("critical", 0, 0),
    ]


def test_whole_hours_are_truncated_toward_zero(raw):
    assert collect_sorted_rows(summaries.avg_whole_hours_by_priority(raw)) == [
        ("Critical", 4),
        ("High", 8),
        ("Low", (48 - 1) / 2),
        ("Medium", 24),
    ]


def test_empty_groups_and_null_labels_are_excluded_by_default(processed):
    assert summaries.avg_resolution_by_priority(processed).count() == 4
    assert summaries.avg_resolution_by_priority(processed, keep_empty=True).count() == 6
    counts = summaries.value_counts(processed, "issue_category").collect()
    assert counts == [("Billing", 3), ("Security", 3), ("Storage", 2)]


@pytest.mark.parametrize(
    ("selection", "kept"),
    [
        (None, 10),
        ([], 10),
        (["Critical"], 2),
        ([None], 1),
        (["High", None], 3),
        (["Blocker"], 0),
    ],
)
def test_priority_filter(raw, selection, kept):
    assert filters.filter_by_priority(raw, selection).count() == kept


def test_business_hours_use_customer_time_zone(spark):
    # Friday 16:00 to Monday 10:00 in New York, spanning the start of daylight saving time.
    friday = datetime(2024, 3, 8, 21, tzinfo=UTC)
    monday = datetime(2024, 3, 11, 14, tzinfo=UTC)
    zones = {"C1": "America/New_York", "C2": "america/new_york"}
    weekend_dates = {"creation_date": friday, "resolution_date": monday}
    tickets = [
        make_ticket(customer, customer_id=customer, **weekend_dates)
        for customer in zones
    ]
    accounts = [
        {"customer_id": customer, "time_zone": zone} for customer, zone in zones.items()
    ]
    sla_df = compliance.business_hours_sla(
        frame(spark, tickets), frame(spark, accounts, schema.CUSTOMER_ACCOUNT)
    )
    assert collect_sorted_rows(sla_df) == [
        ("C1", "America/New_York", 2 * 3600, WITHIN),
        ("C2", "UTC", 5 * 3600, WITHIN),
    ]


def test_accepts_all_iana_time_zones(spark):
    zone_names = available_timezones()
    zones_df = frame(
        spark, [{"time_zone": name} for name in zone_names], schema.CUSTOMER_ACCOUNT
    )
    zones_df = zones_df.select(clock.zone_or_utc("time_zone").alias("zone"))
    count_df = zones_df.agg(
        count(clock.to_local_time(lit(january_timestamp(7)), col("zone")))
    )
    assert collect_sorted_rows(count_df) == [(len(zone_names),)]
