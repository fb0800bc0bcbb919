"""Test queries on a small synthetic help desk dataset against hand-calculated results."""

from datetime import date

import pytest

from desklens.functions.sla import BREACHED, UNKNOWN, WITHIN
from desklens.queries.catalog import available_queries
from tests.builders import (
    timestamp_at,
    make_change,
    collect_sorted_rows,
    make_ticket,
    write_tables,
)

# Day 0 is a Monday. T-1 is resolved exactly at its SLA limit, and T-2 is duplicated in the export.
MON_0 = timestamp_at()
MON_9 = timestamp_at(hours=9)
TUE_23 = timestamp_at(days=1, hours=23)
WED_10 = timestamp_at(days=2, hours=10)
NEXT_MON_10 = timestamp_at(days=7, hours=10)
TICKETS = [
    (
        "T-1",
        "C1",
        "Billing",
        "High",
        "Closed",
        MON_9,
        timestamp_at(hours=17),
        5,
        "ERR-1000 and ERR-1000",
    ),
    (
        "T-2",
        "C1",
        "Billing",
        "High",
        "Resolved",
        MON_9,
        timestamp_at(hours=19),
        1,
        "ERR-1000, ERR-2000",
    ),
    (
        "T-2",
        "C1",
        "Billing",
        "High",
        "Resolved",
        MON_9,
        timestamp_at(hours=19),
        1,
        "ERR-1000, ERR-2000",
    ),
    (
        "T-3",
        "C2",
        "Billing",
        "Low",
        "Closed",
        TUE_23,
        timestamp_at(days=2, minutes=30),
        4,
        "xERR-1000",
    ),
    ("T-4", "C2", "Storage", "High", "New", WED_10, None, None, None),
    ("T-5", "C1", "Storage", "Low", "In Progress", NEXT_MON_10, None, None, ""),
    (
        "T-6",
        None,
        "Storage",
        "High",
        "Resolved",
        MON_0,
        timestamp_at(hours=2),
        3,
        "ERR-2000",
    ),
    ("T-10", "C3", None, None, "Closed", None, MON_0, 9, "é"),
]
ACCOUNTS = [
    ("C1", "One", "premium", "Asia/Kolkata"),
    ("C2", "Two", "basic", "Nowhere"),
    ("C4", "Four", "premium", None),
]
POLICIES = [
    (1, "premium", "High", 9, timestamp_at(days=-10)),
    (2, "premium", "High", 1, timestamp_at(days=5)),
    (3, "basic", "Low", 1, TUE_23),
    (4, "premium", "Medium", 24, timestamp_at(days=-10)),
]
STORAGE = {"issue_category": "Storage"}
RESOLVED_UPDATE = make_change(
    2,
    "T-4",
    timestamp_at(days=8, hours=2),
    status="Resolved",
    resolution_date=timestamp_at(hours=3),
)
CHANGE_FEED = [
    make_change(1, "T-4", timestamp_at(days=8), status="In Progress"),
    *[RESOLVED_UPDATE | STORAGE] * 2,
    make_change(3, "T-7", timestamp_at(days=8), "insert"),
    make_change(
        4, "T-7", timestamp_at(days=8, hours=4), status="In Progress", **STORAGE
    ),
    make_change(
        5,
        "T-7",
        timestamp_at(days=8, hours=5),
        status="Escalated",
        priority="Low",
        **STORAGE
    ),
    make_change(6, "T-1", timestamp_at(days=8), "delete"),
    make_change(8, "T-3", timestamp_at(days=8, hours=6), priority="Low"),
    make_change(7, "T-3", timestamp_at(days=8), status="Closed"),
]


def day(offset: int) -> date:
    return timestamp_at(days=offset).date()


CATEGORY_COUNTS = [("Billing", 4), ("Storage", 2), (None, 1)]
# Centered sums of squares and cross-products of Billing's resolution hours (x) and scores (y).
XX, XY, YY = 48.6875, -15.125, 12.75

EXPECTED_ORDERED = {
    "analysis_report": [
        ("avg_resolution", None, 7.375),
        ("avg_satisfaction", None, 4),
        ("sla_breach_rate", None, 400 / 7),
        ("total_tickets", None, 7),
        *(("avg_hours", *point) for point in [("High", 28 / 3), ("Low", 1.5)]),
        *(("breach_rate", *point) for point in [("High", 75), ("Low", 50), (None, 0)]),
        *(("breached_count", *point) for point in [("High", 3), ("Low", 1), (None, 0)]),
        *(("category_count", *point) for point in CATEGORY_COUNTS),
        *(
            ("hourly_count", *point)
            for point in [("9", 3), ("10", 2), ("23", 1), (None, 1)]
        ),
        *(("priority_count", *point) for point in [("High", 4), ("Low", 2), (None, 1)]),
        *(("top_category", *point) for point in CATEGORY_COUNTS),
        *(("within_count", *point) for point in [("High", 1), ("Low", 1), (None, 0)]),
    ],
    "top_categories": CATEGORY_COUNTS,
    "hourly_pattern": [(None, 1), (9, 3), (10, 2), (23, 1)],
    "sla_by_priority": [
        (None, UNKNOWN, 1, 1),
        ("High", BREACHED, 3, 2),
        ("High", WITHIN, 1, 3),
        ("Low", BREACHED, 1, 4),
        ("Low", WITHIN, 1, 5),
    ],
    "breach_rate_by_priority": [
        (None, 1, 0, 0, 0),
        ("High", 4, 1, 3, 75),
        ("Low", 2, 1, 1, 50),
    ],
    "avg_whole_hours_by_priority": [(None, None), ("High", 7.5), ("Low", 1)],
    "ticket_preview": [TICKETS[0], TICKETS[7], *TICKETS[1:7]],
}

EXPECTED_UNORDERED = {
    "count_by_category": [(None, 1), ("Billing", 4), ("Storage", 2)],
    "count_by_priority": [(None, 1), ("High", 4), ("Low", 2)],
    "category_ranking": [
        (None, 1, 1, None),
        ("Billing", 4, 3, 1),
        ("Storage", 2, 2, 2),
    ],
    "distinct_priorities": [(None,), ("High",), ("Low",)],
    "closure_funnel": [
        (None, 1, 1, 1, 0, 1, 0),
        ("Billing", 4, 4, 4, 4, 4, 4),
        ("Storage", 3, 1, 1, 1, 1, 1),
    ],
    "ticket_column_profile": [
        ("creation_date", 8, 1, 5, None, None),
        ("customer_id", 8, 1, 3, 0, 2),
        ("description", 8, 1, 6, 1, 21),
        ("issue_category", 8, 1, 2, 0, 7),
        ("priority", 8, 1, 2, 0, 4),
        ("resolution_date", 8, 2, 5, None, None),
        ("satisfaction_score", 8, 2, 5, None, None),
        ("status", 8, 0, 4, 0, 11),
        ("ticket_id", 8, 0, 7, 0, 4),
    ],
    "review_sample": [
        ("T-1", "Billing", "High", 2, 1),
        ("T-10", None, None, 1, 1),
        ("T-2", "Billing", "High", 2, 1),
        ("T-3", "Billing", "Low", 1, 1),
        ("T-6", "Storage", "High", 1, 1),
    ],
    "breached_tickets": [
        *[("T-2", "C1", "High", MON_9, 10, 8, 2)] * 2,
        ("T-4", "C2", "High", WED_10, None, 8, None),
        ("T-5", "C1", "Low", NEXT_MON_10, None, 48, None),
    ],
    "open_ticket_watchlist": [
        ("T-4", "C2", "High", timestamp_at(days=2, hours=18), -112 * 3600, True, 1),
        ("T-5", "C1", "Low", timestamp_at(days=9, hours=10), 48 * 3600, False, 1),
    ],
    "backlog_aging": [
        ("Storage", "High", 1, 1, WED_10),
        ("Storage", "Low", 0, 1, NEXT_MON_10),
    ],
    "daily_backlog": [
        ("High", day(0), 3, 3, 0),
        ("High", day(1), 0, 0, 0),
        ("High", day(2), 1, 0, 1),
        *(("High", day(offset), 0, 0, 1) for offset in range(3, 8)),
        ("Low", day(0), 0, 0, 0),
        ("Low", day(1), 1, 0, 1),
        ("Low", day(2), 0, 1, 0),
        *(("Low", day(offset), 0, 0, 0) for offset in range(3, 7)),
        ("Low", day(7), 1, 0, 1),
    ],
    "rolling_breach_rate": [
        ("Billing", day(0), 3, 2, 200 / 3),
        ("Billing", day(1), 4, 2, 50),
        ("Storage", day(0), 1, 0, 0),
        ("Storage", day(2), 2, 1, 50),
        ("Storage", day(7), 2, 2, 100),
    ],
    "sla_limit_what_if": [
        (1, "High", 9, 5, 3, 60),
        (2, "High", 1, 5, 5, 100),
        (3, "Low", 1, 2, 2, 100),
        (4, "Medium", 24, 0, 0, None),
    ],
    "plan_sla_compliance": [
        (None, None, None, None, 1, None, None),
        (None, "High", None, None, 1, None, None),
        ("basic", "High", None, None, 1, None, None),
        ("basic", "Low", 3, 1, 1, 1, 100),
        ("premium", "High", 1, 9, 3, 2, 200 / 3),
        ("premium", "Low", None, None, 1, None, None),
    ],
    "sla_attainment_curve": [
        ("High", 2, 1, 1, 20),
        ("High", 8, 1, 2, 40),
        ("High", 10, 2, 4, 80),
        ("Low", 2, 1, 1, 50),
    ],
    "sla_restatement": [
        ("Absent", BREACHED, 1),
        (BREACHED, BREACHED, 2),
        (BREACHED, WITHIN, 1),
        (UNKNOWN, UNKNOWN, 1),
        (WITHIN, "Absent", 1),
        (WITHIN, BREACHED, 1),
        (WITHIN, WITHIN, 1),
    ],
    "status_transitions": [
        ("Closed", "New", 1, 1, 6, 100),
        ("In Progress", "Escalated", 1, 1, 1, 50),
        ("In Progress", "Resolved", 1, 1, 2, 50),
        ("New", "In Progress", 1, 1, 4, 100),
    ],
    "reopen_escalation_rates": [
        ("Billing", 1, 0, 1, 0, 100),
        ("Storage", 2, 1, 0, 50, 0),
    ],
    "triage_corrections": [
        ("issue_category", "Billing", "Storage", 1, 100),
        ("priority", "High", "Low", 1, 100),
    ],
    "nightly_publish": [
        (None, 0, 1, None, None, 0),
        ("Billing", 2, 0, 10, 1, 2),
        ("Storage", 3, 1, 3, None, 2),
    ],
    "resolution_percentiles": [
        ("High", 4, 8, 10, 10, 10),
        ("Low", 1, 1.5, 1.5, 1.5, 1.5),
    ],
    "slowest_tickets": [
        ("Billing", "High", 1, "T-2", 10, 9),
        ("Billing", "High", 2, "T-1", 8, 9),
        ("Billing", "Low", 1, "T-3", 1.5, 1.5),
        ("Storage", "High", 1, "T-6", 2, 2),
    ],
    "satisfaction_by_sla_status": [
        (None, UNKNOWN, 1, 0, 0, 0, 0, 0, None),
        ("Billing", BREACHED, 2, 2, 0, 0, 0, 0, 0),
        ("Billing", WITHIN, 2, 0, 0, 0, 1, 1, 100),
        ("Storage", BREACHED, 2, 0, 0, 0, 0, 0, None),
    ],
    "satisfaction_delay_fit": [
        ("Billing", 4, XY / XX, 2.75 - 7.375 * XY / XX, XY / (XX * YY) ** 0.5),
        ("Storage", 1, None, None, None),
    ],
    "weekly_category_trend": [
        ("Billing", day(0), 4, 0, None, 400 / 6),
        ("Storage", day(0), 2, 0, None, 200 / 6),
        ("Storage", day(7), 1, 2, -50, 100),
    ],
    "local_hour_pattern": [
        ("Asia/Kolkata", 14, 3, 75),
        ("Asia/Kolkata", 15, 1, 25),
        *(("UTC", hour, 1, 100 / 3) for hour in (0, 10, 23)),
    ],
    "error_code_impact": [("ERR-1000", 2, 1, 1, MON_9), ("ERR-2000", 2, 1, 1, MON_0)],
    "customer_scorecard": [
        ("C1", True, "One", "premium", 4, 3, 7 / 3, 75, 75),
        ("C2", True, "Two", "basic", 2, 1, 4, 50, 50),
        ("C3", False, None, None, 1, 0, 9, 0, 0),
        ("C4", True, "Four", "premium", 0, 0, None, None, 75),
    ],
    "top_breached_customers": [("2024-01", 1, "C1", 3, 4), ("2024-01", 2, "C2", 1, 2)],
    "customer_concentration": [
        ("C1", 4, 1, 4, 400 / 7),
        ("C2", 2, 2, 6, 600 / 7),
        ("C3", 1, 3, 7, 100),
    ],
    "customer_cohorts": [(day(0), 0, 2, 100), (day(0), 1, 1, 50)],
}

# Large results are spot-checked: (total row count, filter condition, expected matching rows).
EXPECTED_SUBSETS = {
    "kpi_cube": (
        33,
        "rolled_up in (5, 7)",
        [
            (5, None, None, None, 1, None, 0, 9),
            (5, None, "High", None, 4, 28 / 3, 75, 7 / 3),
            (5, None, "Low", None, 2, 1.5, 50, 4),
            (7, None, None, None, 7, 7.375, 400 / 7, 4),
        ],
    ),
    "weekday_hour_load": (
        168,
        "tickets > 0 or breach_rate is not null",
        [
            (2, 9, 3, 28 / 3, 200 / 3),
            (2, 10, 1, None, 100),
            (3, 23, 1, 1.5, 0),
            (4, 10, 1, None, 100),
        ],
    ),
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    def to_records(columns, rows):
        return [dict(zip(columns, row, strict=True)) for row in rows]

    data_dir = write_tables(
        tmp_path_factory.mktemp("example"),
        support_tickets=to_records(make_ticket(""), TICKETS),
        ticket_updates=CHANGE_FEED,
        customer_accounts=to_records(
            ["customer_id", "account_name", "support_plan", "time_zone"], ACCOUNTS
        ),
        sla_policies=to_records(
            ["policy_id", "support_plan", "priority", "limit_hours", "valid_from"],
            POLICIES,
        ),
    )
    return lambda name: available_queries()[name](spark, data_dir)


def approx_rows(rows):
    return [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in rows
    ]


@pytest.mark.parametrize("name", EXPECTED_ORDERED)
def test_ordered_results(run, name):
    actual_rows = [tuple(row.values()) for row in run(name).toArrow().to_pylist()]
    assert actual_rows == approx_rows(EXPECTED_ORDERED[name])


@pytest.mark.parametrize("name", EXPECTED_UNORDERED)
def test_unordered_results(run, name):
    assert collect_sorted_rows(run(name)) == approx_rows(EXPECTED_UNORDERED[name])


@pytest.mark.parametrize("name", EXPECTED_SUBSETS)
def test_large_results_match_row_count_and_subset(run, name):
    expected_count, condition, expected_rows = EXPECTED_SUBSETS[name]
    assert run(name).count() == expected_count
    assert collect_sorted_rows(run(name).where(condition)) == approx_rows(expected_rows)
