"""Compare each query that has a SQL equivalent with the result of running that SQL in DuckDB."""

from operator import attrgetter

import pytest

from desklens.queries import (
    changes,
    customers,
    dashboard,
    etl,
    intake,
    links,
    performance,
    sla,
    streams,
    volume,
)
from tests.compare import assert_matches_sql
from tests.statements import SQL_BY_QUERY

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=attrgetter("__name__")
)

SIZE_AWARE_QUERIES = [
    etl.ticket_etl,
    etl.daily_backfill_restart,
    changes.ticket_upsert,
    changes.incremental_processed_tickets,
    changes.ticket_status_history,
    changes.status_transitions,
    changes.daily_status_counts,
    changes.feed_audit,
    dashboard.dashboard_session,
    intake.ticket_validation,
    sla.open_ticket_watchlist,
    sla.plan_sla_compliance,
    sla.business_hours_sla,
    performance.resolution_percentiles,
    volume.local_hour_pattern,
    customers.customer_scorecard,
    customers.customer_concentration,
    customers.customer_breach_streaks,
    customers.customer_peak_open_tickets,
    customers.repeat_contacts,
    customers.double_submissions,
    customers.account_tree_rollup,
    links.incident_clusters,
    links.duplicate_chain_masters,
    streams.stream_dashboard_kpis,
    streams.stream_pickup_times,
]


@parametrize_queries
def test_matches_sql_on_sample_data(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), SQL_BY_QUERY[query], small_dir)


@parametrize_queries
def test_matches_sql_on_edge_case_data(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), SQL_BY_QUERY[query], empty_dir)


@pytest.mark.parametrize("query", SIZE_AWARE_QUERIES, ids=attrgetter("__name__"))
def test_matches_sql_on_large_data_code_paths(spark, awkward_dir, as_if_large, query):
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)
