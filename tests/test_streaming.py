"""Test that streaming jobs match batch results regardless of micro-batch boundaries or restarts."""

import pytest

from desklens import schema
from desklens.queries import customers, streams
from desklens.queries.inputs import FEED, TICKETS, read_raw_tickets, table, table_path
from desklens.sources.keyed_table import KeyedTable
from desklens.sources.parquet import TABLE_SCHEMAS, read_stream
from desklens.streaming import alerts, feed, tickets
from tests.builders import (
    timestamp_at,
    make_change,
    frame,
    collect_sorted_rows,
    make_ticket,
    write_parquet_file,
)
from tests.compare import assert_matches_sql
from tests.faults import stopping_at

TABLE_JOBS = {
    tickets.DailyMetrics: (TICKETS, streams.DATED_METRICS_SQL),
    tickets.CustomerMetrics: (TICKETS, customers.CUSTOMER_METRICS_SQL),
    tickets.SlidingVolume: (TICKETS, streams.SLIDING_VOLUME_SQL),
    tickets.ContactSessions: (TICKETS, streams.CONTACT_SESSIONS_SQL),
    feed.LatestTickets: (FEED, streams.LATEST_TICKETS_SQL),
    feed.DashboardFigures: (FEED, streams.CURRENT_FIGURES_SQL),
    feed.PickupTimes: (FEED, streams.PICKUP_TIMES_SQL),
    feed.FeedFreshness: (FEED, streams.FEED_FRESHNESS_SQL),
    alerts.BreachAlerts: (FEED, streams.BREACH_ALERTS_SQL),
}


def stream_one_file_per_batch(spark, data_dir, name):
    return read_stream(
        spark, table_path(data_dir, name), TABLE_SCHEMAS[name], files_per_batch=1
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to a new input file and restarts a job to process it."""

    def append_and_restart(job_type, *rows):
        input_schema = schema.TICKET_UPDATE if "update_id" in rows[0] else schema.TICKET
        file_index = len(list(tmp_path.glob("input/*")))
        write_parquet_file(
            tmp_path / "input" / f"{file_index}.parquet", rows, input_schema
        )
        job = job_type(spark, f"{tmp_path}/job")
        return job.catch_up(read_stream(spark, f"{tmp_path}/input", input_schema))

    return append_and_restart


@pytest.mark.parametrize("job_type", TABLE_JOBS)
def test_processes_exactly_once_with_failures_before_and_after_commit(
    spark, awkward_dir, tmp_path, job_type
):
    table_name, reference_sql = TABLE_JOBS[job_type]

    def run_job():
        job = job_type(spark, str(tmp_path))
        if isinstance(job, feed.DashboardFigures):
            job.initialize(read_raw_tickets(spark, awkward_dir))
        return job.catch_up(stream_one_file_per_batch(spark, awkward_dir, table_name))

    with stopping_at(KeyedTable, "upsert", call=2):
        run_job()
    with stopping_at(KeyedTable, "upsert", call=1, after=True):
        run_job()
    assert_matches_sql(run_job(), reference_sql, awkward_dir)


def test_enriched_tickets_are_appended_once_when_a_batch_is_replayed(deliver, tmp_path):
    deliver(tickets.EnrichedTickets, make_ticket("T-1"), make_ticket("T-1"))
    # Simulate a crash between writing the output and committing the batch to the checkpoint.
    for commit_file in (tmp_path / "job" / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    output_df = deliver(tickets.EnrichedTickets, make_ticket("T-2", customer_id=None))
    assert collect_sorted_rows(output_df, "ticket_id") == [("T-1",), ("T-1",), ("T-2",)]


def test_late_ticket_merges_two_sessions(deliver):
    first = make_ticket("T-1")
    last = make_ticket("T-3", creation_date=timestamp_at(minutes=60))
    assert deliver(tickets.ContactSessions, first, last).count() == 2
    merged_df = deliver(
        tickets.ContactSessions,
        make_ticket("T-2", creation_date=timestamp_at(minutes=30)),
        first,
    )
    assert collect_sorted_rows(merged_df) == [
        ("CUST-001", timestamp_at(), timestamp_at(minutes=60), 3)
    ]


def test_alert_fires_on_event_time_and_is_retracted_by_late_change(deliver):
    def ingest_and_get_alerts(*changes):
        return collect_sorted_rows(
            deliver(alerts.BreachAlerts, *changes), "ticket_id", "due_at"
        )

    assert (
        ingest_and_get_alerts(
            make_change(1, "T-1", timestamp_at(), "insert"),
            make_change(2, "T-9", timestamp_at(hours=8)),
        )
        == []
    )
    assert ingest_and_get_alerts(
        make_change(3, "T-9", timestamp_at(hours=8, seconds=1))
    ) == [("T-1", timestamp_at(hours=8))]
    late_resolution = make_change(
        4, "T-1", timestamp_at(hours=7), resolution_date=timestamp_at(hours=7)
    )
    assert ingest_and_get_alerts(
        late_resolution, make_change(5, "T-2", timestamp_at(), "insert")
    ) == [("T-2", timestamp_at(hours=8))]


def test_late_insert_updates_pickup_time(deliver):
    def ingest_and_get_pickups(*changes):
        return collect_sorted_rows(
            deliver(feed.PickupTimes, *changes), "opened_at", "wait_seconds"
        )

    in_progress_updates = [
        make_change(hours, "T-1", timestamp_at(hours=hours), status="In Progress")
        for hours in (1, 31)
    ]
    assert ingest_and_get_pickups(
        *in_progress_updates, make_change(3, "T-1", timestamp_at(hours=7), "insert")
    ) == [(timestamp_at(hours=7), 24 * 3600)]
    assert ingest_and_get_pickups(
        make_change(4, "T-1", timestamp_at(hours=6), "insert")
    ) == [(timestamp_at(hours=6), None)]
    assert ingest_and_get_pickups(make_change(5, "T-1", timestamp_at(), "insert")) == [
        (timestamp_at(), 3600)
    ]


def test_dashboard_kpis_reflect_priority_changes_and_deletes(spark, deliver, tmp_path):
    def ingest_and_get_counts(*changes):
        return collect_sorted_rows(
            deliver(feed.DashboardFigures, *changes), "priority", "total_tickets"
        )

    snapshot_df = frame(spark, [make_ticket("T-1"), make_ticket("T-2")])
    feed.DashboardFigures(spark, f"{tmp_path}/job").initialize(snapshot_df)
    assert ingest_and_get_counts(
        make_change(1, "T-1", timestamp_at(hours=1), priority="Low")
    ) == [("High", 1), ("Low", 1)]
    with stopping_at(KeyedTable, "accumulate"):
        ingest_and_get_counts(make_change(2, "T-2", timestamp_at(hours=3), "delete"))
    assert ingest_and_get_counts(make_change(3, "T-2", timestamp_at(hours=2))) == [
        ("Low", 1)
    ]


def test_each_change_is_routed_once_to_main_or_late_output(
    spark, awkward_dir, tmp_path
):
    job = feed.FeedFreshness(spark, str(tmp_path))
    with stopping_at(KeyedTable, "upsert", call=2):
        job.catch_up(stream_one_file_per_batch(spark, awkward_dir, FEED))
    job.catch_up(stream_one_file_per_batch(spark, awkward_dir, FEED))

    changes_df = table(spark, awkward_dir, FEED).distinct()
    is_late = "unix_seconds(received_at) - unix_seconds(updated_at) > 3600"
    for output_name, condition in [("main", f"not {is_late}"), ("late", is_late)]:
        output_df = spark.read.parquet(f"{tmp_path}/{output_name}")
        assert collect_sorted_rows(
            output_df, *changes_df.columns
        ) == collect_sorted_rows(changes_df.where(condition))


def test_job_uses_rocksdb_state_store_without_changing_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    job = tickets.DailyMetrics(spark, f"{tmp_path}/job")
    write_parquet_file(tmp_path / "input" / "first.parquet", [make_ticket("T-1")])
    query = job.start(
        read_stream(spark, f"{tmp_path}/input", schema.TICKET), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(job.read(), "total_tickets") == [(1,)]
        assert (
            "rocksdbPutCount" in query.recentProgress[0].stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf
