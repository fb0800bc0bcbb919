"""Larger inputs scale out to more tasks rather than larger ones, with unchanged results."""

import pytest
from pyspark.sql import GroupedData
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from desklens import schema, settings
from desklens.models import routing
from desklens.operators import changes, contacts, customers, graphs, ordered
from desklens.operators.ordered import OrderedGroups
from desklens.plans.backfill import DailyBackfill
from desklens.queries.dashboard import dashboard_session
from desklens.sources import parquet
from desklens.sources.sized import measure_size
from tests.builders import (
    timestamp_at,
    make_change,
    frame,
    collect_sorted_rows,
    make_ticket,
    write_parquet_file,
    write_tables,
)

NUM_TICKETS = 3_000
ROWS_PER_TASK = 200


@pytest.fixture
def small_tasks(configure):
    configure(settings.TASK_ROWS, ROWS_PER_TASK)
    configure(settings.MIN_SLICE_ROWS, 50)


def name(index: int) -> str:
    return f"T-{index:04d}"


def most_in_a_task(rows) -> int:
    partition_ids = (
        rows.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts().max()


@pytest.mark.parametrize("copies", [0, NUM_TICKETS])
def test_routing_limits_rows_per_task(spark, either_size, small_tasks, copies):
    labels = [(name(i), ("Billing", "Storage")[i % 2]) for i in range(NUM_TICKETS)]
    rows = [
        make_ticket(key, issue_category=label, description=f"Our {label}")
        for key, label in labels
    ]
    tickets = frame(spark, rows + [rows[1]] * copies)
    routed = routing.route_tickets(tickets, routing.fit_router(tickets))
    assert collect_sorted_rows(routed, "ticket_id", "predicted_category") == labels
    assert most_in_a_task(routed) <= ROWS_PER_TASK


@pytest.fixture
def windowed(small_tasks, monkeypatch):
    """Capture the DataFrames passed to window functions, preserving their partitioning."""
    window_inputs = []
    original_with_columns = OrderedGroups.with_columns

    def spy(groups, **functions):
        window_inputs.append(groups.rows)
        return original_with_columns(groups, **functions)

    monkeypatch.setattr(OrderedGroups, "with_columns", spy)
    return window_inputs


def test_pagination_limits_rows_per_task(spark, tmp_path, windowed):
    data_dir = write_tables(
        tmp_path,
        support_tickets=[make_ticket(name(i)) for i in range(NUM_TICKETS)],
        priority_selections=[
            {"selection_id": 1},
            {"selection_id": 2, "priorities": ["High"]},
        ],
    )
    pages = dashboard_session(spark, data_dir)
    assert collect_sorted_rows(
        pages, "selection_id", "page", "first_ticket_id", "last_ticket_id"
    ) == [
        (selection_id, page + 1, name(page * 1000), name(page * 1000 + 999))
        for selection_id in (1, 2)
        for page in range(NUM_TICKETS // 1000)
    ]
    assert most_in_a_task(*windowed) <= 3 * ROWS_PER_TASK


def make_hourly_tickets(open_minutes: int) -> list[dict]:
    """Build tickets for a single customer, created one hour apart."""
    return [
        make_ticket(
            name(hour),
            creation_date=timestamp_at(hours=hour),
            resolution_date=timestamp_at(hours=hour, minutes=open_minutes),
        )
        for hour in range(NUM_TICKETS)
    ]


def test_repeat_contacts_limits_sorted_rows_per_task(spark, windowed):
    result = contacts.repeat_contacts(
        frame(spark, make_hourly_tickets(open_minutes=50))
    )
    assert collect_sorted_rows(
        result, "ticket_id", "previous_ticket_id", "gap_seconds"
    ) == [(name(i), name(i - 1), 600) for i in range(1, NUM_TICKETS)]
    assert most_in_a_task(*windowed) <= 3 * ROWS_PER_TASK


def record_results(monkeypatch, target_class: type, method_name: str) -> list:
    results = []
    original = getattr(target_class, method_name)

    def spy(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(target_class, method_name, spy)
    return results


@pytest.fixture
def deduplicated(spark, small_tasks, monkeypatch):
    """Capture the DataFrames returned by ``distinct``, preserving their partitioning."""
    return record_results(monkeypatch, type(spark.range(0)), "distinct")


def test_repeat_contacts_limits_rows_per_task_when_deduplicating(
    spark, windowed, deduplicated
):
    rows = make_hourly_tickets(open_minutes=50)
    result = contacts.repeat_contacts(frame(spark, rows + [rows[1]] * NUM_TICKETS))
    assert collect_sorted_rows(
        result, "ticket_id", "previous_ticket_id", "gap_seconds"
    ) == [(name(i), name(i - 1), 600) for i in range(1, NUM_TICKETS)]
    assert max(map(most_in_a_task, windowed + deduplicated)) <= 3 * ROWS_PER_TASK


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "overall"])
@pytest.mark.parametrize(
    "copied", [None, NUM_TICKETS - 1], ids=["first row", "last row"]
)
def test_skewed_duplicates_are_removed_before_repartitioning(
    spark, monkeypatch, deduplicated, keys, copied
):
    repartitioned = record_results(monkeypatch, ordered, "spread")
    row_id = col("id")
    time = when(row_id < NUM_TICKETS, nullif(row_id, lit(0))).otherwise(copied)
    df = spark.range(2 * NUM_TICKETS).select(
        when(time > 999, 1).alias("key"), time.alias("time")
    )
    numbered = OrderedGroups.of(df, keys, ["time"]).with_columns(
        number=ordered.row_number()
    )
    assert sorted(collect_sorted_rows(numbered.rows.fillna(0), "time", "number")) == [
        (time, time - 999 if keys and time > 999 else time + 1)
        for time in range(NUM_TICKETS)
    ]
    assert max(map(most_in_a_task, repartitioned + deduplicated)) <= 3 * ROWS_PER_TASK


@pytest.fixture
def broadcast_joins(capsys):
    def count_broadcast_joins(rows) -> int:
        rows.explain()
        return capsys.readouterr().out.count("BroadcastHashJoin")

    return count_broadcast_joins


@pytest.mark.parametrize(("days_per_commit", "expected"), [(3, [1]), (1, [0, 0, 0])])
def test_backfill_commits_share_broadcast_budget(
    spark, tmp_path, configure, broadcast_joins, monkeypatch, days_per_commit, expected
):
    rows = [
        make_ticket(
            f"T-{day}-{i}",
            customer_id=f"CUST-{i}",
            creation_date=timestamp_at(days=day),
        )
        for day in range(3)
        for i in range(100)
    ]
    # The budget allows broadcasting the totals for 100 customers once, but not three times.
    configure(settings.JOIN_TABLE_BYTES, 8_000)
    broadcast_counts = []
    original_write = DailyBackfill._write

    def spy(backfill, processed, days):
        broadcast_counts.append(broadcast_joins(processed))
        original_write(backfill, processed, days)

    monkeypatch.setattr(DailyBackfill, "_write", spy)
    backfill = DailyBackfill(spark, f"{tmp_path}/store")
    backfill.run(
        write_parquet_file(tmp_path / "export.parquet", rows),
        days_per_commit=days_per_commit,
    )
    assert collect_sorted_rows(backfill.read(), "total_tickets") == [(3,)] * len(rows)
    assert broadcast_counts == expected


@pytest.mark.parametrize("copies", [0, 500])
def test_peak_open_tickets_limits_sorted_rows_per_task(spark, windowed, copies):
    rows = make_hourly_tickets(open_minutes=150)
    peaks = customers.peak_open_tickets(frame(spark, rows + [rows[1]] * copies))
    assert collect_sorted_rows(peaks) == [
        ("CUST-001", NUM_TICKETS, 3, timestamp_at(hours=2))
    ]
    assert most_in_a_task(*windowed) <= 3 * ROWS_PER_TASK


def test_peak_open_tickets_limits_aggregated_rows_per_task(
    spark, small_tasks, monkeypatch
):
    aggregated = record_results(monkeypatch, GroupedData, "agg")
    unresolved = [
        make_ticket(name(hour), creation_date=timestamp_at(hours=hour))
        for hour in range(NUM_TICKETS)
    ]
    other_customers = [f"OTHER-{i:04d}" for i in range(NUM_TICKETS)]
    rows = unresolved + [
        make_ticket(f"T-{customer}", customer_id=customer)
        for customer in other_customers
    ]
    assert collect_sorted_rows(customers.peak_open_tickets(frame(spark, rows))) == [
        ("CUST-001", NUM_TICKETS, NUM_TICKETS, timestamp_at(hours=NUM_TICKETS - 1)),
        *((customer, 1, 1, timestamp_at()) for customer in other_customers),
    ]
    assert max(map(most_in_a_task, aggregated)) <= 3 * ROWS_PER_TASK


def test_daily_status_counts_limits_sorted_rows_per_task(spark, windowed):
    export = frame(spark, [make_ticket(name(i)) for i in range(NUM_TICKETS)])
    close_events = [
        make_change(i, name(i), timestamp_at(days=i % 2), status="Closed")
        for i in range(NUM_TICKETS)
    ]
    counts = changes.daily_status_counts(
        export, frame(spark, close_events, schema.TICKET_UPDATE)
    )
    assert collect_sorted_rows(counts) == [
        (timestamp_at().date(), "Closed", NUM_TICKETS // 2),
        (timestamp_at().date(), "New", NUM_TICKETS // 2),
        (timestamp_at(days=1).date(), "Closed", NUM_TICKETS),
    ]
    assert most_in_a_task(*windowed) <= 2 * ROWS_PER_TASK


@pytest.mark.parametrize("copies", [2, 500])
def test_daily_status_counts_deduplicates_without_hashing_every_row(
    spark, windowed, deduplicated, copies
):
    export = [make_ticket(name(i)) for i in range(NUM_TICKETS)]
    feed = [
        make_change(
            i, name(0), timestamp_at(seconds=i), status=("Open", "Closed")[i % 2]
        )
        for i in range(300)
    ]
    feed.append(make_change(300, name(1), timestamp_at(days=1), "delete"))
    counts = changes.daily_status_counts(
        frame(spark, export + export[:3] * copies),
        frame(spark, feed * 2 + feed[-2:] * copies, schema.TICKET_UPDATE),
    )
    assert collect_sorted_rows(counts) == [
        (timestamp_at().date(), "Closed", 1),
        (timestamp_at().date(), "New", NUM_TICKETS - 1),
        (timestamp_at(days=1).date(), "Closed", 1),
        (timestamp_at(days=1).date(), "New", NUM_TICKETS - 2),
    ]
    assert sum(df.count() for df in deduplicated) <= ROWS_PER_TASK
    assert most_in_a_task(*windowed) <= 3 * ROWS_PER_TASK


@pytest.mark.parametrize("walk", ["chains", "subtrees"])
def test_pointer_jumps_in_graph_pass_share_broadcast_budget(
    spark, configure, broadcast_joins, monkeypatch, walk
):
    edges = spark.range(8).select(
        col("id").alias("node"), (col("id") + 1).alias("target")
    )
    # The budget allows broadcasting the state of a pass once, but not once per pointer jump.
    configure(settings.JOIN_TABLE_BYTES, 6 * measure_size(edges).bytes)
    broadcast_counts = []
    original_write_table = parquet.write_table

    def spy(rows, path):
        broadcast_counts.append(broadcast_joins(rows))
        original_write_table(rows, path)

    monkeypatch.setattr(parquet, "write_table", spy)
    if walk == "chains":
        assert collect_sorted_rows(graphs.find_roots(edges)) == [
            (node, 8, 8 - node) for node in range(8)
        ]
    else:
        nodes = edges.toDF("node", "parent").withColumn("size", lit(1))
        assert collect_sorted_rows(graphs.subtree_sums(nodes, ["size"])) == [
            (n, n + 1) for n in range(8)
        ]
    assert set(broadcast_counts) == {0}


def test_audit_feed_limits_sorted_rows_per_task(spark, windowed):
    export = frame(spark, [make_ticket(name(i)) for i in range(1, NUM_TICKETS)])
    updates = [
        make_change(i, name(i), timestamp_at(days=1)) for i in range(NUM_TICKETS)
    ]
    violations = changes.audit_feed(export, frame(spark, updates, schema.TICKET_UPDATE))
    assert collect_sorted_rows(violations) == [
        (0, "missing_insert", name(0), timestamp_at(days=1), None)
    ]
    assert most_in_a_task(*windowed) <= 2 * ROWS_PER_TASK


@pytest.mark.parametrize("copies", [2, 500])
def test_audit_feed_deduplicates_without_hashing_every_row(
    spark, windowed, deduplicated, copies
):
    export = [make_ticket(name(i)) for i in range(1, NUM_TICKETS)]
    feed = [make_change(i, name(0), timestamp_at(seconds=i // 2)) for i in range(300)]
    feed.append(make_change(300, name(1), timestamp_at(), "insert"))
    violations = changes.audit_feed(
        frame(spark, export + export[:1] * copies),
        frame(spark, feed * 2 + feed[-2:] * copies, schema.TICKET_UPDATE),
    )
    assert collect_sorted_rows(
        violations, "update_id", "rule", "previous_update_id"
    ) == [
        (0, "missing_insert", None),
        *((i, "same_time", i - 1) for i in range(1, 300, 2)),
        (300, "insert_of_existing", None),
    ]
    assert sum(df.count() for df in deduplicated) <= ROWS_PER_TASK
    assert most_in_a_task(*windowed) <= 3 * ROWS_PER_TASK
