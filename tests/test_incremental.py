"""Stored tables reach the same state regardless of feed batching, order, replays or failures."""

import json
from itertools import islice
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error
from pyspark.sql.types import LongType, StringType, StructType

from desklens import schema, settings
from desklens.operators.changes import (
    audit_feed,
    apply_change_feed,
    daily_status_counts,
)
from desklens.operators.enrich import process_tickets
from desklens.plans import incremental
from desklens.queries import changes
from desklens.queries.inputs import FEED, read_raw_tickets, table
from desklens.sources import bucketed, files
from desklens.sources.journal import Journal
from desklens.sources.keyed_table import KeyedTable
from desklens.sources.parquet import TableError
from tests.builders import (
    timestamp_at,
    make_change,
    frame,
    collect_sorted_rows,
    make_ticket,
)
from tests.compare import assert_matches_sql
from tests.faults import INJECTED_FAILURE_MESSAGE, stopping_at

KEY_VALUE_SCHEMA = StructType(schema.columns(key=StringType(), value=LongType()))


def make_change_feed_df(spark, *rows):
    return frame(spark, rows, schema.TICKET_UPDATE)


def make_key_value_df(spark, values):
    return frame(
        spark,
        [{"key": key, "value": value} for key, value in values.items()],
        KEY_VALUE_SCHEMA,
    )


@pytest.mark.parametrize("buckets", [0, 4])
def test_merges_are_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path, request, buckets
):
    if buckets:
        request.getfixturevalue("as_if_large")
    tickets = incremental.CurrentTickets(spark, f"{tmp_path}/tickets")
    processed = incremental.CurrentProcessedTickets(spark, f"{tmp_path}/processed")
    mart = incremental.CurrentDailyMetrics(spark, f"{tmp_path}/mart")
    feed = table(spark, awkward_dir, FEED)
    for target in (tickets, processed, mart):
        for batch_id in (2, 0, 2, 1):
            target.initialize(read_raw_tickets(spark, awkward_dir), buckets)
            target.merge(feed.where(col("update_id") % 3 == batch_id))
            if batch_id == 0:
                target.compact()

    assert_matches_sql(tickets.read(), changes.CURRENT_TICKETS_SQL, awkward_dir)
    assert_matches_sql(mart.read(), changes.CURRENT_DAILY_METRICS_SQL, awkward_dir)
    assert collect_sorted_rows(processed.read()) == collect_sorted_rows(
        process_tickets(tickets.read())
    )


def test_bucketing_is_opt_in_regardless_of_table_size(
    spark, small_dir, tmp_path, configure, monkeypatch
):
    configure(settings.JOIN_TABLE_BYTES, 0)
    monkeypatch.delattr(bucketed, "_table_name")
    tickets = incremental.CurrentTickets(spark, str(tmp_path))
    tickets.initialize(read_raw_tickets(spark, small_dir))
    tickets.merge(table(spark, small_dir, FEED))
    assert_matches_sql(tickets.read(), changes.CURRENT_TICKETS_SQL, small_dir)


def test_processed_tickets_are_read_in_single_scan_after_daily_merges(
    spark, small_dir, tmp_path, capsys
):
    export = read_raw_tickets(spark, small_dir)
    applied_changes = make_change_feed_df(spark)
    processed = incremental.CurrentProcessedTickets(spark, str(tmp_path))
    processed.initialize(export)
    for batch in islice(
        incremental.split_feed_into_batches(table(spark, small_dir, FEED)), 5
    ):
        processed.merge(batch)
        applied_changes = applied_changes.union(batch)
    assert collect_sorted_rows(processed.read()) == collect_sorted_rows(
        process_tickets(apply_change_feed(export, applied_changes))
    )
    processed.read().explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_late_stale_update_does_not_restore_deleted_ticket(spark, tmp_path):
    tickets = incremental.CurrentTickets(spark, str(tmp_path))
    tickets.initialize(frame(spark, [make_ticket("T-1")]))
    tickets.merge(
        make_change_feed_df(
            spark, make_change(1, "T-1", timestamp_at(hours=2), "delete")
        )
    )
    tickets.compact()
    tickets.merge(
        make_change_feed_df(spark, make_change(2, "T-1", timestamp_at(hours=1)))
    )
    assert collect_sorted_rows(tickets.read()) == []
    tickets.merge(
        make_change_feed_df(
            spark, make_change(3, "T-1", timestamp_at(hours=2), priority=None)
        )
    )
    assert collect_sorted_rows(tickets.read(), "ticket_id", "priority") == [
        ("T-1", None)
    ]


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    tickets = incremental.CurrentTickets(spark, f"{tmp_path}/tickets")
    tickets.initialize(frame(spark, [make_ticket("T-1")]))
    make_change_feed_df(
        spark, make_change(1, "T-1", timestamp_at(hours=1), status="Closed")
    ).write.parquet(f"{tmp_path}/feed")
    feed = spark.read.parquet(f"{tmp_path}/feed")
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        tickets.merge(
            feed.withColumn(
                "description", raise_error(INJECTED_FAILURE_MESSAGE).cast("string")
            )
        )
    assert collect_sorted_rows(tickets.read(), "status") == [("New",)]
    tickets.merge(feed)
    assert collect_sorted_rows(tickets.read(), "status") == [("Closed",)]


def test_merge_before_initialize_raises(spark, tmp_path):
    with pytest.raises(TableError, match="export"):
        incremental.CurrentTickets(spark, str(tmp_path)).merge(
            make_change_feed_df(spark)
        )


def test_mart_rewrites_only_affected_days_and_recovers_from_failure(spark, tmp_path):
    mart = incremental.CurrentDailyMetrics(spark, str(tmp_path))
    mart.initialize(
        frame(
            spark,
            [
                make_ticket(f"T-{n}", creation_date=timestamp_at(days=n))
                for n in range(3)
            ],
        )
    )
    date_change = make_change_feed_df(
        spark,
        make_change(1, "T-0", timestamp_at(days=5), creation_date=timestamp_at(days=1)),
    )
    with stopping_at(KeyedTable, "accumulate"):
        mart.merge(date_change)
    mart.merge(date_change)

    assert collect_sorted_rows(mart.read(), "date", "total_tickets") == [
        ("2024-01-09", 2),
        ("2024-01-10", 1),
    ]
    assert collect_sorted_rows(mart.table.read_commit(1), "date") == [
        (timestamp_at(days=1).date(),)
    ]
    assert collect_sorted_rows(mart.table.read_commit(2)) == []


def test_reassigned_ticket_updates_totals_for_both_customers(spark, tmp_path):
    customer_by_ticket = {"T-1": "A", "T-2": "A", "T-3": "B", "T-4": "C"}
    processed = incremental.CurrentProcessedTickets(spark, str(tmp_path))
    processed.initialize(
        frame(
            spark,
            [make_ticket(t, customer_id=c) for t, c in customer_by_ticket.items()],
        )
    )
    processed.merge(
        make_change_feed_df(
            spark, make_change(1, "T-2", timestamp_at(hours=1), customer_id="B")
        )
    )
    totals = collect_sorted_rows(
        processed.read(), "ticket_id", "customer_id", "total_tickets"
    )
    assert totals == [
        ("T-1", "A", 1),
        ("T-2", "B", 2),
        ("T-3", "B", 2),
        ("T-4", "C", 1),
    ]


def test_status_counts_start_from_export_and_end_on_last_feed_day(spark):
    export = frame(
        spark,
        [
            *[make_ticket("T-1", status="Closed")] * 2,
            make_ticket("T-2"),
            make_ticket("T-3"),
        ],
    )
    feed = make_change_feed_df(
        spark,
        make_change(1, "T-4", timestamp_at(days=1), "insert"),
        make_change(2, "T-2", timestamp_at(days=2), status="Closed"),
        make_change(3, "T-3", timestamp_at(days=2), "delete"),
        make_change(
            4, "T-4", timestamp_at(days=4), description="Only the text changes."
        ),
    )
    counts_by_day = {1: (1, 3), 2: (2, 1), 3: (2, 1), 4: (2, 1)}
    assert collect_sorted_rows(daily_status_counts(export, feed)) == [
        (timestamp_at(days=day).date(), status, count)
        for day in counts_by_day
        for status, count in zip(["Closed", "New"], counts_by_day[day], strict=True)
    ]


def test_last_day_status_counts_match_current_tickets(spark, small_dir):
    daily = collect_sorted_rows(changes.daily_status_counts(spark, small_dir))
    current = collect_sorted_rows(
        changes.ticket_upsert(spark, small_dir).groupBy("status").count()
    )
    assert [row[1:] for row in daily if row[0] == daily[-1][0]] == current


def test_audit_feed_reports_every_rule_violation(spark):
    feed = make_change_feed_df(
        spark,
        *[make_change(1, "T-1", timestamp_at(hours=1), "insert")] * 2,
        make_change(2, "T-1", timestamp_at(hours=2), "delete"),
        make_change(3, "T-1", timestamp_at(hours=2)),
        make_change(4, "T-2", timestamp_at(hours=1), "delete"),
        make_change(5, "T-2", timestamp_at(hours=2), "insert"),
        make_change(
            6, "T-2", timestamp_at(hours=3), "Update", received_at=timestamp_at()
        ),
    )
    violations = audit_feed(frame(spark, [make_ticket("T-1")] * 2), feed)
    assert collect_sorted_rows(
        violations, "update_id", "rule", "previous_update_id"
    ) == [
        (1, "insert_of_existing", None),
        (3, "after_delete", 2),
        (3, "same_time", 2),
        (4, "missing_insert", None),
        (6, "received_early", 5),
        (6, "unknown_type", 5),
    ]


def test_feed_batches_contain_each_change_exactly_once(spark):
    arrival_times = [
        timestamp_at(microseconds=-1),
        timestamp_at(),
        timestamp_at(days=1, microseconds=-1),
        timestamp_at(days=9),
    ]
    feed = make_change_feed_df(
        spark,
        *(
            make_change(i, "T-1", timestamp)
            for i, timestamp in enumerate(arrival_times)
        ),
    )
    batches = [
        collect_sorted_rows(batch, "update_id")
        for batch in incremental.split_feed_into_batches(feed)
    ]
    assert batches == [[(0,)], [(1,), (2,)], [(3,)]]


def test_keyed_table_matches_dict_semantics(spark, tmp_path, either_size):
    rng, expected = Random(3), {}
    keyed_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], merge_every=2
    )
    assert collect_sorted_rows(keyed_table.read()) == []
    for commit in range(8):
        batch = {
            key: rng.choice([None, commit]) for key in rng.sample([None, *"abcde"], 4)
        }
        keyed_table.upsert(
            make_key_value_df(spark, batch), remove=col("value").isNull()
        )
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        assert collect_sorted_rows(keyed_table.read()) == collect_sorted_rows(
            make_key_value_df(spark, expected)
        )

    lookup = {key: expected.get(key) for key in (None, "a", "b", "z")}
    matched = keyed_table.read_matching(make_key_value_df(spark, lookup).select("key"))
    assert collect_sorted_rows(matched) == collect_sorted_rows(
        make_key_value_df(spark, lookup).dropna(subset="value")
    )
    keyed_table.compact()
    assert collect_sorted_rows(keyed_table.read()) == collect_sorted_rows(
        make_key_value_df(spark, expected)
    )
    assert len(keyed_table.obsolete_folders()) == len(list(tmp_path.glob("0*"))) - 1


def test_obsolete_folders_add_no_file_operations_to_commit(
    spark, tmp_path, monkeypatch
):
    def count_file_operations(num_commits: int) -> int:
        path = tmp_path / str(num_commits)
        KeyedTable(spark, str(path), KEY_VALUE_SCHEMA, ["key"]).upsert(
            make_key_value_df(spark, {"a": 1})
        )
        # Simulate the folders and layout records left by this many commits and a compaction.
        (path / f"{0:010d}-{0:010d}").rename(path / f"{0:010d}-{num_commits:010d}")
        for commit in range(1, num_commits + 1):
            (path / f"{commit:010d}-{commit:010d}").mkdir()
            (path / "_layouts" / f"{commit}.json").write_text(
                json.dumps([[[0, commit]], 0])
            )
        keyed_table = KeyedTable(spark, str(path), KEY_VALUE_SCHEMA, ["key"])
        assert keyed_table.commits == num_commits + 1

        accessed_paths = []
        original_resolve = files._resolve
        with monkeypatch.context() as patch:
            patch.setattr(
                files,
                "_resolve",
                lambda s, p: accessed_paths.append(p) or original_resolve(s, p),
            )
            keyed_table.accumulate(
                make_key_value_df(spark, {"a": 2}), F.sum("value").alias("value")
            )
            assert collect_sorted_rows(keyed_table.read()) == [("a", 3)]
        assert not [
            p
            for p in accessed_paths
            if "*" in p or p in (str(path), f"{path}/_layouts")
        ]
        return len(accessed_paths)

    assert count_file_operations(3_000) == count_file_operations(10)


def test_incomplete_commit_is_ignored(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    keyed_table.upsert(make_key_value_df(spark, {"a": 1}))
    with stopping_at(Journal, "append"):
        keyed_table.upsert(make_key_value_df(spark, {"a": 2, "b": 2}))
    assert collect_sorted_rows(keyed_table.read()) == [("a", 1)]
    keyed_table.upsert(make_key_value_df(spark, {"c": 3}))
    assert collect_sorted_rows(keyed_table.read()) == [("a", 1), ("c", 3)]


def test_running_total_resets_after_key_is_deleted(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for increments in ({None: 1, "a": 5, "b": 1}, {None: 2, "a": 5}, {"a": 4}):
        total = F.sum("value").alias("value")
        keyed_table.accumulate(
            make_key_value_df(spark, increments), total, remove=col("value") >= 10
        )
    assert collect_sorted_rows(keyed_table.read()) == [(None, 3), ("a", 4), ("b", 1)]
