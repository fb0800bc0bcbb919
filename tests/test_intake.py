"""Tests for decoding, validating and cleaning tickets before the ETL."""

from collections import Counter
from datetime import UTC, datetime

from pyspark.sql.functions import explode, lit, sequence

from desklens import schema
from desklens.operators import quality
from desklens.operators.inbox import (
    BAD_VALUE,
    MALFORMED,
    NO_TICKET_ID,
    OK,
    decode_messages,
)
from desklens.plans import etl, intake
from desklens.queries.inputs import TICKETS, table_path
from desklens.sources.parquet import read_tickets
from tests.builders import START, frame, collect_sorted_rows, make_ticket

# Synthetic test payloads, most of them intentionally invalid.
PAYLOADS_BY_STATUS = {
    OK: [
        '{"ticket_id": "T"}',
        ' \n{"ticket_id": "", "priority": null}\t',
        '{"ticket_id": "T", "Priority": 3, "corrupt": [{"a": 1, "a": 2}]}',
        '{"ticket_id": "T", "ticket_id": "U"}',
        '{"ticket\\u005fid": "T"}',
        '{"ticket_id": "T", "satisfaction_score": -2147483648}',
        '{"ticket_id": "T", "creation_date": "2024-02-29T23:59:59.9-00:30"}',
    ],
    MALFORMED: [
        None,
        "",
        "null",
        '"T"',
        '[{"ticket_id": "T"}]',
        '{"ticket_id": "T"',
        '{"ticket_id": "T",}',
        '{"ticket_id": "T", "description": {"a": 1, "a": }}',
        "{'ticket_id': 'T'}",
        '{"ticket_id": "T"} {}',
        '{"ticket_id": "T"}}',
        '{"ticket_id": "T"}]',
        '{"ticket_id": "T"}, "more": {}',
        '{"ticket_id": "T", "extra": NaN}',
        '{"ticket_id": "T", "satisfaction_score": 03}',
        '{"ticket_id": "T", "description": "two\nlines"}',
    ],
    NO_TICKET_ID: [
        "{}",
        '{"Ticket_Id": "T"}',
        '{"description": {"a": 1, "a": 2}}',
        '{"description": {"a": 1, "a": 2}, "ticket_id": null}',
        '{"ticket_id": null, "satisfaction_score": "high"}',
    ],
    BAD_VALUE: [
        '{"ticket_id": 7}',
        '{"ticket_id": {"a": 1, "a": 2}}',
        '{"ticket_id": "T", "description": {"a": 1, "a": 2}}',
        '{"description": [{"a": 1, "a": 2}], "ticket_id": "T"}',
        '{"ticket_id": "T", "status": false}',
        '{"ticket_id": "T", "description": ["help"]}',
        '{"ticket_id": "T", "satisfaction_score": "3"}',
        '{"ticket_id": "T", "satisfaction_score": 3.0}',
        '{"ticket_id": "T", "satisfaction_score": 3e0}',
        '{"ticket_id": "T", "satisfaction_score": 2147483648}',
        '{"ticket_id": "T", "creation_date": 1700000000}',
        '{"ticket_id": "T", "creation_date": "2023-02-29T09:30:00Z"}',
        '{"ticket_id": "T", "creation_date": "2024-02-05T24:00:00Z"}',
        '{"ticket_id": "T", "creation_date": "2024-02-05T09:30:00"}',
        '{"ticket_id": "T", "creation_date": "2024-02-05 09:30:00Z"}',
        '{"ticket_id": "T", "creation_date": "2024-02-05T09:30:00Z\\n"}',
        '{"ticket_id": "T", "resolution_date": "2024-02-05T09:30:00.1234567Z"}',
    ],
}


def decode_payloads(spark, payloads):
    messages = [
        {"message_id": message_id, "received_at": START, "payload": payload}
        for message_id, payload in enumerate(payloads)
    ]
    return decode_messages(frame(spark, messages, schema.INBOX_MESSAGE))


def test_decode_assigns_expected_status(spark):
    expected = {
        payload: status
        for status, payloads in PAYLOADS_BY_STATUS.items()
        for payload in payloads
    }
    assert (
        dict(
            collect_sorted_rows(decode_payloads(spark, expected), "payload", "verdict")
        )
        == expected
    )


def test_values_are_decoded_but_not_cleaned(spark):
    payload = (
        '{"description": "caf\\u00e9 \\ud83d\\ude00", "priority": " low", "ticket_id": "T",'
        ' "creation_date": "2024-02-05T09:30:00.25+01:00", "satisfaction_score": 9}'
    )
    created_at = datetime(2024, 2, 5, 8, 30, 0, 250_000, tzinfo=UTC)
    assert collect_sorted_rows(
        decode_payloads(spark, [payload]), *schema.TICKET.names
    ) == [("T", None, None, " low", None, created_at, None, 9, "café \U0001f600")]


def test_inbox_ingestion_is_idempotent(spark, awkward_dir, tmp_path):
    inbox_path = table_path(awkward_dir, "ticket_inbox")
    raw_path = tmp_path / "a"
    quarantine_path = tmp_path / "b"
    intake.ingest_inbox(spark, inbox_path, str(raw_path), str(quarantine_path))
    decoded = intake.ingest_inbox(
        spark, inbox_path, str(raw_path), str(quarantine_path)
    )

    accepted = decoded.where(decoded.verdict == OK)
    assert collect_sorted_rows(
        read_tickets(spark, str(raw_path))
    ) == collect_sorted_rows(accepted, *schema.TICKET.names)
    messages = spark.read.parquet(inbox_path).distinct()
    rejected = decoded.where(decoded.verdict != OK).join(messages, "message_id")
    columns = ["message_id", "payload", "verdict"]
    assert collect_sorted_rows(
        spark.read.parquet(str(quarantine_path)), *columns
    ) == collect_sorted_rows(rejected, *columns)


def test_valid_and_quarantined_rows_reconcile_with_input(spark, awkward_dir, tmp_path):
    paths = (
        table_path(awkward_dir, TICKETS),
        f"{tmp_path}/valid",
        f"{tmp_path}/quarantine",
    )
    violations = collect_sorted_rows(
        intake.validate_tickets(spark, *paths), "ticket_id", "rule"
    )
    input_rows, valid, quarantined = (
        collect_sorted_rows(read_tickets(spark, path)) for path in paths
    )
    assert Counter(valid + quarantined) == Counter(input_rows)
    invalid_ids = {
        ticket_id for ticket_id, rule in violations if rule != quality.REPEATED
    }
    assert [row[0] for row in valid] == sorted(
        {row[0] for row in input_rows} - invalid_ids
    )


def test_all_duplicates_are_quarantined_at_high_volume(spark):
    copy_index = explode(sequence(lit(1), lit(250_001)))
    duplicates = (
        frame(spark, [make_ticket("T-1")]).withColumn("copy", copy_index).drop("copy")
    )
    valid = quality.get_valid_tickets(duplicates)
    assert collect_sorted_rows(valid, "ticket_id") == [("T-1",)]
    quarantined = (
        quality.get_quarantined_rows(duplicates, valid)
        .groupBy("copies", "broken_rules")
        .count()
    )
    assert collect_sorted_rows(quarantined) == [(250_001, [quality.REPEATED], 250_000)]


def test_cleaning_is_idempotent_and_produces_valid_etl_input(
    spark, awkward_dir, tmp_path
):
    cleaned_once = intake.write_clean_tickets(
        spark, table_path(awkward_dir, TICKETS), f"{tmp_path}/once"
    )
    cleaned_twice = intake.write_clean_tickets(
        spark, f"{tmp_path}/once", f"{tmp_path}/twice"
    )
    assert collect_sorted_rows(cleaned_twice) == collect_sorted_rows(cleaned_once)
    processed = etl.write_processed_tickets(
        spark, f"{tmp_path}/once", f"{tmp_path}/output"
    )
    assert processed.count() == cleaned_once.dropna(subset="customer_id").count()
