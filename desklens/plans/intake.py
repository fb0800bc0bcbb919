"""Ingestion and data quality jobs upstream of the ETL. Each overwrites its output folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from desklens.operators import inbox, quality
from desklens.schema import INBOX_MESSAGE, TICKET
from desklens.sources.parquet import (
    read_validated,
    read_tickets,
    require_disjoint_paths,
    store,
    write_table,
)
from desklens.sources.sized import materialize


def ingest_inbox(
    spark: SparkSession, inbox_path: str, raw_path: str, quarantine_path: str
) -> DataFrame:
    """Write well-formed messages as raw tickets and quarantine the rest.

    Redelivered messages are deduplicated. Returns each message's id, verdict and ticket columns.
    """
    require_disjoint_paths(spark, inbox_path, raw_path, quarantine_path)
    is_valid = col("verdict") == inbox.OK
    decoded = inbox.decode_messages(
        read_validated(spark, inbox_path, INBOX_MESSAGE).distinct()
    )
    decoded = materialize(
        decoded.withColumn("payload", when(~is_valid, col("payload")))
    ).frame
    write_table(decoded.where(is_valid).select(TICKET.names), raw_path)
    write_table(decoded.where(~is_valid).drop(*TICKET.names), quarantine_path)
    return decoded.select("message_id", "verdict", *TICKET.names)


def validate_tickets(
    spark: SparkSession, input_path: str, valid_path: str, quarantine_path: str
) -> DataFrame:
    """Split the input into valid and quarantine tables, preserving the total row count.

    The raw load and the ETL can read the valid folder. Returns each ticket's rule violations.
    """
    require_disjoint_paths(spark, input_path, valid_path, quarantine_path)
    tickets = read_tickets(spark, input_path)
    valid = store(quality.get_valid_tickets(tickets), valid_path)
    quarantined = store(quality.get_quarantined_rows(tickets, valid), quarantine_path)
    return quality.rule_violations(quarantined)


def write_clean_tickets(
    spark: SparkSession, input_path: str, clean_path: str
) -> DataFrame:
    """Write the cleaned tickets to a folder that the ETL can read, and return them."""
    require_disjoint_paths(spark, input_path, clean_path)
    return store(quality.clean_tickets(read_tickets(spark, input_path)), clean_path)
