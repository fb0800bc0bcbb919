"""Synthetic tickets for demos and load tests."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    lit,
    lower,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from desklens import schema
from desklens.functions.clock import MICROS_PER_SECOND, SECONDS_PER_DAY, add_hours
from desklens.functions.text import format_template, zero_pad

# Value ranges and formats for synthetic tickets.
CUSTOMER_COUNT = 100
HISTORY_DAYS = 30
MAX_RESOLUTION_HOURS = 72
TICKET_ID, TICKET_DIGITS = "TICK-{}", 5
CUSTOMER_ID, CUSTOMER_DIGITS = "CUST-{}", 3
DESCRIPTION_TEMPLATE = "Customer reported {} issue - Priority: {}"

_TICKETS_PER_TASK = 5_000_000  # about 100 MB of Parquet


def tickets_from_rows(
    spark: SparkSession, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, validated against the ticket schema."""
    return spark.createDataFrame(list(rows), schema.TICKET)


def generate_tickets(
    spark: SparkSession, count: int, seed: int, end: datetime
) -> DataFrame:
    """Generate ``count`` valid tickets created in the 30 days up to ``end``.

    Random values are derived by hashing the seed and the ticket number, so the output is
    deterministic regardless of partitioning or task retries.
    """

    def random_int(salt: str, low: int, high: int) -> Column:
        hash_value = xxhash64(lit(salt), lit(seed).cast("long"), "id")
        return pmod(hash_value, high - low + 1) + low

    def random_choice(salt: str, options: Sequence[str]) -> Column:
        return element_at(
            lit(list(options)), random_int(salt, 1, len(options)).cast("int")
        )

    num_partitions = max(
        spark.sparkContext.defaultParallelism, count // _TICKETS_PER_TASK
    )
    customer_number = random_int("customer", 1, CUSTOMER_COUNT)
    age_micros = (
        random_int("age", 0, HISTORY_DAYS * SECONDS_PER_DAY) * MICROS_PER_SECOND
    )
    tickets_df = spark.range(0, count, numPartitions=num_partitions).withColumns(
        {
            "ticket_id": format_template(TICKET_ID, zero_pad(col("id"), TICKET_DIGITS)),
            "customer_id": format_template(
                CUSTOMER_ID, zero_pad(customer_number, CUSTOMER_DIGITS)
            ),
            "issue_category": random_choice("category", schema.CATEGORIES),
            "priority": random_choice("priority", schema.PRIORITIES),
            "status": random_choice("status", schema.STATUSES),
            "creation_date": timestamp_micros(unix_micros(lit(end)) - age_micros),
        }
    )
    is_finished = col("status").isin(*schema.FINISHED_STATUSES)
    resolved_at = add_hours(
        "creation_date", random_int("hours", 1, MAX_RESOLUTION_HOURS)
    )
    score = random_int("score", schema.MIN_SCORE, schema.MAX_SCORE).cast("int")
    return tickets_df.withColumns(
        {
            "resolution_date": when(is_finished, resolved_at),
            "satisfaction_score": when(is_finished, score),
            "description": format_template(
                DESCRIPTION_TEMPLATE, lower("issue_category"), col("priority")
            ),
        }
    ).select(schema.TICKET.names)
