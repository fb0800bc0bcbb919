"""Repeat contacts, duplicate submissions and sessionization of each customer's tickets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    sha2,
    struct,
    trim,
    unhex,
    unix_micros,
    unix_seconds,
    when,
)

from desklens.functions import clock, text
from desklens.operators.filters import filter_not_null
from desklens.operators.ordered import (
    OrderedGroups,
    as_of_min_join,
    next_row,
    previous_row,
    row_number,
)
from desklens.sources.sized import materialize


def repeat_contacts(tickets: DataFrame, within_hours: int = 168) -> DataFrame:
    """Find tickets created soon after an older one of the same customer and category was resolved.

    Each row references the most recently resolved match, breaking ties by smallest ticket id.
    """
    keys = ["customer_id", "issue_category"]
    created_at = unix_micros("creation_date")
    resolved_at = unix_micros("resolution_date")
    valid_tickets = filter_not_null(tickets, *keys, "creation_date")
    resolution = struct(
        (-resolved_at).alias("latest_first"), "ticket_id", "resolution_date"
    )
    matched = as_of_min_join(
        valid_tickets.select("ticket_id", *keys, "creation_date", "resolution_date"),
        keys,
        "ticket_id",
        offer=when(resolved_at.isNotNull(), resolution),
        offered_at=greatest(resolved_at, created_at + 1),
        asked_at=created_at,
    )
    gap_micros = clock.elapsed_micros("offer.resolution_date", "creation_date")
    return matched.where(gap_micros <= within_hours * clock.MICROS_PER_HOUR).select(
        "ticket_id",
        *keys,
        col("offer.ticket_id").alias("previous_ticket_id"),
        clock.elapsed_seconds("offer.resolution_date", "creation_date").alias(
            "gap_seconds"
        ),
    )


def find_duplicate_submissions(
    tickets: DataFrame, within_minutes: int = 10
) -> DataFrame:
    """Find tickets whose customer submitted the same text in the preceding ``within_minutes``.

    Comparison ignores leading and trailing spaces and ASCII case. Each row includes the number
    of ``matches`` and the id of the earliest one. Cost is linear in the size of a burst.
    """
    keys = ["customer_id", "digest"]
    lookback_micros = within_minutes * clock.MICROS_PER_MINUTE
    description = trim("description")
    valid_tickets = filter_not_null(tickets, "customer_id", "creation_date")
    submissions = valid_tickets.where(description != "").select(
        "ticket_id",
        "customer_id",
        unhex(sha2(text.ascii_upper(description), 256)).alias("digest"),
        unix_micros("creation_date").alias("at"),
    )

    ts = col("at")
    prev_ts = col("before.at")
    next_ts = col("after.at")
    bursts = (
        OrderedGroups.of(materialize(submissions), keys, ["at", "ticket_id"])
        .with_columns(
            number=row_number(), before=previous_row("at"), after=next_row("at")
        )
        .where((ts - prev_ts <= lookback_micros) | (next_ts - ts <= lookback_micros))
        .rows.withColumn("oldest_from", greatest(ts, prev_ts + lookback_micros + 1))
        .drop("before", "after")
    )
    # A ticket becomes the oldest in the lookback window once the previous ticket falls outside it.
    matched = as_of_min_join(
        materialize(bursts).frame,
        keys,
        "ticket_id",
        offer=struct((-col("number")).alias("latest_first"), "number", "ticket_id"),
        offered_at=col("oldest_from"),
        asked_at=ts,
    )
    match_count = col("number") - col("offer.number")
    return matched.where(match_count > 0).select(
        "ticket_id",
        "customer_id",
        col("offer.ticket_id").alias("original_ticket_id"),
        match_count.alias("matches"),
    )


def preaggregate_sessions(tickets: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate already deduplicated tickets by customer and time bucket of ``gap_minutes``.

    A bucket cannot span two sessions, so :func:`merge_sessions` can treat it as a unit. This
    bounds the rows per customer by the time range rather than by the number of tickets.
    """
    bucket = floor(unix_seconds("creation_date") / (gap_minutes * 60))
    return (
        tickets.groupBy("customer_id", bucket.alias("slot"))
        .agg(
            F.min("creation_date").alias("session_start"),
            F.max("creation_date").alias("session_end"),
            count("*").alias("tickets"),
        )
        .drop("slot")
    )


def merge_sessions(partial_sessions: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each customer's time buckets or sessions that are at most ``gap_minutes`` apart."""
    window = Window.partitionBy("customer_id").orderBy("session_start", "session_end")
    prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new = (
        clock.elapsed_micros(prev_end, "session_start")
        > gap_minutes * clock.MICROS_PER_MINUTE
    )
    return (
        partial_sessions.withColumn("apart", is_new)
        .withColumn("session", count_if("apart").over(window))
        .groupBy("customer_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("tickets").alias("tickets"),
        )
        .drop("session")
    )
