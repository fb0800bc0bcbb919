"""Backlog reports. A ticket is open until it has a resolution date, regardless of its status."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    lit,
    sequence,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from desklens.functions import clock, sla
from desklens.operators.filters import (
    deduplicate_tickets,
    filter_not_null,
    filter_unresolved,
    filter_by_priority,
)
from desklens.operators.joins import join_null_safe
from desklens.operators.ordered import OrderedGroups, row_number
from desklens.sources.sized import materialize


def get_export_time(tickets: DataFrame) -> Column:
    """Return the latest creation date as a literal, used as the export's as-of timestamp."""
    latest = tickets.agg(unix_micros(F.max("creation_date"))).first()[0]
    return timestamp_micros(lit(latest).cast("long"))


def sla_watchlist(
    tickets: DataFrame, now: Column | None = None, limits: sla.Limits = sla.SLA_LIMITS
) -> DataFrame:
    """Return open tickets under an SLA with their deadline, time remaining and queue position."""
    now = get_export_time(tickets) if now is None else now
    due_at = clock.add_hours("creation_date", sla.limit_hours(limits)).alias("due_at")
    open_tickets = filter_by_priority(filter_unresolved(tickets), limits)
    queues = OrderedGroups.of(
        open_tickets.select("ticket_id", "customer_id", "priority", due_at),
        keys=["priority"],
        order=["due_at", "ticket_id"],
    )
    seconds_left = clock.elapsed_seconds(now, "due_at")
    return queues.with_columns(queue_position=row_number()).rows.select(
        "ticket_id",
        "customer_id",
        "priority",
        "due_at",
        seconds_left.alias("seconds_left"),
        (seconds_left < 0).alias("overdue"),
        "queue_position",
    )


def backlog_aging(
    tickets: DataFrame,
    now: Column | None = None,
    age_buckets: Sequence[int] = (1, 7, 30),
) -> DataFrame:
    """Count open tickets by category, priority and age bucket (given as lower bounds in days)."""
    now = get_export_time(tickets) if now is None else now
    age_hours = clock.elapsed_whole_hours("creation_date", now)
    bucket = greatest(
        lit(0), *(when(age_hours >= 24 * days, days) for days in age_buckets)
    )
    return (
        deduplicate_tickets(
            filter_unresolved(tickets), "issue_category", "priority", "creation_date"
        )
        .groupBy("issue_category", "priority", bucket.alias("age_from_days"))
        .agg(
            count("*").alias("open_tickets"),
            F.min("creation_date").alias("oldest_created"),
        )
    )


def daily_backlog(tickets: DataFrame) -> DataFrame:
    """Count tickets opened, resolved and still open on each day of the export, per priority.

    Resolution dates earlier than the creation date are clamped to the creation date.
    """
    created = col("creation_date")
    resolved = col("resolution_date")
    intervals = deduplicate_tickets(
        filter_not_null(tickets, "creation_date"),
        "priority",
        clock.utc_date(created).alias("opened"),
        clock.utc_date(when(resolved < created, created).otherwise(resolved)).alias(
            "resolved"
        ),
    )
    events = intervals.unpivot("priority", ["opened", "resolved"], "event", "day")
    counts = [
        count_if(col("event") == name).alias(name) for name in ("opened", "resolved")
    ]
    creation_day = when(col("opened") > 0, unix_date("day"))
    daily_counts = materialize(
        events.groupBy("priority", "day").agg(*counts),
        first=F.min(creation_day),
        last=F.max(creation_day),
    )

    days = sequence(
        *(date_from_unix_date(lit(day)) for day in daily_counts.metrics.values())
    )
    calendar = (
        daily_counts.frame.select("priority")
        .distinct()
        .withColumn("day", explode(days))
    )
    running_window = Window.partitionBy("priority").orderBy("day")
    return (
        join_null_safe(calendar, daily_counts.frame, ["priority", "day"], "left")
        .fillna(0, ["opened", "resolved"])
        .withColumn(
            "open_at_end", F.sum(col("opened") - col("resolved")).over(running_window)
        )
    )
