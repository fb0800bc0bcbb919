"""Ticket volume trends, hourly patterns, spikes and error code impact."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    unix_date,
    unix_seconds,
    zeroifnull,
)

from desklens.functions import clock, measures, sla, text
from desklens.operators.accounts import with_time_zone
from desklens.operators.filters import deduplicate_tickets, filter_not_null
from desklens.operators.summaries import count_by
from desklens.operators.totals import summarize


def weekly_category_trend(tickets: DataFrame) -> DataFrame:
    """Compute ticket count, share and week-over-week change per category and Monday-based week."""
    week_start = clock.utc_week_start("creation_date")
    tickets_with_week = filter_not_null(tickets, "creation_date").withColumn(
        "week_start", week_start
    )
    category_window = Window.partitionBy("issue_category").orderBy(
        unix_date("week_start")
    )
    previous_count = zeroifnull(
        F.sum("tickets").over(category_window.rangeBetween(-7, -7))
    )
    change = col("tickets") - col("previous_tickets")
    week_total = F.sum("tickets").over(Window.partitionBy("week_start"))
    return (
        count_by(tickets_with_week, "issue_category", "week_start")
        .withColumn("previous_tickets", previous_count)
        .withColumn("change_pct", measures.percent(change, "previous_tickets"))
        .withColumn("share_pct", measures.percent("tickets", week_total))
    )


def weekday_hour_load(enriched: DataFrame) -> DataFrame:
    """Compute volume, resolution time and breach rate for all 168 UTC hours of the week."""
    keys = ["creation_day", "creation_hour"]
    hour_spine = enriched.sparkSession.range(0, 7 * 24, numPartitions=1).select(
        (col("id") / 24 + 1).cast("int").alias("creation_day"),
        (col("id") % 24).cast("int").alias("creation_hour"),
    )
    return hour_spine.join(
        summarize(filter_not_null(enriched, "creation_date"), *keys), keys, "left"
    ).select(
        *keys,
        zeroifnull("tickets").alias("tickets"),
        measures.avg_hours().alias("avg_resolution"),
        measures.breach_rate().alias("breach_rate"),
    )


def local_hour_pattern(tickets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count tickets per customer time zone and local hour, with each hour's share of its zone."""
    local_hour = clock.utc_hour(clock.to_local_time("creation_date", col("time_zone")))
    tickets_with_zone = with_time_zone(
        filter_not_null(tickets, "creation_date"), accounts
    )
    hourly_counts = count_by(
        tickets_with_zone.withColumn("local_hour", local_hour),
        "time_zone",
        "local_hour",
    )
    zone_total = F.sum("tickets").over(Window.partitionBy("time_zone"))
    return hourly_counts.withColumn(
        "share_pct", measures.percent("tickets", zone_total)
    )


def volume_spikes(
    tickets: DataFrame, baseline_days: int = 7, factor: float = 3, min_tickets: int = 3
) -> DataFrame:
    """Find hours in which a category's ticket count exceeds ``factor`` times its baseline.

    The baseline is the mean for the same hour of day over the preceding ``baseline_days``. The
    export's first days lack a full lookback window and are excluded.
    """
    hour_start = clock.utc_hour_start("creation_date").alias("hour_start")
    deduplicated = deduplicate_tickets(
        filter_not_null(tickets, "creation_date"), "issue_category", hour_start
    )
    first_hour = tickets.agg(clock.utc_hour_start(F.min("creation_date"))).scalar()

    lookback_seconds = baseline_days * clock.SECONDS_PER_DAY
    same_hour_window = Window.partitionBy(
        "issue_category", clock.utc_hour("hour_start")
    )
    lookback_window = same_hour_window.orderBy(unix_seconds("hour_start")).rangeBetween(
        -lookback_seconds, -1
    )
    ticket_count = col("tickets")
    lookback_count = col("earlier")
    return (
        count_by(deduplicated, "issue_category", "hour_start")
        .withColumn("earlier", zeroifnull(F.sum(ticket_count).over(lookback_window)))
        .where(
            (ticket_count >= min_tickets)
            & (ticket_count * baseline_days > lookback_count * factor)
        )
        .where(clock.elapsed_seconds(first_hour, "hour_start") >= lookback_seconds)
        .select(
            "issue_category",
            "hour_start",
            ticket_count,
            (lookback_count / baseline_days).alias("baseline"),
        )
    )


def error_code_impact(enriched: DataFrame) -> DataFrame:
    """Count tickets, customers and SLA breaches per error code found in ticket descriptions."""
    error_mentions = deduplicate_tickets(
        enriched,
        "customer_id",
        "creation_date",
        sla.is_breached().alias("breached"),
        explode(text.extract_error_codes(col("description"))).alias("error_code"),
    )
    return error_mentions.groupBy("error_code").agg(
        count("*").alias("tickets"),
        count_distinct("customer_id").alias("customers"),
        count_if("breached").alias("sla_breaches"),
        F.min("creation_date").alias("first_seen"),
    )
