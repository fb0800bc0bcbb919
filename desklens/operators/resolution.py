"""Resolution time distributions: percentiles, survival curves and slowest tickets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    product,
    when,
)

from desklens.functions import clock, sla
from desklens.operators.backlog import get_export_time
from desklens.operators.filters import (
    deduplicate_tickets,
    filter_not_null,
    filter_resolved,
)
from desklens.operators.joins import join_null_safe, lookup_join
from desklens.operators.ranking import top_n_per_group
from desklens.sources.sized import materialize


def resolution_percentiles(
    tickets: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles and the maximum of resolution hours per priority.

    Uses two histogram passes to avoid sorting the tickets. An hourly histogram locates each
    percentile's bucket, then a per-second histogram of only those buckets finds the exact value.
    """
    column_names = {
        percentile: f"p{percentile}_hours" for percentile in percentiles
    } | {100: "max_hours"}
    durations = filter_resolved(tickets).select(
        "priority",
        sla.resolution_seconds().alias("seconds"),
        floor(sla.resolution_hours()).alias("hour"),
    )
    target_ranks = materialize(
        _locate_ranks(durations.groupBy("priority", "hour").count(), list(column_names))
    )
    counts_by_second = (
        lookup_join(durations, target_ranks, ["priority", "hour"])
        .groupBy("priority", "resolved_tickets", "percent", "rank_in_hour", "seconds")
        .count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("priority", "percent").orderBy("seconds")
    )
    hours = col("seconds") / clock.SECONDS_PER_HOUR
    return (
        counts_by_second.withColumn("reached", cumulative_count)
        .where(col("reached") >= col("rank_in_hour"))
        .groupBy("priority", "resolved_tickets")
        .agg(
            *(
                F.min(when(col("percent") == p, hours)).alias(name)
                for p, name in column_names.items()
            )
        )
    )


def _locate_ranks(counts_by_hour: DataFrame, percentiles: list[int]) -> DataFrame:
    """Find the hour bucket, and the rank within it, for each priority and percentile."""
    priority_window = Window.partitionBy("priority")
    cumulative_counts = counts_by_hour.withColumns(
        {
            "resolved_tickets": F.sum("count").over(priority_window),
            "before": F.sum("count").over(priority_window.orderBy("hour"))
            - col("count"),
        }
    )
    rank = ceil(col("resolved_tickets") * col("percent") / 100)
    return (
        cumulative_counts.withColumn("percent", explode(lit(percentiles)))
        .withColumn("rank_in_hour", rank - col("before"))
        .where(col("rank_in_hour").between(1, col("count")))
        .select("priority", "hour", "resolved_tickets", "percent", "rank_in_hour")
    )


def resolution_survival(tickets: DataFrame, now: Column | None = None) -> DataFrame:
    """Compute the Kaplan-Meier probability that a ticket is still open, by priority and hour.

    Open tickets are right-censored: they count as at risk up to their current age.
    """
    now = get_export_time(tickets) if now is None else now
    observed_until = coalesce("resolution_date", now)
    durations = deduplicate_tickets(
        filter_not_null(tickets, "creation_date").where(
            observed_until >= col("creation_date")
        ),
        "priority",
        clock.elapsed_whole_hours("creation_date", observed_until).alias(
            "elapsed_hours"
        ),
        col("resolution_date").isNotNull().alias("is_resolved"),
    )
    counts_by_hour = durations.groupBy("priority", "elapsed_hours").agg(
        count("*").alias("leaving"), count_if("is_resolved").alias("resolved")
    )
    priority_window = Window.partitionBy("priority")
    at_risk = F.sum("leaving").over(priority_window.orderBy(desc("elapsed_hours")))
    survival_probability = product(1 - col("resolved") / col("at_risk"))
    return (
        counts_by_hour.select(
            "priority", "elapsed_hours", at_risk.alias("at_risk"), "resolved"
        )
        .where(col("resolved") > 0)
        .withColumn(
            "still_open",
            survival_probability.over(priority_window.orderBy("elapsed_hours")),
        )
    )


def slowest_tickets(tickets: DataFrame, limit: int = 10) -> DataFrame:
    """Return the slowest resolved tickets per category and priority, with the group's mean time."""
    keys = ["issue_category", "priority"]
    durations = deduplicate_tickets(
        filter_resolved(tickets), *keys, sla.resolution_seconds().alias("seconds")
    )
    slowest = top_n_per_group(durations, keys, [desc("seconds"), "ticket_id"], limit)
    group_means = durations.groupBy(*keys).agg(avg("seconds").alias("mean_seconds"))
    return join_null_safe(slowest, group_means, keys).select(
        *keys,
        "position",
        "ticket_id",
        (col("seconds") / clock.SECONDS_PER_HOUR).alias("resolution_time_hours"),
        (col("mean_seconds") / clock.SECONDS_PER_HOUR).alias("group_avg_hours"),
    )
