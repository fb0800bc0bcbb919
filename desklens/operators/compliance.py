"""SLA compliance: breaches, breach rate trends, and evaluation under alternative policies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    lead,
    least,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from desklens.functions import clock, measures, sla
from desklens.operators import filters
from desklens.operators.accounts import with_support_plan, with_time_zone
from desklens.operators.enrich import enrich_tickets
from desklens.operators.joins import lookup_join
from desklens.operators.totals import summarize
from desklens.sources.sized import measure_size


def breached_tickets(
    tickets: DataFrame, limits: sla.Limits = sla.SLA_LIMITS
) -> DataFrame:
    """Return each breached ticket with its SLA limit and hours over it (null while unresolved)."""
    hours = col("resolution_time_hours")
    limit = sla.limit_hours(limits)
    return filters.breached(enrich_tickets(tickets, limits)).select(
        "ticket_id",
        "customer_id",
        "priority",
        "creation_date",
        hours,
        limit.alias("limit_hours"),
        (hours - limit).alias("hours_over"),
    )


def rolling_breach_rate(enriched: DataFrame, days: int = 7) -> DataFrame:
    """Compute tickets, breaches and breach rate per category over the trailing calendar days."""
    day = clock.utc_date("creation_date").alias("day")
    daily = summarize(
        filters.filter_not_null(enriched, "creation_date"), "issue_category", day
    )
    category_window = Window.partitionBy("issue_category").orderBy(unix_date("day"))
    trailing = category_window.rangeBetween(1 - days, Window.currentRow)
    tickets = F.sum("tickets").over(trailing)
    breaches = F.sum("breaches").over(trailing)
    return daily.select(
        "issue_category",
        "day",
        tickets.alias(f"tickets_{days}d"),
        breaches.alias(f"breaches_{days}d"),
        measures.percent(breaches, tickets).alias(f"breach_rate_{days}d"),
    )


def breach_rate_change(enriched: DataFrame) -> DataFrame:
    """Decompose the week-over-week breach rate change by category, in percentage points.

    ``mix_effect`` comes from a change in the category's ticket share, ``rate_effect`` from a
    change in its own breach rate. Each change is weighted by the two-week mean of the other
    quantity (Kitagawa decomposition), so a week's effects sum to its overall change.
    """
    week = clock.utc_week_start("creation_date").alias("week_start")
    weekly = summarize(
        filters.filter_not_null(enriched, "creation_date"), week, "issue_category"
    )
    share = col("tickets") / F.sum("tickets").over(Window.partitionBy("week_start"))
    metrics = struct(share.alias("share"), measures.breach_rate().alias("rate"))
    offset_days = col("days_later")
    paired = (
        weekly.withColumn("figures", metrics)
        .withColumn("days_later", explode(lit([0, 7])))
        .groupBy(
            date_add("week_start", offset_days).alias("week_start"), "issue_category"
        )
        .agg(
            F.max(when(offset_days == 0, col("figures"))).alias("now"),
            F.max(when(offset_days == 7, col("figures"))).alias("before"),
        )
    )

    # A category missing from one of the two weeks contributes only a mix effect.
    curr_share = zeroifnull("now.share")
    prev_share = zeroifnull("before.share")
    curr_rate = coalesce("now.rate", "before.rate")
    prev_rate = coalesce("before.rate", "now.rate")
    counts = (
        count(name).over(Window.partitionBy("week_start")) for name in ("now", "before")
    )
    comparable = paired.withColumn("both_weeks", least(*counts) > 0).where("both_weeks")
    return comparable.select(
        "week_start",
        "issue_category",
        col("now.rate").alias("breach_rate"),
        col("before.rate").alias("previous_breach_rate"),
        ((curr_share - prev_share) * (curr_rate + prev_rate) / 2).alias("mix_effect"),
        ((curr_rate - prev_rate) * (curr_share + prev_share) / 2).alias("rate_effect"),
    )


def attainment_curve(tickets: DataFrame) -> DataFrame:
    """Count the tickets per priority that would meet each whole-hour SLA limit."""
    hours = sla.resolution_hours()
    min_limit = when(hours < 0, 0).otherwise(ceil(hours)).alias("limit_hours")
    histogram = tickets.groupBy("priority", min_limit).agg(count("*").alias("tickets"))
    window = Window.partitionBy("priority")
    met = F.sum("tickets").over(window.orderBy(asc_nulls_last("limit_hours")))
    curve = histogram.withColumns(
        {
            "met_tickets": met,
            "met_rate": measures.percent(met, F.sum("tickets").over(window)),
        }
    )
    return filters.filter_not_null(curve, "limit_hours")


def limit_what_if(tickets: DataFrame, policies: DataFrame) -> DataFrame:
    """Compute the breach rate if each policy's limit applied to all tickets of its priority."""
    hours = ceil(sla.resolution_hours()).alias("hours")
    histogram = tickets.groupBy("priority", hours).count()
    breach_count = when(_exceeds_limit(col("hours")), col("count"))
    return (
        policies.join(histogram, "priority", "left")
        .groupBy("policy_id", "priority", "limit_hours")
        .agg(
            zeroifnull(F.sum("count")).alias("tickets"),
            zeroifnull(F.sum(breach_count)).alias("breaches"),
        )
        .withColumn("breach_rate", measures.breach_rate())
    )


def plan_compliance(
    tickets: DataFrame, accounts: DataFrame, policies: DataFrame
) -> DataFrame:
    """Compute compliance under the support plan policy in effect when each ticket was created.

    Tickets without a matching policy are counted, with null for metrics that need a limit.
    """
    keys = ["support_plan", "priority"]
    window = Window.partitionBy(*keys).orderBy("valid_from", "policy_id")
    # Validity periods for a plan and priority do not overlap, so a ticket matches at most one.
    periods = measure_size(
        policies.withColumn("valid_to", lead("valid_from").over(window))
    )
    in_effect = [
        col("creation_date") >= col("valid_from"),
        col("valid_to").isNull() | (col("creation_date") < col("valid_to")),
    ]
    breaches = count_if(_exceeds_limit(sla.resolution_hours()))
    return (
        lookup_join(
            with_support_plan(tickets, accounts),
            periods,
            keys,
            "left",
            only_if=in_effect,
        )
        .groupBy(*keys, "policy_id", "limit_hours")
        .agg(
            count("*").alias("tickets"),
            when(col("policy_id").isNotNull(), breaches).alias("breaches"),
        )
        .withColumn("breach_rate", measures.breach_rate())
    )


def business_hours_sla(
    tickets: DataFrame,
    accounts: DataFrame,
    open_hour: int = 9,
    close_hour: int = 17,
    limits: sla.Limits = sla.SLA_LIMITS,
) -> DataFrame:
    """Compute resolution time and SLA status using only the customer's local business hours."""
    resolved = filters.deduplicate_tickets(
        filters.filter_resolved(tickets),
        "customer_id",
        "priority",
        "creation_date",
        "resolution_date",
    )
    localized = with_time_zone(resolved, accounts, raw=tickets).withColumns(
        {
            "start": clock.to_local_time("creation_date", col("time_zone")),
            "end": clock.to_local_time("resolution_date", col("time_zone")),
        }
    )
    start, end = (
        clock.cumulative_business_seconds(name, open_hour, close_hour)
        for name in ("start", "end")
    )
    seconds = when(
        sla.resolution_seconds() > 0, greatest(end - start, lit(0))
    ).otherwise(0)
    status = sla.sla_status(col("business_seconds") / clock.SECONDS_PER_HOUR, limits)
    return localized.withColumn("business_seconds", seconds).select(
        "ticket_id", "time_zone", "business_seconds", status.alias("sla_status")
    )


def _exceeds_limit(hours: Column) -> Column:
    return hours.isNull() | (hours > col("limit_hours"))
