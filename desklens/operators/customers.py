"""Per-customer reports. To avoid skew, none sends all of a large customer's tickets to one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    date_format,
    datediff,
    desc,
    explode,
    lit,
    max_by,
    struct,
    trunc,
    unix_micros,
    when,
    zeroifnull,
)

from desklens.functions import clock, measures, sla
from desklens.operators.filters import filter_not_null, filter_has_customer
from desklens.operators.graphs import subtree_sums
from desklens.operators.joins import lookup_join
from desklens.operators.ordered import OrderedGroups, row_number, running_sum
from desklens.operators.ranking import top_n_per_group, aggregate_by_id
from desklens.operators.totals import roll_up, summarize
from desklens.sources.sized import materialize


def customer_scorecard(enriched: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each customer's metrics with account details and the plan-wide breach rate.

    Includes accounts without tickets and customers without an account.
    """
    details = accounts.select(
        "customer_id", lit(True).alias("has_account"), "account_name", "support_plan"
    )
    totals = summarize(filter_has_customer(enriched), "customer_id").select(
        "customer_id",
        "tickets",
        "breaches",
        measures.avg_satisfaction().alias("avg_satisfaction"),
    )
    joined = details.join(totals, "customer_id", "full")
    metrics = materialize(
        joined.fillna({"has_account": False, "tickets": 0, "breaches": 0})
    ).frame
    plan_rate = measures.breach_rate().alias("plan_breach_rate")
    plans = materialize(
        roll_up(metrics, "support_plan").select("support_plan", plan_rate)
    )
    return lookup_join(metrics, plans, ["support_plan"]).select(
        *details.columns,
        col("tickets").alias("total_tickets"),
        col("breaches").alias("sla_breaches"),
        "avg_satisfaction",
        measures.breach_rate().alias("breach_rate"),
        "plan_breach_rate",
    )


def top_breached_customers(enriched: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` customers with the most SLA breaches in each UTC month."""
    month = trunc(clock.utc_date("creation_date"), "month").alias("month")
    monthly = summarize(
        filter_not_null(enriched, "customer_id", "creation_date"), month, "customer_id"
    )
    breaching = monthly.where(col("breaches") > 0)
    return top_n_per_group(
        breaching, ["month"], [desc("breaches"), "customer_id"], top_n
    ).select(
        date_format("month", "yyyy-MM").alias("month"),
        "position",
        "customer_id",
        col("breaches").alias("sla_breaches"),
        col("tickets").alias("total_tickets"),
    )


def customer_concentration(tickets: DataFrame) -> DataFrame:
    """Rank all customers by ticket volume, with the cumulative share of all tickets."""
    volume = count("*")
    by_customer = filter_has_customer(tickets).groupBy("customer_id")
    counts = materialize(
        by_customer.agg(
            volume.alias("total_tickets"), (-volume).alias("largest_first")
        ),
        all_tickets=F.sum("total_tickets"),
    )
    ranked = OrderedGroups.of(
        counts, keys=[], order=["largest_first", "customer_id"]
    ).with_columns(
        position=row_number(), running_tickets=running_sum(col("total_tickets"))
    )
    share = measures.percent("running_tickets", lit(counts.metrics["all_tickets"]))
    return ranked.rows.drop("largest_first").withColumn("running_share_pct", share)


def customer_cohorts(tickets: DataFrame) -> DataFrame:
    """Count weekly active customers per cohort, defined by the week of their first ticket."""
    week = clock.utc_week_start("creation_date").alias("week")
    active = (
        filter_not_null(tickets, "customer_id", "creation_date")
        .select("customer_id", week)
        .distinct()
    )
    weeks_later = (datediff("week", "first_week") / 7).cast("int").alias("weeks_later")
    cohort_size = F.max("customers").over(Window.partitionBy("first_week"))
    return (
        active.withColumn(
            "first_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy("first_week", weeks_later)
        .agg(count("*").alias("customers"))
        .withColumn("share_pct", measures.percent("customers", cohort_size))
    )


def breach_streaks(enriched: DataFrame) -> DataFrame:
    """Return each customer's longest and current streak of consecutive breached tickets."""
    breached = col("breached")
    breach_flags = filter_not_null(enriched, "customer_id", "creation_date").select(
        "customer_id", "creation_date", "ticket_id", sla.is_breached().alias("breached")
    )
    timeline = OrderedGroups.of(
        breach_flags, ["customer_id"], ["creation_date", "ticket_id"]
    )
    # Gaps and islands: tickets in a streak share the same running count of non-breached tickets.
    # The non-breached tickets themselves are grouped into a single streak of length zero.
    numbered = timeline.with_columns(breaks=running_sum((~breached).cast("int")))
    streaks = numbered.rows.groupBy("customer_id", when(breached, col("breaks"))).agg(
        count_if(breached).alias("length"),
        F.min(when(breached, col("creation_date"))).alias("start"),
        F.max("breaks").alias("breaks"),
    )
    return aggregate_by_id(
        streaks,
        "customer_id",
        F.max("length").alias("longest_streak"),
        max_by("start", struct("length", -col("breaks"))).alias("streak_start"),
        max_by("length", struct("breaks", "length")).alias("current_streak"),
    )


def peak_open_tickets(tickets: DataFrame) -> DataFrame:
    """Return each customer's peak number of concurrently open tickets and when it first occurred.

    A ticket is open from its creation up to, but not including, its resolution.
    """
    start = col("creation_date")
    end = col("resolution_date")
    valid_tickets = filter_not_null(tickets, "customer_id", "creation_date")
    intervals = valid_tickets.where(end.isNull() | (end > start))
    deltas = explode(create_map(lit(1), start, lit(-1), end)).alias("step", "at")
    events = filter_not_null(intervals.select("customer_id", "ticket_id", deltas), "at")
    # On equal timestamps, closes (-1) sort before opens (+1) so that the tickets do not overlap.
    timeline = OrderedGroups.of(events, ["customer_id"], ["at", "step", "ticket_id"])
    open_events = timeline.with_columns(open=running_sum(col("step"))).where(
        col("step") > 0
    )
    peak_candidate = struct(
        col("open").alias("peak_open"),
        (-unix_micros("at")).alias("earliest_last"),
        col("at").alias("peak_at"),
    )
    peaks = open_events.totals(
        tickets=(F.sum, col("step")), peak=(F.max, peak_candidate)
    )
    return peaks.select("customer_id", "tickets", "peak.peak_open", "peak.peak_at")


def account_tree_rollup(enriched: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roll up metrics over each account and all of its descendants, at any depth.

    Accounts in an ownership cycle share the same group, with each account counted once.
    """
    metric_columns = ["tickets", "breaches", "rated", "score_sum"]
    totals = summarize(filter_has_customer(enriched), "customer_id")
    nodes = accounts.join(totals, "customer_id", "left").select(
        col("customer_id").alias("node"),
        col("parent_customer_id").alias("parent"),
        lit(1).cast("long").alias("accounts"),
        *(zeroifnull(name).alias(name) for name in metric_columns),
    )
    return subtree_sums(nodes, ["accounts", *metric_columns]).select(
        col("node").alias("customer_id"),
        "accounts",
        *measures.customer_metric_columns(),
    )
