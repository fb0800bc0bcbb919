"""Resolution time and customer satisfaction queries."""

from pyspark.sql import DataFrame, SparkSession

from desklens.operators import resolution, satisfaction
from desklens.queries.inputs import (
    WITH_TICKETS,
    read_customer_tickets,
    read_raw_tickets,
)


def resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail resolution times per priority, which the mean can mask.

    Uses the nearest-rank method over all rows with creation and resolution dates, so each
    percentile is an observed value.
    """
    return resolution.resolution_percentiles(read_raw_tickets(spark, data_dir))


RESOLUTION_PERCENTILES_SQL = f"""{WITH_TICKETS},
sorted as (
    select priority, count(*) as n, list(hours order by hours) as times
    from judged where hours is not null group by all
)
select priority, n as resolved_tickets, times[(50 * n + 99) // 100] as p50_hours,
    times[(90 * n + 99) // 100] as p90_hours, times[(99 * n + 99) // 100] as p99_hours,
    times[n] as max_hours
from sorted"""


def resolution_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a ticket is still open after each hour, per priority.

    Computes a Kaplan-Meier curve over distinct tickets. Open tickets are right-censored, which
    avoids the optimistic bias of averaging only resolved tickets.
    """
    return resolution.resolution_survival(read_raw_tickets(spark, data_dir))


RESOLUTION_SURVIVAL_SQL = f"""{WITH_TICKETS},
observed as (
    select priority, resolution_date is not null as ended, floor(
        (epoch_us(coalesce(resolution_date, max(creation_date) over ())) - epoch_us(created)) / 36e8
    )::bigint as duration
    from uniques
),
steps as (
    select distinct priority, duration as elapsed_hours from observed where ended and duration >= 0
),
counted as (
    select steps.priority, elapsed_hours, count(*) as at_risk,
        count(*) filter (ended and duration = elapsed_hours) as resolved
    from steps join observed
        on steps.priority is not distinct from observed.priority and duration >= elapsed_hours
    group by all
)
select *, product(1 - resolved / at_risk) over (partition by priority order by elapsed_hours)
    as still_open
from counted"""


def slowest_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest-resolved tickets per category and priority, for post-mortems.

    Tickets are deduplicated, and each row includes the mean resolution hours of its entire group.
    """
    return resolution.slowest_tickets(read_raw_tickets(spark, data_dir))


SLOWEST_TICKETS_SQL = f"""{WITH_TICKETS}
select issue_category, priority,
    row_number() over (peers order by hours desc, ticket_id)::int as position,
    ticket_id, hours as resolution_time_hours, avg(hours) over peers as group_avg_hours
from uniques where hours is not null
window peers as (partition by issue_category, priority) qualify position <= 10"""


def satisfaction_and_breaches_by_category(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute mean satisfaction, breach count and summed customer breach counts per category.

    ``customer_breach_sum`` adds the customer's total breach count once per processed ticket. It
    measures how much breaches affect a category's customers and is not a ticket count.
    """
    return satisfaction.satisfaction_and_breaches_by_category(
        read_customer_tickets(spark, data_dir)
    )


SATISFACTION_AND_BREACHES_SQL = f"""{WITH_TICKETS},
burdened as (
    select *, count(*) filter (breached) over (partition by customer_id) as burden from processed
)
select issue_category, avg(satisfaction_score) as avg_satisfaction,
    sum(burden)::bigint as customer_breach_sum, count(*) filter (breached) as category_breaches
from burdened group by all"""


def satisfaction_by_sla_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the satisfaction score distribution per category and SLA status.

    ``satisfied_pct`` is the percentage of scores 4 and 5 among processed tickets scored 1 to 5.
    """
    return satisfaction.satisfaction_by_sla_status(
        read_customer_tickets(spark, data_dir)
    )


SATISFACTION_BY_SLA_STATUS_SQL = f"""{WITH_TICKETS}
select issue_category, sla_status, count(*) as tickets,
    {", ".join(f"count(*) filter (satisfaction_score = {n}) as score_{n}" for n in range(1, 6))},
    100 * avg((satisfaction_score >= 4)::int) filter (satisfaction_score between 1 and 5)
        as satisfied_pct
from processed group by all"""


def satisfaction_delay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of satisfaction score on resolution hours for each category.

    Returns the least-squares slope, intercept and correlation over rows with both values. A
    statistic is null where zero variance leaves it undefined.
    """
    return satisfaction.satisfaction_delay_fit(read_raw_tickets(spark, data_dir))


SATISFACTION_DELAY_FIT_SQL = f"""{WITH_TICKETS},
fits as (
    select issue_category, count(*) as rated_tickets,
        count(distinct hours) > 1 as hours_vary, count(distinct satisfaction_score) > 1 as vary,
        regr_slope(satisfaction_score, hours) as b, regr_intercept(satisfaction_score, hours) as a,
        corr(satisfaction_score, hours) as r
    from judged where hours is not null and satisfaction_score is not null group by all
)
select issue_category, rated_tickets, if(hours_vary, b, null) as slope,
    if(hours_vary, a, null) as intercept, if(hours_vary and vary, r, null) as correlation
from fits"""
