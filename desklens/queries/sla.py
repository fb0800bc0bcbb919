"""SLA monitoring and compliance."""

from pyspark.sql import DataFrame, SparkSession

from desklens.operators import backlog, compliance
from desklens.operators.filters import filter_has_customer
from desklens.queries.inputs import (
    ACCOUNTS,
    WITH_TICKETS,
    ZONES_SQL,
    read_enriched_tickets,
    read_raw_tickets,
    seconds_sql,
    table,
)


def breached_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed tickets that breached their SLA, with the hours over the limit.

    Unresolved tickets are included regardless of age, with null hours.
    """
    return compliance.breached_tickets(
        filter_has_customer(read_raw_tickets(spark, data_dir))
    )


BREACHED_TICKETS_SQL = f"""{WITH_TICKETS}
select ticket_id, customer_id, priority, creation_date, hours as resolution_time_hours,
    sla_limit as limit_hours, hours - sla_limit as hours_over
from processed where breached"""


def open_ticket_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List open tickets with their SLA deadline and an overdue flag.

    Returns one row per distinct ticket with an SLA, as of the latest creation date in the export.
    ``queue_position`` gives the handling order within each priority.
    """
    return backlog.sla_watchlist(read_raw_tickets(spark, data_dir))


WATCHLIST_SQL = f"""{WITH_TICKETS},
timed as (select *, max(creation_date) over () as now from uniques)
select ticket_id, customer_id, priority, creation_date + to_hours(sla_limit) as due_at,
    {seconds_sql("due_at")} - {seconds_sql("now")} as seconds_left, seconds_left < 0 as overdue,
    row_number() over (partition by priority order by creation_date, ticket_id) as queue_position
from timed where creation_date is not null and resolution_date is null and sla_limit is not null"""


def backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open tickets by category, priority and age bucket to show where tickets go stale.

    Tickets are deduplicated. Buckets start at 0, 1, 7 and 30 days, as of the latest creation date.
    """
    return backlog.backlog_aging(read_raw_tickets(spark, data_dir))


BACKLOG_AGING_SQL = f"""{WITH_TICKETS},
aged as (select *, (epoch_us(max(created) over ()) - epoch_us(created)) / 864e8 as age from uniques)
select issue_category, priority,
    case when age >= 30 then 30 when age >= 7 then 7 when age >= 1 then 1 else 0 end
        as age_from_days,
    count(*) as open_tickets, min(creation_date) as oldest_created
from aged where age is not null and resolution_date is null group by all"""


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets opened, resolved and still open at the end of each day, per priority.

    Tickets are deduplicated. Days with no activity are included so the time series has no gaps.
    """
    return backlog.daily_backlog(read_raw_tickets(spark, data_dir))


DAILY_BACKLOG_SQL = f"""{WITH_TICKETS},
spans as (
    select priority, created::date as opens, case when resolution_date is not null then
        greatest(created, make_timestamp(epoch_us(resolution_date)))::date end as ends
    from uniques where created is not null
),
calendar as (
    select priority, unnest(
        (select generate_series(min(opens), max(opens), interval 1 day) from spans)
    )::date as day
    from (select distinct priority from spans)
)
select calendar.priority, day, count(*) filter (opens = day) as opened,
    count(*) filter (ends = day) as resolved,
    count(*) filter (opens <= day and (ends is null or ends > day)) as open_at_end
from calendar join spans on calendar.priority is not distinct from spans.priority group by all"""


def rolling_breach_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's breach rate over a trailing 7-day window.

    Returns one row per category and day with tickets. The window smooths out weekly seasonality.
    """
    return compliance.rolling_breach_rate(read_enriched_tickets(spark, data_dir))


ROLLING_BREACH_RATE_SQL = f"""{WITH_TICKETS},
days as (select distinct issue_category, created::date as day from judged)
select days.issue_category, day, count(*) as tickets_7d, count(*) filter (breached) as breaches_7d,
    100 * avg(breached::int) as breach_rate_7d
from days join judged on days.issue_category is not distinct from judged.issue_category
    and created::date between day - 6 and day
group by all"""


def breach_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the week-over-week change in breach rate into category mix and rate effects.

    Uses all rows with a creation date. For each pair of consecutive weeks with tickets, returns
    one row per category present in either week. A week's effects sum to the change in its overall
    breach rate.
    """
    return compliance.breach_rate_change(read_enriched_tickets(spark, data_dir))


BREACH_RATE_CHANGE_SQL = f"""{WITH_TICKETS},
weeks as (
    select date_trunc('week', created)::date as starts, issue_category,
        100 * avg(breached::int) as rate,
        count(*) / sum(count(*)) over (partition by starts) as part
    from judged where created is not null group by starts, issue_category
)
select coalesce(n.starts, b.starts + 7) as week_start,
    coalesce(n.issue_category, b.issue_category) as issue_category,
    n.rate as breach_rate, b.rate as previous_breach_rate,
    coalesce((n.part - b.part) * (n.rate + b.rate) / 2, n.part * n.rate, -b.part * b.rate)
        as mix_effect,
    coalesce((n.rate - b.rate) * (n.part + b.part) / 2, 0) as rate_effect
from weeks n full join weeks b
    on n.starts = b.starts + 7 and n.issue_category is not distinct from b.issue_category
where week_start in (select starts from weeks intersect select starts + 7 from weeks)"""


def sla_limit_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the breach rate if each policy's limit applied to all tickets of its priority.

    Returns one row per policy, evaluated on all rows regardless of plan or date, to show which
    limits could be offered to all customers.
    """
    policies = table(spark, data_dir, "sla_policies")
    return compliance.limit_what_if(read_raw_tickets(spark, data_dir), policies)


LIMIT_WHAT_IF_SQL = f"""{WITH_TICKETS}
select policy_id, priority, limit_hours, count(ticket_id) as tickets,
    count(ticket_id) filter (hours is null or hours > limit_hours) as breaches,
    100 * breaches / nullif(tickets, 0) as breach_rate
from sla_policies left join judged using (priority) group by policy_id, priority, limit_hours"""


def plan_sla_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SLA compliance using the policy in effect for the customer's plan at ticket creation.

    Returns one row per plan, priority and policy. Rows with no matching policy are counted, but
    their breach metrics are null.
    """
    accounts, policies = (
        table(spark, data_dir, name) for name in (ACCOUNTS, "sla_policies")
    )
    return compliance.plan_compliance(
        read_raw_tickets(spark, data_dir), accounts, policies
    )


PLAN_COMPLIANCE_SQL = f"""{WITH_TICKETS},
covered as (
    select support_plan, priority, hours, (
        select policy_id from sla_policies p
        where p.support_plan = a.support_plan and p.priority = t.priority
            and valid_from <= creation_date
        order by valid_from desc, policy_id desc limit 1
    ) as policy_id
    from judged t left join customer_accounts a using (customer_id)
)
select covered.support_plan, covered.priority, policy_id, limit_hours, count(*) as tickets,
    sum((coalesce(hours, 'infinity') > limit_hours)::int)::bigint as breaches,
    100 * breaches / tickets as breach_rate
from covered left join sla_policies using (policy_id) group by 1, 2, 3, 4"""


def business_hours_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute resolution time and SLA status counting only local business hours.

    Returns one row per distinct ticket with creation and resolution dates. Business hours are
    Monday to Friday, 09:00 to 17:00 in the customer's time zone (UTC if missing or invalid), so
    nights and weekends do not count toward a breach.
    """
    accounts = table(spark, data_dir, ACCOUNTS)
    return compliance.business_hours_sla(read_raw_tickets(spark, data_dir), accounts)


BUSINESS_HOURS_SLA_SQL = f"""{WITH_TICKETS},
zones as ({ZONES_SQL}),
spans as (
    select ticket_id, sla_limit, coalesce(zones.time_zone, 'UTC') as zone_name,
        date_trunc('second', timezone(zone_name, creation_date)) as starts,
        date_trunc('second', timezone(zone_name, resolution_date)) as ends, hours > 0 as later
    from uniques left join zones using (customer_id) where hours is not null
),
days as (
    select *, unnest(generate_series(starts::date, greatest(starts, ends)::date, interval 1 day))
        as day
    from spans
),
worked as (
    select *, epoch(least(ends, day + interval 17 hour) - greatest(starts, day + interval 9 hour))
        as overlap
    from days
)
select ticket_id, zone_name as time_zone,
    coalesce(sum(overlap) filter (later and overlap > 0 and isodow(day) <= 5), 0)::bigint
        as business_seconds,
    case when sla_limit is null then 'Unknown' when business_seconds <= 3600 * sla_limit
        then 'Within SLA' else 'Breached SLA' end as sla_status
from worked group by ticket_id, zone_name, sla_limit"""


def sla_attainment_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of tickets that would meet each whole-hour SLA limit, per priority.

    Use this to choose SLA limits. The denominator includes all rows, so unresolved tickets keep
    the curve below 100%.
    """
    return compliance.attainment_curve(read_raw_tickets(spark, data_dir))


ATTAINMENT_CURVE_SQL = f"""{WITH_TICKETS},
needs as (
    select priority, if(hours < 0, 0, ceil(hours))::bigint as limit_hours,
        count(*) over (partition by priority) as all_tickets
    from judged
)
select priority, limit_hours, count(*) as tickets,
    sum(count(*)) over (partition by priority order by limit_hours)::bigint as met_tickets,
    100 * met_tickets / all_tickets as met_rate
from needs where limit_hours is not null group by priority, limit_hours, all_tickets"""
