"""Queries on customers, accounts and contact patterns."""

from pyspark.sql import DataFrame, SparkSession

from desklens.operators import contacts, customers, enrich
from desklens.queries.inputs import (
    ACCOUNTS,
    CUSTOMER_METRICS_COLUMNS_SQL,
    WITH_TICKETS,
    ascii_upper_sql,
    read_enriched_tickets,
    read_raw_tickets,
    seconds_sql,
    table,
)


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ticket count, mean satisfaction and SLA breaches per customer.

    Includes all rows. Those without a customer are grouped under a null id.
    """
    return enrich.customer_metrics(read_enriched_tickets(spark, data_dir))


CUSTOMER_METRICS_SQL = f"""{WITH_TICKETS}
select customer_id, {CUSTOMER_METRICS_COLUMNS_SQL} from judged group by all"""


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customer metrics with account details and the support plan's breach rate.

    One row per customer that has an account, tickets or both. Intended for account managers.
    """
    accounts = table(spark, data_dir, ACCOUNTS)
    return customers.customer_scorecard(
        read_enriched_tickets(spark, data_dir), accounts
    )


CUSTOMER_SCORECARD_SQL = f"""{WITH_TICKETS},
metrics as (select customer_id, {CUSTOMER_METRICS_COLUMNS_SQL} from processed group by all)
select customer_id, a.customer_id is not null as has_account, account_name, support_plan,
    coalesce(m.total_tickets, 0) as total_tickets, coalesce(m.sla_breaches, 0) as sla_breaches,
    avg_satisfaction, 100 * m.sla_breaches / m.total_tickets as breach_rate,
    100 * sum(m.sla_breaches) over plan / sum(m.total_tickets) over plan as plan_breach_rate
from customer_accounts a full join metrics m using (customer_id)
window plan as (partition by support_plan)"""


def top_breached_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers with the most SLA breaches in each month.

    Useful for proactive outreach. Ties are broken by customer id.
    """
    return customers.top_breached_customers(read_enriched_tickets(spark, data_dir))


TOP_BREACHED_CUSTOMERS_SQL = f"""{WITH_TICKETS},
monthly as (
    select strftime(created, '%Y-%m') as month, customer_id, {CUSTOMER_METRICS_COLUMNS_SQL}
    from processed where created is not null group by all
)
select month,
    row_number() over (partition by month order by sla_breaches desc, customer_id)::int as position,
    customer_id, sla_breaches, total_tickets
from monthly where sla_breaches > 0 qualify position <= 10"""


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by ticket volume with their cumulative share, for Pareto analysis."""
    return customers.customer_concentration(read_raw_tickets(spark, data_dir))


CUSTOMER_CONCENTRATION_SQL = f"""{WITH_TICKETS},
counts as (select customer_id, count(*) as total_tickets from processed group by all)
select *, row_number() over ranking as position,
    sum(total_tickets) over ranking::bigint as running_tickets,
    100 * running_tickets / sum(total_tickets) over () as running_share_pct
from counts window ranking as (order by total_tickets desc, customer_id)"""


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track weekly support activity for customer cohorts, defined by the week of the first ticket.

    One row per cohort and week offset in which any of the cohort's customers filed a ticket.
    """
    return customers.customer_cohorts(read_raw_tickets(spark, data_dir))


CUSTOMER_COHORTS_SQL = f"""{WITH_TICKETS},
dated as (
    select customer_id, date_trunc('week', created)::date as week
    from processed where created is not null
),
firsts as (select customer_id, min(week) as first_week from dated group by all),
sizes as (select first_week, count(*) as size from firsts group by all)
select first_week, ((week - first_week) // 7)::int as weeks_later,
    count(distinct customer_id) as customers, 100 * customers / size as share_pct
from dated join firsts using (customer_id) join sizes using (first_week) group by 1, 2, size"""


def customer_breach_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's longest and current SLA breach streak, as an early warning.

    A customer's distinct tickets are ordered by creation time, and any ticket that did not breach
    ends a streak.
    """
    return customers.breach_streaks(read_enriched_tickets(spark, data_dir))


BREACH_STREAKS_SQL = f"""{WITH_TICKETS},
numbered as (
    select *, row_number() over (partition by customer_id order by created, ticket_id) as place,
        row_number() over (partition by customer_id, breached order by created, ticket_id) as nth,
        count(*) over (partition by customer_id) as tickets
    from uniques where customer_id is not null and created is not null
),
runs as (
    select customer_id, count(*) filter (breached) as length,
        min(creation_date) filter (breached) as starts, bool_or(place = tickets) as is_last
    from numbered group by customer_id, breached, place - nth
)
select customer_id, max(length) as longest_streak,
    first(starts order by length desc, starts) as streak_start,
    max(length) filter (is_last) as current_streak
from runs group by all"""


def customer_peak_open_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's peak number of concurrently open tickets and when it occurred.

    Counts distinct tickets, each open from its creation until its resolution. This captures the
    peak impact on a customer, which totals do not.
    """
    return customers.peak_open_tickets(read_raw_tickets(spark, data_dir))


PEAK_OPEN_TICKETS_SQL = f"""{WITH_TICKETS},
lasting as (
    select * from uniques where customer_id is not null and created is not null
        and (resolution_date is null or resolution_date > creation_date)
),
steps as (
    select customer_id, creation_date as instant, 1 as step from lasting
    union all select customer_id, resolution_date, -1 from lasting where resolution_date is not null
),
levels as (select *, sum(step) over (partition by customer_id order by instant) as level from steps)
select customer_id, count(*) filter (step = 1) as tickets, max(level)::bigint as peak_open,
    first(instant order by level desc, instant) as peak_at
from levels group by all"""


def repeat_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets filed within a week of a resolution in the same category, a sign of failed fixes.

    One row per matching distinct ticket, with the customer's most recently resolved earlier ticket
    and the seconds since that resolution.
    """
    return contacts.repeat_contacts(read_raw_tickets(spark, data_dir))


REPEAT_CONTACTS_SQL = f"""{WITH_TICKETS}
select t.ticket_id, customer_id, issue_category,
    first(p.ticket_id order by p.resolution_date desc, p.ticket_id) as previous_ticket_id,
    min({seconds_sql("t.creation_date")} - {seconds_sql("p.resolution_date")}) as gap_seconds
from uniques t join uniques p using (customer_id, issue_category)
where p.creation_date < t.creation_date
    and p.resolution_date between t.creation_date - interval 168 hour and t.creation_date
group by all"""


def double_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that a customer resubmitted within ten minutes under a new ticket id.

    These duplicates inflate every count. One row per duplicate, with the number of earlier matches
    and the earliest of them. Descriptions are compared ignoring surrounding spaces and ASCII case.
    """
    return contacts.find_duplicate_submissions(read_raw_tickets(spark, data_dir))


DOUBLE_SUBMISSIONS_SQL = f"""{WITH_TICKETS},
requests as (select *, {ascii_upper_sql("trim(description, ' ')")} as wording from uniques)
select t.ticket_id, customer_id,
    first(p.ticket_id order by p.created, p.ticket_id) as original_ticket_id, count(*) as matches
from requests t join requests p using (customer_id, wording)
where wording <> '' and p.created >= t.created - interval 10 minute
    and (p.created < t.created or p.created = t.created and p.ticket_id < t.ticket_id)
group by all"""


def account_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up customer metrics through the account hierarchy.

    One row per account, covering itself and all its descendants. Each account is counted once,
    even if the hierarchy contains a cycle.
    """
    accounts = table(spark, data_dir, ACCOUNTS)
    return customers.account_tree_rollup(
        read_enriched_tickets(spark, data_dir), accounts
    )


ACCOUNT_TREE_ROLLUP_SQL = f"""{WITH_TICKETS},
members(head, member) as (
    select customer_id, customer_id from customer_accounts
    union
    select head, customer_id from members join customer_accounts on parent_customer_id = member
)
select head as customer_id, count(distinct member) as accounts, count(ticket_id) as total_tickets,
    avg(satisfaction_score) as avg_satisfaction, count(*) filter (breached) as sla_breaches
from members left join judged on judged.customer_id = member group by head"""
