"""Queries that apply the change feed in batches and analyze ticket lifecycles."""

from pyspark.sql import DataFrame, SparkSession

from desklens.operators import changes
from desklens.plans import history, incremental
from desklens.queries.inputs import (
    CUSTOMER_METRICS_COLUMNS_SQL,
    FEED,
    MART_METRICS_COLUMNS_SQL,
    WITH_FEED,
    read_raw_tickets,
    table,
    table_path,
)
from desklens.settings import shuffle_partitions
from desklens.sources.scratch import create_scratch_folder


def ticket_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, merge the feed into it, and return the current tickets.

    A ticket's latest change fully replaces, inserts or deletes it, regardless of arrival order.
    Unchanged tickets are kept and deduplicated.
    """
    current = incremental.CurrentTickets(spark, create_scratch_folder(spark, "tickets"))
    current.initialize(
        read_raw_tickets(spark, data_dir), buckets=shuffle_partitions(spark)
    )
    current.merge(table(spark, data_dir, FEED))
    return current.read()


CURRENT_TICKETS_SQL = f"{WITH_FEED} select * from merged"


def incremental_daily_metrics(
    spark: SparkSession, data_dir: str, load_days: int = 7
) -> DataFrame:
    """Build the daily mart from the export, apply the feed in batches, and return the mart.

    Each batch rewrites only the days that it affects, through late resolutions, deletions or
    corrected dates. The result is the mart of the current tickets that have a customer.
    """
    mart = incremental.CurrentDailyMetrics(spark, create_scratch_folder(spark, "mart"))
    mart.initialize(
        read_raw_tickets(spark, data_dir), buckets=shuffle_partitions(spark)
    )
    for batch in incremental.split_feed_into_batches(
        table(spark, data_dir, FEED), load_days
    ):
        mart.merge(batch)
    return mart.read()


CURRENT_DAILY_METRICS_SQL = f"""{WITH_FEED}
select strftime(created, '%Y-%m-%d') as date, {MART_METRICS_COLUMNS_SQL}
from current_tickets where customer_id is not null group by all"""


def incremental_processed_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write processed tickets, merge the feed into them, and return their metrics.

    Customer totals are refreshed on all tickets of each customer affected by a change.
    """
    processed = incremental.CurrentProcessedTickets(
        spark, create_scratch_folder(spark, "processed")
    )
    processed.initialize(
        read_raw_tickets(spark, data_dir), buckets=shuffle_partitions(spark)
    )
    processed.merge(table(spark, data_dir, FEED))
    return processed.read().select(
        "ticket_id",
        "customer_id",
        "resolution_time_hours",
        "sla_status",
        "total_tickets",
        "avg_satisfaction",
        "sla_breaches",
    )


CURRENT_PROCESSED_TICKETS_SQL = f"""{WITH_FEED},
customers as (select customer_id, {CUSTOMER_METRICS_COLUMNS_SQL} from current_tickets group by all)
select ticket_id, customer_id, hours as resolution_time_hours, sla_status,
    total_tickets, avg_satisfaction, sla_breaches
from current_tickets join customers using (customer_id)"""


def ticket_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each ticket's status and priority.

    A period runs from ``valid_from`` to ``valid_to`` (null for the current period), and ``changes``
    counts the changes within it. The table supports point-in-time lookups of a ticket's state.
    """
    feed_path = table_path(data_dir, FEED)
    return history.write_status_history(
        spark, feed_path, create_scratch_folder(spark, "history")
    )


STATUS_HISTORY_SQL = f"""{WITH_FEED},
marked as (
    select *, change_type = 'delete' or lag(change_type, 1, 'delete') over life = 'delete'
        or lag(status) over life is distinct from status
        or lag(priority) over life is distinct from priority as turns,
        lead(updated_at) over life as next_at, row_number() over life as step
    from changes window life as (partition by ticket_id order by updated_at, update_id)
),
numbered as (
    select *, sum(turns::int) over (partition by ticket_id order by step) as period from marked
)
select first(update_id order by step) as update_id, ticket_id,
    first(status) as status, first(priority) as priority, min(updated_at) as valid_from,
    last(next_at order by step) as valid_to, count(*) as changes
from numbered where change_type <> 'delete' group by ticket_id, period"""


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per status at the end of each day of the feed, to show where backlog grows.

    Exported tickets count under their exported status until they change, and new tickets from their
    first change, until they are deleted. A status without tickets on a day has no row.
    """
    return changes.daily_status_counts(
        read_raw_tickets(spark, data_dir), table(spark, data_dir, FEED)
    )


DAILY_STATUS_COUNTS_SQL = f"""{WITH_FEED},
dated as (select *, make_timestamp(epoch_us(updated_at))::date as changed_on from changes),
calendar as (
    select unnest(generate_series(min(changed_on), max(changed_on), interval 1 day))::date as day
    from dated
),
states as (
    select day, status, change_type
    from calendar join (from dated union all by name from support_tickets)
        on coalesce(changed_on <= day, true)
    qualify row_number() over (
        partition by day, ticket_id order by updated_at desc nulls last, update_id desc) = 1
)
select day, status, count(*) as tickets
from states where change_type is distinct from 'delete' group by all"""


def feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the feed for missing, conflicting or mistimed changes before merging.

    One row per change and violated rule: an unknown change type, an insert of an existing ticket,
    an update or delete of an unknown or just-deleted ticket, the same timestamp as the previous
    change, or ``received_at`` before ``updated_at``. The merge accepts all of these silently.
    """
    return changes.audit_feed(
        read_raw_tickets(spark, data_dir), table(spark, data_dir, FEED)
    )


FEED_FAULTS_SQL = f"""{WITH_FEED},
steps as (
    select *, lag(update_id) over life as previous_update_id, lag(updated_at) over life as last_at,
        lag(change_type) over life as last_type, change_type in ('update', 'delete') as alters,
        ticket_id in (select ticket_id from support_tickets) as exported
    from changes window life as (partition by ticket_id order by updated_at, update_id)
),
faults as (
    select *, unnest([
        if(change_type <> 'insert' and not alters, 'unknown_type', null),
        if(change_type = 'insert' and coalesce(last_type <> 'delete', exported),
            'insert_of_existing', null),
        if(alters and last_type is null and not exported, 'missing_insert', null),
        if(alters and last_type = 'delete', 'after_delete', null),
        if(updated_at = last_at, 'same_time', null),
        if(received_at < updated_at, 'received_early', null)]) as rule
    from steps
)
select update_id, rule, ticket_id, updated_at, previous_update_id
from faults where rule is not null"""


def sla_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the export's SLA results with those after applying the feed.

    Counts distinct tickets per pair of SLA statuses before and after the feed, with ``Absent``
    where the ticket does not exist. It shows, for example, how many open tickets that counted as
    breached were then resolved in time.
    """
    return changes.sla_restatement(
        read_raw_tickets(spark, data_dir), table(spark, data_dir, FEED)
    )


SLA_RESTATEMENT_SQL = f"""{WITH_FEED},
ids as (select ticket_id from support_tickets union select ticket_id from changes)
select coalesce(uniques.sla_status, 'Absent') as sla_before,
    coalesce(current_tickets.sla_status, 'Absent') as sla_after, count(*) as tickets
from ids left join uniques using (ticket_id) left join current_tickets using (ticket_id)
group by all"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions and compute the mean wait before each.

    One row per pair of consecutive, different statuses in the feed. ``share_pct`` is relative to
    all transitions out of ``from_status``.
    """
    return changes.status_transitions(table(spark, data_dir, FEED))


STATUS_TRANSITIONS_SQL = f"""{WITH_FEED},
stays as (
    select * from changes where status is not null and change_type <> 'delete'
    qualify status is distinct from
        lag(status) over (partition by ticket_id order by updated_at, update_id)
),
moves as (
    select ticket_id, status as from_status, lead(status) over life as to_status,
        (epoch_us(lead(updated_at) over life) - epoch_us(updated_at)) / 36e8 as wait
    from stays window life as (partition by ticket_id order by updated_at, update_id)
)
select from_status, to_status, count(*) as moves, count(distinct ticket_id) as tickets,
    avg(wait) as avg_wait_hours,
    100 * count(*) / sum(count(*)) over (partition by from_status) as share_pct
from moves where to_status is not null group by from_status, to_status"""


def reopen_escalation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of tickets that were ever escalated or reopened, per category.

    An export cannot show this, because it holds only the latest status. Each ticket in the feed
    counts under its latest category, and as reopened if an open status ever followed a terminal one.
    """
    return changes.reopen_escalation_rates(table(spark, data_dir, FEED))


REOPEN_ESCALATION_RATES_SQL = f"""{WITH_FEED},
marked as (
    select *, bool_or(status in ('Resolved', 'Closed'))
        over (partition by ticket_id order by updated_at, update_id) as was_finished
    from changes where change_type <> 'delete'
),
lives as (
    select last(issue_category order by updated_at, update_id) as issue_category,
        count(*) filter (status = 'Escalated') > 0 as was_escalated,
        count(*) filter (was_finished and status in ('New', 'In Progress', 'Escalated')) > 0
            as was_reopened
    from marked group by ticket_id
)
select issue_category, count(*) as tickets, count(*) filter (was_escalated) as escalated,
    count(*) filter (was_reopened) as reopened, 100 * avg(was_escalated::int) as escalation_rate,
    100 * avg(was_reopened::int) as reopen_rate
from lives group by all"""


def triage_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count category and priority corrections made after filing, to identify triage errors.

    One row per ``field``, initial label and differing final label. ``share_pct`` is relative to
    all new tickets in the feed with that initial label.
    """
    return changes.triage_corrections(table(spark, data_dir, FEED))


TRIAGE_CORRECTIONS_SQL = f"""{WITH_FEED},
filed as (
    select * from changes where change_type = 'insert'
    qualify row_number() over (partition by ticket_id order by updated_at, update_id) = 1
),
ended as (
    select * from changes where change_type <> 'delete'
    qualify row_number() over (partition by ticket_id order by updated_at desc, update_id desc) = 1
),
labels as (
    select unnest(['issue_category', 'priority']) as field,
        unnest([filed.issue_category, filed.priority]) as filed_as,
        unnest([ended.issue_category, ended.priority]) as corrected_to
    from filed join ended using (ticket_id)
)
select field, filed_as, corrected_to, count(*) as tickets,
    100 * count(*) / sum(count(*)) over (partition by field, filed_as) as share_pct
from labels group by field, filed_as, corrected_to
qualify filed_as is distinct from corrected_to"""
