"""Streaming queries. Each runs until all available files of its source table are processed."""

from pyspark.sql import DataFrame, SparkSession

from desklens.queries.inputs import (
    ENRICHED_COLUMNS_SQL,
    FEED,
    KPI_COLUMNS_SQL,
    MART_METRICS_COLUMNS_SQL,
    TICKETS,
    WITH_FEED,
    WITH_TICKETS,
    read_raw_tickets,
    seconds_sql,
    stream_table,
)
from desklens.settings import shuffle_partitions
from desklens.sources.scratch import create_scratch_folder
from desklens.streaming import alerts, feed, tickets


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming tickets with resolution time, calendar fields and SLA status.

    Every input row is appended once, including duplicates and rows without a customer.
    """
    job = tickets.EnrichedTickets(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, TICKETS))


ENRICHED_TICKETS_SQL = f"""{WITH_TICKETS}
select ticket_id, customer_id, {ENRICHED_COLUMNS_SQL} from judged"""


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily mart from the ticket stream.

    The result matches the batch mart's rows with a non-null date, however late a ticket arrives.
    """
    job = tickets.DailyMetrics(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, TICKETS))


DATED_METRICS_SQL = f"""{WITH_TICKETS}
select strftime(created, '%Y-%m-%d') as date, {MART_METRICS_COLUMNS_SQL}
from processed where created is not null group by all"""


def stream_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update per-customer metrics from the ticket stream."""
    job = tickets.CustomerMetrics(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, TICKETS))


def stream_sliding_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per category in one-hour windows that slide every 15 minutes.

    Each distinct ticket falls into four windows. Critical tickets are also counted separately to
    help detect ongoing outages.
    """
    job = tickets.SlidingVolume(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, TICKETS))


SLIDING_VOLUME_SQL = f"""{WITH_TICKETS},
windows as (
    select *, 900 * (floor({seconds_sql("created")} / 900) - unnest(range(4))) as starts
    from uniques where created is not null
)
select to_timestamp(starts) as window_start, to_timestamp(starts + 3600) as window_end,
    issue_category, count(*) as tickets,
    count(*) filter (priority = 'Critical') as critical_tickets
from windows group by all"""


def stream_contact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's tickets into sessions so that staff can handle them together.

    A gap of more than 30 minutes between distinct tickets starts a new session. A late-arriving
    ticket can merge two sessions.
    """
    job = tickets.ContactSessions(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, TICKETS))


CONTACT_SESSIONS_SQL = f"""{WITH_TICKETS},
gaps as (
    select *, created > lag(created) over (partition by customer_id order by created)
        + interval 30 minute as apart
    from uniques where customer_id is not null and created is not null
),
numbered as (
    select *, count(*) filter (apart) over (partition by customer_id order by created) as burst
    from gaps
)
select customer_id, min(creation_date) as session_start, max(creation_date) as session_end,
    count(*) as tickets
from numbered group by customer_id, burst"""


def stream_ticket_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed and return the latest version of each ticket.

    Deleted tickets are excluded. An out-of-order change neither overwrites a newer one nor
    restores a deleted ticket.
    """
    job = feed.LatestTickets(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, FEED))


LATEST_TICKETS_SQL = f"""{WITH_FEED}
select * exclude (update_id, change_type, updated_at, received_at), update_id, updated_at
from latest where change_type <> 'delete'"""


def stream_dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize per-priority KPIs from the ticket export and update them from the change feed.

    The KPIs cover current tickets that have a customer and are rewritten after every micro-batch.
    """
    job = feed.DashboardFigures(spark, create_scratch_folder(spark, "stream"))
    job.initialize(read_raw_tickets(spark, data_dir), buckets=shuffle_partitions(spark))
    return job.catch_up(stream_table(spark, data_dir, FEED))


CURRENT_FIGURES_SQL = f"""{WITH_FEED}
select priority, {KPI_COLUMNS_SQL}
from current_tickets where customer_id is not null group by all"""


def stream_breach_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active alerts for new tickets that were not resolved by their SLA deadline.

    The deadline is derived from the ticket's first insert, and the current time is the latest event
    time in the feed. A late change showing an on-time resolution or deletion retracts the alert.
    """
    job = alerts.BreachAlerts(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, FEED))


BREACH_ALERTS_SQL = f"""{WITH_FEED},
watched as (
    select ticket_id, customer_id, priority, {seconds_sql("creation_date")} + 3600 * case priority
        when 'Critical' then 4 when 'High' then 8 when 'Medium' then 24 when 'Low' then 48 end
        as due
    from changes where change_type = 'insert'
    qualify row_number() over (partition by ticket_id order by updated_at, update_id) = 1
)
select ticket_id, customer_id, priority, to_timestamp(due) as due_at from watched
where due < (select {seconds_sql("max(updated_at)")} from changes) and not exists (
    select 1 from changes where changes.ticket_id = watched.ticket_id and (
        {seconds_sql("resolution_date")} <= due
        or change_type = 'delete' and {seconds_sql("updated_at")} <= due
    )
)"""


def stream_pickup_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new ticket's pickup time, or null if it was not picked up within 24 hours.

    A ticket is picked up when it first has a valid status other than New.
    """
    job = feed.PickupTimes(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, FEED))


PICKUP_TIMES_SQL = f"""{WITH_FEED},
opened as (
    select ticket_id, min(updated_at) as opened_at
    from changes where change_type = 'insert' group by all
)
select ticket_id, opened_at, min(updated_at) filter (
        status in ('In Progress', 'Escalated', 'Resolved', 'Closed')
        and updated_at between opened_at and opened_at + interval 24 hour
    ) as picked_up_at,
    {seconds_sql("picked_up_at")} - {seconds_sql("opened_at")} as wait_seconds
from opened join changes using (ticket_id) group by ticket_id, opened_at"""


def stream_late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate changes, separate late arrivals and report feed freshness.

    A change is late if it was received more than an hour after its event time. The result has one
    row per event hour, with counts of deliveries, distinct and late changes, and the maximum delay.
    """
    job = feed.FeedFreshness(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, FEED))


FEED_FRESHNESS_SQL = f"""
with delays as (
    select *, {seconds_sql("received_at")} - {seconds_sql("updated_at")} as delay
    from ticket_updates
)
select to_timestamp(3600 * floor({seconds_sql("updated_at")} / 3600)) as hour_start,
    count(*) as deliveries, count(distinct update_id) as changes,
    count(distinct update_id) filter (delay > 3600) as late_changes, max(delay) as max_delay_seconds
from delays group by all"""
