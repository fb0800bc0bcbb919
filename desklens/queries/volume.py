"""Queries for ticket volume trends and their drivers."""

from pyspark.sql import DataFrame, SparkSession

from desklens.operators import volume
from desklens.queries.inputs import (
    ACCOUNTS,
    WITH_TICKETS,
    ZONES_SQL,
    read_customer_tickets,
    read_enriched_tickets,
    read_raw_tickets,
    table,
)


def weekly_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's weekly volume, share and week-over-week change.

    Weeks start on Monday and include all rows with a creation date. Partial weeks are not adjusted.
    """
    return volume.weekly_category_trend(read_raw_tickets(spark, data_dir))


WEEKLY_CATEGORY_TREND_SQL = f"""{WITH_TICKETS},
weeks as (
    select issue_category, date_trunc('week', created)::date as week_start, count(*) as tickets
    from judged where created is not null group by all
)
select w.*, coalesce(p.tickets, 0) as previous_tickets,
    100 * (w.tickets - p.tickets) / p.tickets as change_pct,
    100 * w.tickets / sum(w.tickets) over (partition by w.week_start) as share_pct
from weeks w left join weeks p
    on w.issue_category is not distinct from p.issue_category and p.week_start = w.week_start - 7"""


def weekday_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, resolution time and breach rate per hour of the week, for shift planning.

    Covers processed tickets and always returns 168 rows. Days run from 1 (Sunday) to 7 (Saturday).
    """
    return volume.weekday_hour_load(read_customer_tickets(spark, data_dir))


WEEKDAY_HOUR_LOAD_SQL = f"""{WITH_TICKETS}
select (slot // 24 + 1)::int as creation_day, (slot % 24)::int as creation_hour,
    count(ticket_id) as tickets, avg(hours) as avg_resolution,
    100 * avg(breached::int) as breach_rate
from range(168) week(slot) left join processed on slot = 24 * dayofweek(created) + hour(created)
group by all"""


def local_hour_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly ticket distribution in customer local time, per time zone.

    Counts all rows with a creation date and accounts for daylight saving time. Customers without a
    valid time zone default to UTC.
    """
    return volume.local_hour_pattern(
        read_raw_tickets(spark, data_dir), table(spark, data_dir, ACCOUNTS)
    )


LOCAL_HOUR_PATTERN_SQL = f"""
with zones as ({ZONES_SQL}),
hourly as (
    select coalesce(zones.time_zone, 'UTC') as time_zone,
        hour(timezone(coalesce(zones.time_zone, 'UTC'), creation_date))::int as local_hour,
        count(*) as tickets
    from support_tickets left join zones using (customer_id)
    where creation_date is not null group by all
)
select *, 100 * tickets / sum(tickets) over (partition by time_zone) as share_pct from hourly"""


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly volume spikes per category, which can indicate an outage.

    An hour is flagged if it has at least three distinct tickets and more than three times the
    ``baseline``, the mean for the same hour over the previous seven days.
    """
    return volume.volume_spikes(read_raw_tickets(spark, data_dir))


VOLUME_SPIKES_SQL = f"""{WITH_TICKETS},
hourly as (
    select issue_category, date_trunc('hour', created) as starts, count(*) as tickets
    from uniques where created is not null group by all
),
compared as (
    select h.issue_category, h.starts, h.tickets, coalesce(sum(p.tickets), 0) as earlier
    from hourly h left join hourly p
        on h.issue_category is not distinct from p.issue_category
        and hour(h.starts) = hour(p.starts)
        and p.starts between h.starts - interval 7 day and h.starts - interval 1 day
    group by all
)
select issue_category, timezone('UTC', starts) as hour_start, tickets, earlier / 7 as baseline
from compared where tickets >= 3 and 7 * tickets > 3 * earlier
    and starts >= (select min(starts) from hourly) + interval 7 day"""


def error_code_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets, customers and SLA breaches per error code mentioned in descriptions.

    Codes look like ``ERR-2074``. Each distinct ticket counts once per code it mentions, so the
    result shows engineering which errors cause the most support load.
    """
    return volume.error_code_impact(read_enriched_tickets(spark, data_dir))


# DuckDB regexes do not support lookarounds, so wrap each alphanumeric token in delimiters instead.
ERROR_CODE_IMPACT_SQL = rf"""{WITH_TICKETS},
quotes as (
    select *, unnest(list_distinct(regexp_extract_all(
        regexp_replace(description, '[A-Za-z0-9]+', '<\0>', 'g'), '<ERR>-<(\d\d\d\d)>', 1
    ))) as digits
    from uniques
)
select 'ERR-' || digits as error_code, count(*) as tickets,
    count(distinct customer_id) as customers, count(*) filter (breached) as sla_breaches,
    min(creation_date) as first_seen
from quotes group by all"""
