"""Batch ETL pipeline from raw tickets to data marts."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_micros

from desklens.operators.summaries import dataset_statistics
from desklens.plans import etl
from desklens.plans.backfill import DailyBackfill
from desklens.plans.release import Releases
from desklens.queries.inputs import (
    CUSTOMER_METRICS_COLUMNS_SQL,
    ENRICHED_COLUMNS_SQL,
    FEED,
    MART_METRICS_COLUMNS_SQL,
    TICKETS,
    WITH_FEED,
    WITH_TICKETS,
    read_raw_tickets,
    table_path,
)
from desklens.sources.scratch import create_scratch_folder

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_DEFAULT_SAMPLE_END = datetime(2024, 4, 1, tzinfo=UTC)


def ticket_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL, which also writes both marts, and return the stored processed tickets.

    Each row with a customer ID is enriched with resolution time, creation hour and weekday, SLA
    status, and the customer's ticket count, mean satisfaction and breach count. Reports and
    dashboards read this table instead of recomputing those columns.
    """
    output = etl.run_etl(
        spark, table_path(data_dir, TICKETS), create_scratch_folder(spark, "etl")
    )
    return output.processed_tickets


PROCESSED_TICKETS_SQL = f"""{WITH_TICKETS},
customers as (select customer_id, {CUSTOMER_METRICS_COLUMNS_SQL} from processed group by all)
select customer_id, ticket_id, {ENRICHED_COLUMNS_SQL}, total_tickets, avg_satisfaction, sla_breaches
from processed join customers using (customer_id)"""


def daily_metrics_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily metrics mart and return the stored rows.

    Aggregates processed tickets by creation date into volume, mean resolution time, mean
    satisfaction and breach count. Undated tickets are grouped under a null ``date``, and days
    without tickets are omitted.
    """
    output_dir = create_scratch_folder(spark, "mart")
    return etl.write_daily_metrics(spark, table_path(data_dir, TICKETS), output_dir)


DAILY_METRICS_SQL = f"""{WITH_TICKETS}
select strftime(created, '%Y-%m-%d') as date, {MART_METRICS_COLUMNS_SQL} from processed group by all"""


def category_metrics_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the category metrics mart and return the stored rows.

    Aggregates processed tickets by issue category into volume, mean resolution time, mean
    satisfaction and breach count.
    """
    output_dir = create_scratch_folder(spark, "mart")
    return etl.write_category_metrics(spark, table_path(data_dir, TICKETS), output_dir)


CATEGORY_METRICS_SQL = f"""{WITH_TICKETS}
select issue_category, {MART_METRICS_COLUMNS_SQL} from processed group by all"""


def raw_ticket_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the export, write it as the raw dataset, and return the stored row counts.

    Rejects an export with a schema mismatch or a missing ticket ID. The counts (total, per
    category and per priority) serve as a sanity check on the load.
    """
    raw_tickets = etl.run_raw_load(
        spark, table_path(data_dir, TICKETS), create_scratch_folder(spark, "raw")
    )
    return dataset_statistics(raw_tickets)


DATASET_STATISTICS_SQL = """
select 'total' as dimension, null::varchar as label, count(*) as tickets from support_tickets
union all select 'issue_category', issue_category, count(*) from support_tickets group by 2
union all select 'priority', priority, count(*) from support_tickets group by 2"""


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw load, ETL and analysis, and reconcile their output datasets.

    Returns one row per dataset with its row, ticket and breach counts. Ticket and breach counts
    must match across the processed tickets and both marts.
    """
    return etl.run_all(
        spark, table_path(data_dir, TICKETS), create_scratch_folder(spark, "run")
    )


RECONCILIATION_SQL = f"""{WITH_TICKETS}
select 'raw' as dataset, count(*) as stored_rows, count(*) as tickets, null::bigint as sla_breaches
from judged
union all
select 'processed_tickets', count(*), count(*), count(*) filter (breached) from processed
union all
select 'daily_metrics', count(distinct [created::date]), count(*), count(*) filter (breached)
from processed
union all
select 'category_metrics', count(distinct [issue_category]), count(*), count(*) filter (breached)
from processed"""


def nightly_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed, quarantine invalid tickets, and publish the ETL tables as one release.

    Returns the published category mart with the quarantined ticket count per category. Readers
    see the previous release until all tables in the new one are written and reconciled.
    """
    releases = Releases(spark, create_scratch_folder(spark, "releases"))
    return releases.publish(
        table_path(data_dir, TICKETS), table_path(data_dir, FEED)
    ).by_category()


PUBLISHED_CATEGORIES_SQL = f"""{WITH_FEED},
checked as (
    select *, coalesce(
        customer_id <> '' and creation_date is not null and sla_limit is not null
        and coalesce(satisfaction_score between 1 and 5, true)
        and (status in ('Resolved', 'Closed') and resolution_date >= creation_date
            or status in ('New', 'In Progress', 'Escalated') and resolution_date is null),
        false) as sound
    from current_tickets
)
select issue_category, count(*) filter (sound) as total_tickets,
    count(*) filter (not sound) as quarantined, avg(hours) filter (sound) as avg_resolution_time,
    avg(satisfaction_score) filter (sound) as avg_satisfaction,
    count(*) filter (sound and breached) as sla_breaches
from checked group by all"""


def sample_ticket_generation(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Generate and write synthetic tickets with the same row count and end time as the export.

    The tickets are valid and uniformly distributed, for demos and load tests without customer
    data. Output is deterministic for a given seed.
    """
    max_creation_expr = unix_micros(F.max("creation_date"))
    row_count, end_micros = (
        read_raw_tickets(spark, data_dir).agg(count("*"), max_creation_expr).first()
    )
    end = (
        _DEFAULT_SAMPLE_END
        if end_micros is None
        else _EPOCH + timedelta(microseconds=end_micros)
    )
    return etl.write_sample_tickets(
        spark, row_count, seed, end, create_scratch_folder(spark, "sample")
    )


def daily_backfill_restart(
    spark: SparkSession, data_dir: str, stop_after: int = 30
) -> DataFrame:
    """Run a partial backfill, resume it in a second run, and summarize each daily partition.

    Returns the row count, distinct ticket and customer counts, and creation time range per day.
    The result does not depend on where the first run stopped. Rows with a null creation date go
    to the ``undated`` partition.
    """
    export_path = table_path(data_dir, TICKETS)
    output_dir = create_scratch_folder(spark, "backfill")
    DailyBackfill(spark, output_dir).run(export_path, max_days=stop_after)
    resumed_backfill = DailyBackfill(spark, output_dir)
    resumed_backfill.run(export_path)
    return resumed_backfill.describe()


DAY_FOLDERS_SQL = f"""{WITH_TICKETS}
select coalesce(strftime(created, '%Y-%m-%d'), 'undated') as date, count(*) as stored_rows,
    count(distinct ticket_id) as tickets, count(distinct customer_id) as customers,
    min(creation_date) as first_created, max(creation_date) as last_created
from processed group by all"""
