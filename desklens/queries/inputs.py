"""Shared query inputs: DataFrame readers and SQL fragments."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from desklens.functions.clock import iana_zones_sql
from desklens.operators.enrich import enrich_tickets
from desklens.operators.filters import filter_has_customer
from desklens.plans import etl
from desklens.sources import files
from desklens.sources.parquet import (
    TABLE_SCHEMAS,
    read_validated,
    read_stream,
    read_table,
)
from desklens.sources.scratch import create_scratch_folder

TICKETS = "support_tickets"
FEED = "ticket_updates"
ACCOUNTS = "customer_accounts"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def validate_tables(spark: SparkSession, data_dir: str) -> None:
    """Check that the tickets table exists and validate the schema of each table present.

    Without this check, a missing column would silently be read as null.
    """
    for table_name, expected_schema in TABLE_SCHEMAS.items():
        if table_name == TICKETS or files.exists(
            spark, table_path(data_dir, table_name)
        ):
            read_validated(spark, table_path(data_dir, table_name), expected_schema)


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory."""
    return read_table(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory as a file stream."""
    return read_stream(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def read_raw_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ticket export."""
    return table(spark, data_dir, TICKETS)


def read_enriched_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and enrich all rows of the ticket export."""
    return enrich_tickets(read_raw_tickets(spark, data_dir))


def read_customer_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and enrich tickets with a customer ID, skipping the ETL's customer metrics join."""
    return enrich_tickets(filter_has_customer(read_raw_tickets(spark, data_dir)))


def store_processed_tickets(spark: SparkSession, data_dir: str) -> str:
    """Write the ETL's processed tickets table to a scratch directory and return its path."""
    output_dir = create_scratch_folder(spark, "etl")
    etl.write_processed_tickets(spark, table_path(data_dir, TICKETS), output_dir)
    return f"{output_dir}/{etl.PROCESSED_TICKETS}"


def seconds_sql(timestamp_expr: str) -> str:
    """Build SQL that floors a timestamp to whole epoch seconds."""
    return f"floor(epoch_us({timestamp_expr}) / 1e6)::bigint"


def ascii_upper_sql(string_expr: str) -> str:
    """Build SQL that uppercases only the ASCII letters in a string."""
    return f"translate({string_expr}, '{ascii_lowercase}', '{ascii_uppercase}')"


def _enriched_sql(source: str) -> str:
    return f"""
    select *,
        make_timestamp(epoch_us(creation_date)) as created,
        ({seconds_sql("resolution_date")} - {seconds_sql("creation_date")}) / 3600 as hours,
        case priority when 'Critical' then 4 when 'High' then 8
            when 'Medium' then 24 when 'Low' then 48 end as sla_limit,
        case when sla_limit is null then 'Unknown' when hours <= sla_limit then 'Within SLA'
            else 'Breached SLA' end as sla_status,
        sla_status = 'Breached SLA' as breached
    from {source}"""


# CTEs for all enriched rows, rows with a customer ID, and deduplicated tickets.
WITH_TICKETS = f"""
with recursive judged as ({_enriched_sql(TICKETS)}),
processed as (select * from judged where customer_id is not null),
uniques as (select distinct * from judged)"""

# Adds CTEs for deduplicated changes, the latest change per ticket, and the merged export.
WITH_FEED = f"""{WITH_TICKETS},
changes as (select distinct * from ticket_updates),
latest as (
    select * from changes
    qualify row_number() over (partition by ticket_id order by updated_at desc, update_id desc) = 1
),
merged as (
    select * exclude (update_id, change_type, updated_at, received_at)
    from latest where change_type <> 'delete'
    union all by name
    select distinct * from support_tickets anti join latest using (ticket_id)
),
current_tickets as ({_enriched_sql("merged")})"""

# Time zone per account, restricted to valid IANA zones.
ZONES_SQL = f"""
    select customer_id, time_zone from customer_accounts where time_zone in ({iana_zones_sql()})"""

CUSTOMER_METRICS_COLUMNS_SQL = """
    count(*) as total_tickets, avg(satisfaction_score) as avg_satisfaction,
    count(*) filter (breached) as sla_breaches"""

MART_METRICS_COLUMNS_SQL = """
    count(*) as total_tickets, avg(hours) as avg_resolution_time,
    avg(satisfaction_score) as avg_satisfaction, count(*) filter (breached) as sla_breaches"""

KPI_COLUMNS_SQL = """
    count(ticket_id) as total_tickets, avg(hours) as avg_resolution,
    100 * avg(breached::int) as sla_breach_rate, avg(satisfaction_score) as avg_satisfaction"""

ENRICHED_COLUMNS_SQL = """
    issue_category, priority, status, creation_date, resolution_date, satisfaction_score,
    description, hours as resolution_time_hours, hour(created)::int as creation_hour,
    (dayofweek(created) + 1)::int as creation_day, sla_status"""
