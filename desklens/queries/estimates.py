"""Approximate aggregation and sampling queries."""

from pyspark.sql import DataFrame, SparkSession

from desklens.operators import estimates
from desklens.queries.inputs import (
    WITH_TICKETS,
    read_customer_tickets,
    read_raw_tickets,
)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per day and over a trailing 30-day window.

    Estimates have a standard error of 0.6%. Daily row counts are exact.
    """
    return estimates.active_customers(read_raw_tickets(spark, data_dir))


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail resolution times per category and priority.

    Uses a single scan with fixed-size sketches, so it is cheap enough for a dashboard. The relative
    rank error is at most 0.001.
    """
    return estimates.resolution_percentiles(read_raw_tickets(spark, data_dir))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers that each account for at least 1% of all tickets.

    There are no false negatives, but customers with a share as low as 0.5% may appear. Counts are
    approximate to avoid building a table of all customers.
    """
    return estimates.heavy_hitter_customers(read_raw_tickets(spark, data_dir))


def approx_dashboard_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ticket count and breach rate from a 10% random sample, with a margin of error."""
    return estimates.dashboard_preview(read_customer_tickets(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 resolved or closed tickets per category and priority for quality review.

    Sampling is based on a hash of the ticket ID, so auditors can reproduce it. A ticket's
    ``weight`` is the number of distinct resolved or closed tickets it represents.
    """
    return estimates.review_sample(read_raw_tickets(spark, data_dir))


REVIEW_SAMPLE_SQL = f"""{WITH_TICKETS}
select ticket_id, issue_category, priority, count(*) over stratum as stratum_tickets,
    stratum_tickets / least(stratum_tickets, 20) as weight
from uniques where status in ('Resolved', 'Closed')
window stratum as (partition by issue_category, priority)
qualify row_number() over (stratum order by sha256('review:' || ticket_id)) <= 20"""
