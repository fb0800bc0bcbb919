"""Ticket measures, split into additive totals and the metrics derived from them.

Unlike means and rates, totals can be added and subtracted. This lets one scan feed many
groupings, and lets a stored mart be updated incrementally without rereading unchanged tickets.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    rint,
    try_divide,
    try_multiply,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, LongType, StructType

from desklens.functions.clock import SECONDS_PER_HOUR
from desklens.functions.sla import WITHIN, is_breached
from desklens.schema import columns

TOTALS_SCHEMA = StructType(
    columns(
        tickets=LongType(),
        within=LongType(),
        breaches=LongType(),
        timed=LongType(),
        seconds=DoubleType(),
        rated=LongType(),
        score_sum=LongType(),
    )
)


def totals() -> list[Column]:
    """Return aggregates that compute the :data:`TOTALS_SCHEMA` columns from enriched tickets."""
    # Whole seconds sum without rounding error, so results do not depend on row order.
    seconds = rint(col("resolution_time_hours") * SECONDS_PER_HOUR)
    return [
        count("*").alias("tickets"),
        count_if(col("sla_status") == WITHIN).alias("within"),
        count_if(is_breached()).alias("breaches"),
        count("resolution_time_hours").alias("timed"),
        F.sum(seconds).alias("seconds"),
        count("satisfaction_score").alias("rated"),
        F.sum("satisfaction_score").alias("score_sum"),
    ]


def sum_totals() -> list[Column]:
    """Return aggregates that sum each :data:`TOTALS_SCHEMA` column."""
    return [F.sum(name).alias(name) for name in TOTALS_SCHEMA.names]


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the latter is zero."""
    return try_divide(try_multiply(lit(100.0), numerator), denominator)


def avg_hours() -> Column:
    """Compute the mean resolution time in hours from totals."""
    return try_divide("seconds", "timed") / SECONDS_PER_HOUR


def avg_satisfaction() -> Column:
    """Compute the mean satisfaction score from totals."""
    return try_divide("score_sum", "rated")


def breach_rate() -> Column:
    """Compute the breach percentage from totals. The denominator includes tickets with no SLA."""
    return percent("breaches", "tickets")


def customer_metric_columns() -> list[Column]:
    """Return the per-customer metric columns, computed from totals."""
    return [
        col("tickets").alias("total_tickets"),
        avg_satisfaction().alias("avg_satisfaction"),
        col("breaches").alias("sla_breaches"),
    ]


def mart_metric_columns() -> list[Column]:
    """Return the metric columns of the daily and category marts, computed from totals."""
    tickets, satisfaction, breaches = customer_metric_columns()
    return [tickets, avg_hours().alias("avg_resolution_time"), satisfaction, breaches]


def headline_figures() -> dict[str, Column]:
    """Return the four report and dashboard KPIs, keyed by name and computed from totals."""
    return {
        "total_tickets": zeroifnull("tickets"),
        "avg_resolution": avg_hours(),
        "sla_breach_rate": breach_rate(),
        "avg_satisfaction": avg_satisfaction(),
    }


def kpi_columns() -> list[Column]:
    """Return :func:`headline_figures` as aliased columns."""
    return [kpi.alias(name) for name, kpi in headline_figures().items()]
