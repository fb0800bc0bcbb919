"""SLA rules shared by all jobs."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from desklens.functions.clock import SECONDS_PER_HOUR, elapsed_seconds

Limits = Mapping[str, int]

# Resolution time limit in hours for each priority, and the three SLA statuses.
SLA_LIMITS: Limits = {"Critical": 4, "High": 8, "Medium": 24, "Low": 48}
WITHIN = "Within SLA"
BREACHED = "Breached SLA"
UNKNOWN = "Unknown"


def resolution_seconds() -> Column:
    """Return whole seconds from creation to resolution; null if either is null. May be negative."""
    return elapsed_seconds("creation_date", "resolution_date")


def resolution_hours() -> Column:
    """Return :func:`resolution_seconds` as fractional hours."""
    return resolution_seconds() / SECONDS_PER_HOUR


def limit_hours(limits: Limits = SLA_LIMITS) -> Column:
    """Return the SLA limit for the ticket's priority, or null if there is no exact match."""
    priority = col("priority")
    return coalesce(*(when(priority == name, hours) for name, hours in limits.items()))


def sla_status(hours: Column, limits: Limits = SLA_LIMITS) -> Column:
    """Return the SLA status. The limit is inclusive; null hours (unresolved) count as a breach."""
    limit = limit_hours(limits)
    return (
        when(limit.isNull(), UNKNOWN).when(hours <= limit, WITHIN).otherwise(BREACHED)
    )


def is_breached() -> Column:
    """Return whether an enriched ticket breached its SLA."""
    return col("sla_status") == BREACHED
