"""Build *enriched* tickets (derived columns) and *processed* tickets (plus customer metrics)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, count_if

from desklens.functions import clock, sla
from desklens.operators.filters import filter_has_customer
from desklens.operators.joins import lookup_join
from desklens.sources.sized import SizedFrame, materialize


def enrich_tickets(
    tickets: DataFrame, limits: sla.Limits = sla.SLA_LIMITS
) -> DataFrame:
    """Add resolution time, creation hour and weekday, and SLA status. Supports streaming input."""
    hours = sla.resolution_hours()
    return tickets.withColumns(
        {
            "resolution_time_hours": hours,
            "creation_hour": clock.utc_hour("creation_date"),
            "creation_day": clock.utc_weekday("creation_date"),
            "sla_status": sla.sla_status(hours, limits),
        }
    )


def customer_metrics(enriched: DataFrame) -> DataFrame:
    """Aggregate tickets, mean satisfaction and breaches per customer. Supports streaming input."""
    return enriched.groupBy("customer_id").agg(
        count("*").alias("total_tickets"),
        avg("satisfaction_score").alias("avg_satisfaction"),
        count_if(sla.is_breached()).alias("sla_breaches"),
    )


def attach_customer_metrics(enriched: DataFrame, metrics: SizedFrame) -> DataFrame:
    """Join :func:`customer_metrics` to each ticket, dropping tickets with no matching customer."""
    joined = lookup_join(enriched, metrics, ["customer_id"], row_counts="total_tickets")
    return joined.select(
        "customer_id", *(name for name in joined.columns if name != "customer_id")
    )


def process_tickets(
    tickets: DataFrame, limits: sla.Limits = sla.SLA_LIMITS
) -> DataFrame:
    """Keep tickets that have a customer, enrich them and attach that customer's metrics."""
    enriched = enrich_tickets(filter_has_customer(tickets), limits)
    return attach_customer_metrics(enriched, materialize(customer_metrics(enriched)))
