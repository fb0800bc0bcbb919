"""Filters that select the tickets included in reports."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from desklens.functions.sla import is_breached
from desklens.schema import FINISHED_STATUSES

Selection = Iterable[str | None] | None


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with no nulls in ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    for column in columns:
        df = df.where(col(column).isNotNull())
    return df


def filter_has_customer(tickets: DataFrame) -> DataFrame:
    """Keep tickets that have a customer id, which are the ones the ETL retains."""
    return filter_not_null(tickets, "customer_id")


def filter_resolved(tickets: DataFrame) -> DataFrame:
    """Keep tickets with both a creation and a resolution date, regardless of status."""
    return filter_not_null(tickets, "creation_date", "resolution_date")


def filter_unresolved(tickets: DataFrame) -> DataFrame:
    """Keep tickets with a creation date but no resolution date, regardless of status."""
    return filter_not_null(tickets, "creation_date").where(
        col("resolution_date").isNull()
    )


def filter_rated(tickets: DataFrame) -> DataFrame:
    """Keep tickets with a satisfaction score."""
    return filter_not_null(tickets, "satisfaction_score")


def filter_finished(tickets: DataFrame) -> DataFrame:
    """Keep tickets whose status is in ``FINISHED_STATUSES``."""
    return tickets.where(col("status").isin(*FINISHED_STATUSES))


def breached(enriched: DataFrame) -> DataFrame:
    """Keep tickets that breached their SLA."""
    return enriched.where(is_breached())


def filter_by_priority(tickets: DataFrame, priorities: Selection) -> DataFrame:
    """Keep tickets whose priority is in ``priorities``.

    A ``None`` entry matches a null priority. An empty selection keeps all tickets.
    """
    selected = list(priorities or ())
    if not selected:
        return tickets
    priority = col("priority")
    is_selected = priority.isin([name for name in selected if name is not None])
    return tickets.where(
        is_selected | priority.isNull() if None in selected else is_selected
    )


def deduplicate_tickets(tickets: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per ticket with its id and ``columns``.

    Assumes rows that share an id are exact duplicates. Projecting first keeps unused columns,
    especially the description, out of the shuffle.
    """
    return tickets.select("ticket_id", *columns).distinct()
