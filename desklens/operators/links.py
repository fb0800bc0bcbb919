"""Incident clusters and duplicate chains derived from ticket links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, max_by, struct

from desklens.operators.filters import filter_not_null
from desklens.operators.graphs import connected_components, find_roots
from desklens.operators.joins import reduce_for_keys, lookup_join
from desklens.sources.sized import SizedFrame, materialize, measure_size

DUPLICATE_OF = "duplicate_of"


def incident_clusters(links: DataFrame, tickets: DataFrame) -> DataFrame:
    """Group linked tickets into incidents, each identified by its smallest ticket id.

    Returns every linked id with its incident's size and number of affected customers.
    """
    edges = links.select(
        col("ticket_id").alias("a"), col("linked_ticket_id").alias("b")
    )
    members = connected_components(edges).select("component", ticket_id="node")
    incidents = (
        members.frame.join(
            _lookup_ticket_values(members, tickets, "customer_id"), "ticket_id", "left"
        )
        .groupBy("component")
        .agg(
            F.min("ticket_id").alias("incident_id"),
            count("*").alias("incident_tickets"),
            count_distinct("customer_id").alias("incident_customers"),
        )
    )
    enriched = lookup_join(
        members.frame,
        materialize(incidents),
        ["component"],
        row_counts="incident_tickets",
    )
    return enriched.select(
        "ticket_id", "incident_id", "incident_tickets", "incident_customers"
    )


def duplicate_chain_masters(links: DataFrame, tickets: DataFrame) -> DataFrame:
    """Resolve each duplicate ticket to the master at the end of its ``duplicate_of`` chain.

    Only a ticket's latest such link is followed. A chain that runs into a cycle has no master.
    """
    duplicate_links = links.where(
        (col("link_type") == DUPLICATE_OF)
        & (col("ticket_id") != col("linked_ticket_id"))
    )
    latest_target = max_by("linked_ticket_id", struct("linked_at", "link_id")).alias(
        "target"
    )
    chains = find_roots(
        duplicate_links.groupBy(col("ticket_id").alias("node")).agg(latest_target)
    )
    masters = measure_size(chains.select(col("root").alias("ticket_id"))).view(
        DataFrame.distinct
    )
    resolutions = _lookup_ticket_values(masters, tickets, "resolution_date").toDF(
        "root", "resolution_date"
    )
    return lookup_join(chains, materialize(resolutions), ["root"], "left").select(
        col("node").alias("ticket_id"),
        col("root").alias("master_ticket_id"),
        col("hops").cast("int"),
        col("resolution_date").alias("master_resolution_date"),
    )


def _lookup_ticket_values(
    ticket_ids: SizedFrame, tickets: DataFrame, column: str
) -> DataFrame:
    """Return one row per requested ``ticket_id`` with a non-null value in ``column``."""
    non_null = filter_not_null(tickets, column).select("ticket_id", column)
    return reduce_for_keys(non_null, ticket_ids.select("ticket_id"), DataFrame.distinct)
