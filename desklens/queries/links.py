"""Incident clustering and duplicate resolution based on staff-created ticket links."""

from pyspark.sql import DataFrame, SparkSession

from desklens.operators import links
from desklens.queries.inputs import WITH_TICKETS, read_raw_tickets, table


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked tickets into incidents, with ticket and affected customer counts.

    An incident is a connected component over links of any type, identified by its smallest ticket
    ID. Returns one row per linked ticket ID.
    """
    ticket_links = table(spark, data_dir, "ticket_links")
    return links.incident_clusters(ticket_links, read_raw_tickets(spark, data_dir))


INCIDENT_CLUSTERS_SQL = f"""{WITH_TICKETS},
edges(a, b) as (
    select ticket_id, linked_ticket_id from ticket_links
    union all select linked_ticket_id, ticket_id from ticket_links
),
reached(origin, ticket_id) as (
    (select a, a from edges group by a having a <= min(b))
    union
    select origin, b from reached join edges on a = ticket_id where b > origin
),
members as (select ticket_id, min(origin) as incident_id from reached group by all)
select ticket_id, incident_id, count(*) over incident as incident_tickets,
    count(distinct customer_id) over incident as incident_customers
from members left join uniques using (ticket_id) window incident as (partition by incident_id)"""


def duplicate_chain_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each duplicate ticket to its master ticket and the master's resolution date.

    Follows each ticket's latest ``duplicate_of`` link transitively; ``hops`` is the number of
    links followed. A chain that leads to a cycle has no master.
    """
    ticket_links = table(spark, data_dir, "ticket_links")
    return links.duplicate_chain_masters(
        ticket_links, read_raw_tickets(spark, data_dir)
    )


DUPLICATE_CHAIN_MASTERS_SQL = f"""{WITH_TICKETS},
pointers as (
    select ticket_id, last(linked_ticket_id order by linked_at, link_id) as target
    from ticket_links where link_type = 'duplicate_of' and ticket_id <> linked_ticket_id
    group by all
),
chains(ticket_id, master, hops) as (
    select ticket_id, target, 1 from pointers where target not in (select ticket_id from pointers)
    union all
    select pointers.ticket_id, master, hops + 1
    from chains join pointers on target = chains.ticket_id
)
select pointers.ticket_id, master as master_ticket_id, hops,
    resolution_date as master_resolution_date
from pointers left join chains using (ticket_id) left join uniques on uniques.ticket_id = master"""
