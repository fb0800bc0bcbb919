"""Support dashboard queries."""

from pyspark.sql import DataFrame, SparkSession

from desklens.operators import summaries
from desklens.operators.enrich import attach_customer_metrics, customer_metrics
from desklens.operators.filters import Selection, filter_by_priority
from desklens.plans.dashboard import PAGE_SIZE, Dashboard, DashboardSession
from desklens.queries.etl import PROCESSED_TICKETS_SQL
from desklens.queries.inputs import (
    KPI_COLUMNS_SQL,
    WITH_TICKETS,
    read_customer_tickets,
    store_processed_tickets,
    table,
)
from desklens.sources.sized import materialize

URGENT_OR_UNTRIAGED = ("Critical", "High", None)
_URGENT_OR_UNTRIAGED_SQL = "priority in ('Critical', 'High') or priority is null"


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs and chart series for each saved filter from the stored processed tickets.

    For each ``selection_id``, returns the four KPIs, counts by category, and the count, mean
    resolution hours and SLA outcomes by priority. All filters share a single scan of the tickets.
    """
    dashboard = Dashboard(spark, store_processed_tickets(spark, data_dir))
    return dashboard.refresh(table(spark, data_dir, "priority_selections"))


_WITH_SELECTIONS = f"""{WITH_TICKETS},
kept as (
    select * from priority_selections left join processed
    on coalesce(len(priorities), 0) = 0 or list_position(priorities, priority) is not null
)"""

DASHBOARD_SERIES_SQL = f"""{_WITH_SELECTIONS},
headline as (select selection_id, {KPI_COLUMNS_SQL} from kept group by all),
ranked as (select * from kept where priority is not null)
select selection_id, 'category_count' as series, issue_category as label, count(*)::double as value
from kept where issue_category is not null group by all
union all select selection_id, 'priority_count', priority, count(*) from ranked group by all
union all select selection_id, 'avg_hours', priority, avg(hours) from ranked group by all
union all select selection_id, lower(split_part(sla_status, ' ', 1)) || '_count', priority, count(*)
    from ranked group by all
union all select selection_id, 'total_tickets', null, total_tickets from headline
union all select selection_id, 'avg_resolution', null, avg_resolution from headline
union all select selection_id, 'sla_breach_rate', null, sla_breach_rate from headline
union all select selection_id, 'avg_satisfaction', null, avg_satisfaction from headline"""


def dashboard_session(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Build the detail view's page index for each saved filter in a single dashboard session.

    Returns one row per ``selection_id`` and page, with the page's row count and first and last
    ticket IDs, the selection's total row count, and the number of filter options.
    """
    with DashboardSession(spark, store_processed_tickets(spark, data_dir)) as session:
        pages = session.page_index(
            table(spark, data_dir, "priority_selections"), page_size
        )
        return materialize(pages).frame


PAGE_INDEX_SQL = f"""{_WITH_SELECTIONS},
paged as (
    select selection_id, ticket_id, count(ticket_id) over (partition by selection_id) as kept_rows,
        (row_number() over (partition by selection_id order by ticket_id) - 1) // {PAGE_SIZE} + 1
            as page
    from kept
)
select selection_id, page, count(ticket_id) as page_rows, min(ticket_id) as first_ticket_id,
    max(ticket_id) as last_ticket_id, kept_rows as selected_rows,
    (select count(distinct [priority]) from processed) as filter_choices
from paged group by selection_id, page, kept_rows"""


def dashboard_kpis(
    spark: SparkSession, data_dir: str, selection: Selection = URGENT_OR_UNTRIAGED
) -> DataFrame:
    """Compute the four dashboard KPIs for the selected priorities."""
    return summaries.headline_figures(
        filter_by_priority(read_customer_tickets(spark, data_dir), selection)
    )


DASHBOARD_KPIS_SQL = f"""{WITH_TICKETS}
select {KPI_COLUMNS_SQL} from processed where {_URGENT_OR_UNTRIAGED_SQL}"""


def dashboard_detail_rows(
    spark: SparkSession, data_dir: str, selection: Selection = URGENT_OR_UNTRIAGED
) -> DataFrame:
    """Return the processed tickets that match the priority filter.

    Customer metrics are computed before filtering. ``None`` in the selection matches null
    priorities, and an empty selection matches all tickets.
    """
    tickets = read_customer_tickets(spark, data_dir)
    metrics = materialize(customer_metrics(tickets))
    return attach_customer_metrics(filter_by_priority(tickets, selection), metrics)


DETAIL_ROWS_SQL = f"{PROCESSED_TICKETS_SQL} where {_URGENT_OR_UNTRIAGED_SQL}"


def distinct_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the priority filter.

    Includes every distinct priority in the processed tickets, even misspelled and null values, so
    that every ticket can be selected.
    """
    return read_customer_tickets(spark, data_dir).select("priority").distinct()


DISTINCT_PRIORITIES_SQL = f"{WITH_TICKETS} select distinct priority from processed"


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate the KPIs for every combination of category, priority and status filters.

    This lets a dashboard drill down without scanning tickets. The ``rolled_up`` bitmask
    distinguishes subtotals from null labels: 4 for all categories, 2 for all priorities and 1 for
    all statuses.
    """
    return summaries.kpi_cube(read_customer_tickets(spark, data_dir))


KPI_CUBE_SQL = f"""{WITH_TICKETS}
select grouping(issue_category, priority, status)::int as rolled_up,
    issue_category, priority, status, {KPI_COLUMNS_SQL}
from processed group by cube (issue_category, priority, status) having count(*) > 0"""
