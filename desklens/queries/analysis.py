"""Queries for the analysis report and its individual tables."""

from pyspark.sql import DataFrame, SparkSession

from desklens.operators import summaries
from desklens.plans import etl
from desklens.queries.inputs import (
    KPI_COLUMNS_SQL,
    WITH_TICKETS,
    read_customer_tickets,
    read_raw_tickets,
    store_processed_tickets,
)


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every analysis series in one scan of the stored processed tickets.

    Columns are ``series``, ``label`` and ``value``. Rows cover the four KPIs (with a null label),
    counts by category and hour, the top five categories, and per priority the count, SLA
    outcomes, breach rate and mean hours.
    """
    return etl.run_analysis(spark, store_processed_tickets(spark, data_dir))


ANALYSIS_REPORT_SQL = f"""{WITH_TICKETS},
headline as (select {KPI_COLUMNS_SQL} from processed)
select 'category_count' as series, issue_category as label, count(*)::double as value
from processed group by 2
union all (
    select 'top_category', issue_category, count(*) from processed group by 2
    order by 3 desc, 2 nulls last limit 5
)
union all select 'hourly_count', hour(created)::varchar, count(*) from processed group by 2
union all select 'priority_count', priority, count(*) from processed group by 2
union all select 'within_count', priority, count(*) filter (sla_status = 'Within SLA')
    from processed group by 2
union all select 'breached_count', priority, count(*) filter (breached) from processed group by 2
union all select 'breach_rate', priority, 100 * avg(breached::int) from processed group by 2
union all select 'avg_hours', priority, avg(hours) from processed where hours is not null group by 2
union all select 'total_tickets', null, total_tickets from headline
union all select 'avg_resolution', null, avg_resolution from headline
union all select 'sla_breach_rate', null, sla_breach_rate from headline
union all select 'avg_satisfaction', null, avg_satisfaction from headline"""


def insights_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four KPIs as a single row."""
    return summaries.headline_figures(read_customer_tickets(spark, data_dir))


INSIGHTS_SUMMARY_SQL = f"{WITH_TICKETS} select {KPI_COLUMNS_SQL} from processed"


def count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed tickets per category."""
    return summaries.count_by(read_customer_tickets(spark, data_dir), "issue_category")


COUNT_BY_CATEGORY_SQL = f"""{WITH_TICKETS}
select issue_category, count(*) as tickets from processed group by all"""


def count_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed tickets per priority."""
    return summaries.count_by(read_customer_tickets(spark, data_dir), "priority")


COUNT_BY_PRIORITY_SQL = f"""{WITH_TICKETS}
select priority, count(*) as tickets from processed group by all"""


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five categories with the most processed tickets."""
    return summaries.top_categories(read_customer_tickets(spark, data_dir))


TOP_CATEGORIES_SQL = (
    f"{COUNT_BY_CATEGORY_SQL} order by tickets desc, 1 nulls last limit 5"
)


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by count, ascending for the report and descending for the dashboard.

    Counts processed tickets and breaks ties by name. The dashboard omits the null category,
    so it has no descending rank.
    """
    return summaries.category_ranking(read_customer_tickets(spark, data_dir))


CATEGORY_RANKING_SQL = f"""
select *, row_number() over (order by tickets, issue_category nulls first)::int as position_asc,
    case when issue_category is not null then row_number() over (
        partition by issue_category is null order by tickets desc, issue_category
    )::int end as position_desc
from ({COUNT_BY_CATEGORY_SQL})"""


def hourly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed tickets per UTC hour of creation."""
    return summaries.hourly_pattern(read_customer_tickets(spark, data_dir))


HOURLY_PATTERN_SQL = f"""{WITH_TICKETS}
select hour(created)::int as creation_hour, count(*) as tickets from processed group by all"""


def avg_resolution_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean resolution hours for each priority that has a resolved ticket."""
    return summaries.avg_resolution_by_priority(read_customer_tickets(spark, data_dir))


AVG_RESOLUTION_BY_PRIORITY_SQL = f"""{WITH_TICKETS}
select priority, avg(hours) as avg_resolution_hours
from processed where hours is not null group by all"""


def avg_whole_hours_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean resolution time in whole hours per priority from raw tickets.

    Each duration is truncated toward zero before averaging, so the result is slightly lower than
    the means in other reports. It needs no ETL run, which makes it a quick check of a new export.
    """
    return summaries.avg_whole_hours_by_priority(read_raw_tickets(spark, data_dir))


AVG_WHOLE_HOURS_BY_PRIORITY_SQL = """
select priority,
    avg(trunc((epoch_us(resolution_date) - epoch_us(creation_date)) / 36e8)) as avg_resolution_hours
from support_tickets where resolution_date is not null group by all"""


def sla_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed tickets per priority and SLA status, to show where the SLA is missed.

    ``position`` is the row number, ordered by priority and status.
    """
    return summaries.sla_by_priority(read_customer_tickets(spark, data_dir))


SLA_BY_PRIORITY_SQL = f"""{WITH_TICKETS}
select priority, sla_status, count(*) as tickets,
    row_number() over (order by priority nulls first, sla_status)::int as position
from processed group by priority, sla_status"""


def sla_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot processed tickets into met and breached counts per priority, for a grouped bar chart."""
    return summaries.sla_pivot(read_customer_tickets(spark, data_dir))


SLA_PIVOT_SQL = f"""{WITH_TICKETS}
select priority, count(*) filter (sla_status = 'Within SLA') as within_sla,
    count(*) filter (breached) as breached_sla
from processed group by all"""


def breach_rate_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return met and breached ticket counts and the breach rate for each priority.

    The rate is a percentage of processed tickets. A priority without an SLA is listed with zeros.
    """
    return summaries.breach_rate_by_priority(read_customer_tickets(spark, data_dir))


BREACH_RATE_BY_PRIORITY_SQL = f"""{WITH_TICKETS}
select priority, count(*) as total_tickets,
    count(*) filter (sla_status = 'Within SLA') as within_sla,
    count(*) filter (breached) as breached_sla, 100 * avg(breached::int) as breach_rate
from processed group by all"""


def closure_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw tickets that contribute to each reported mean, per category.

    Of all rows, ``terminal`` are Resolved or Closed, ``dated`` have a resolution date, ``timed``
    have both dates, ``rated`` have a score, and ``complete`` meet all of these conditions.
    """
    return summaries.closure_funnel(read_raw_tickets(spark, data_dir))


CLOSURE_FUNNEL_SQL = f"""{WITH_TICKETS}
select issue_category, count(*) as tickets,
    count(*) filter (status in ('Resolved', 'Closed')) as terminal,
    count(resolution_date) as dated, count(hours) as timed, count(satisfaction_score) as rated,
    count(hours + satisfaction_score) filter (status in ('Resolved', 'Closed')) as complete
from judged group by all"""


def ticket_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twenty raw tickets as a preview of an export.

    Tickets are sorted lexicographically by id, so the result is deterministic.
    """
    return summaries.preview(read_raw_tickets(spark, data_dir))


TICKET_PREVIEW_SQL = "select * from support_tickets order by ticket_id limit 20"
