"""Standard summary tables for support teams, one function per table.

Ordered summaries apply a global sort to the aggregated result, which has one row per label.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    row_number,
    when,
)

from desklens.functions import clock, measures, sla
from desklens.operators.filters import filter_not_null, filter_resolved
from desklens.operators.totals import roll_up_by_dimension, summarize
from desklens.schema import FINISHED_STATUSES


def count_by(tickets: DataFrame, *keys: str, drop_null_keys: bool = False) -> DataFrame:
    """Return the row count per group in a ``tickets`` column."""
    df = filter_not_null(tickets, *keys) if drop_null_keys else tickets
    return df.groupBy(*keys).agg(count("*").alias("tickets"))


def value_counts(tickets: DataFrame, column: str) -> DataFrame:
    """Count each non-null value of a column, most frequent first."""
    return count_by(tickets, column, drop_null_keys=True).orderBy(
        desc("tickets"), column
    )


def preview(tickets: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first ``limit`` rows in lexicographic order of ticket ID.

    The upper ID bound is computed first so that the full-row scan can skip most of the data.
    """
    first_ids = tickets.select("ticket_id").orderBy("ticket_id").limit(limit)
    last_id = first_ids.agg(F.max("ticket_id")).scalar()
    return tickets.where(col("ticket_id") <= last_id).orderBy("ticket_id").limit(limit)


def dataset_statistics(tickets: DataFrame) -> DataFrame:
    """Count rows overall, per category and per priority in a single scan."""
    dimensions = ["issue_category", "priority"]
    return roll_up_by_dimension(count_by(tickets, *dimensions), dimensions)


def headline_figures(enriched: DataFrame, *keys: str) -> DataFrame:
    """Compute ticket count, mean resolution time, breach rate and mean satisfaction."""
    return summarize(enriched, *keys).select(*keys, *measures.kpi_columns())


def kpi_cube(enriched: DataFrame) -> DataFrame:
    """Compute headline KPIs for every combination of category, priority and status.

    ``rolled_up`` is a bitmask of the subtotaled dimensions: category (4), priority (2), status (1).
    """
    dimensions = ["issue_category", "priority", "status"]
    return (
        summarize(enriched, *dimensions)
        .cube(*dimensions)
        .agg(grouping_id().cast("int").alias("rolled_up"), *measures.sum_totals())
        .select("rolled_up", *dimensions, *measures.kpi_columns())
    )


def hourly_pattern(enriched: DataFrame) -> DataFrame:
    """Count tickets per UTC creation hour, sorted by hour. Hours without tickets are omitted."""
    return count_by(enriched, "creation_hour").orderBy("creation_hour")


def top_categories(tickets: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most frequent categories, breaking ties by name with nulls last."""
    sort_order = desc("tickets"), asc_nulls_last("issue_category")
    return count_by(tickets, "issue_category").orderBy(*sort_order).limit(limit)


def category_ranking(tickets: DataFrame) -> DataFrame:
    """Rank categories by ascending and descending count; the latter skips the null category."""
    has_category = col("issue_category").isNotNull()
    asc_window = Window.orderBy("tickets", "issue_category")
    desc_window = Window.orderBy(has_category.desc(), desc("tickets"), "issue_category")
    return count_by(tickets, "issue_category").withColumns(
        {
            "position_asc": row_number().over(asc_window),
            "position_desc": when(has_category, row_number().over(desc_window)),
        }
    )


def avg_resolution_by_priority(
    enriched: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Average resolution hours per priority. ``keep_empty`` includes those with none resolved."""
    totals = summarize(
        enriched if keep_empty else filter_resolved(enriched), "priority"
    )
    return totals.select("priority", measures.avg_hours().alias("avg_resolution_hours"))


def avg_whole_hours_by_priority(tickets: DataFrame) -> DataFrame:
    """Average the whole hours to resolution per priority, over tickets with a resolution date."""
    hours = clock.elapsed_whole_hours("creation_date", "resolution_date")
    by_priority = filter_not_null(tickets, "resolution_date").groupBy("priority")
    return by_priority.agg(avg(hours).alias("avg_resolution_hours")).orderBy("priority")


def sla_by_priority(enriched: DataFrame) -> DataFrame:
    """Count tickets per priority and SLA status, with row numbers ordered by those columns."""
    position = row_number().over(Window.orderBy("priority", "sla_status"))
    return count_by(enriched, "priority", "sla_status").withColumn("position", position)


def sla_pivot(enriched: DataFrame) -> DataFrame:
    """Pivot within-SLA and breached counts into columns per priority, for a grouped bar chart."""
    # Explicit pivot values avoid an extra scan to find the distinct statuses.
    by_status = enriched.groupBy("priority").pivot(
        "sla_status", [sla.WITHIN, sla.BREACHED]
    )
    return by_status.count().fillna(0).toDF("priority", "within_sla", "breached_sla")


def breach_rate_by_priority(enriched: DataFrame) -> DataFrame:
    """Compute within-SLA and breached counts and breach rate per priority, sorted by priority."""
    totals = summarize(enriched, "priority").orderBy("priority")
    return totals.select(
        "priority",
        col("tickets").alias("total_tickets"),
        col("within").alias("within_sla"),
        col("breaches").alias("breached_sla"),
        measures.breach_rate().alias("breach_rate"),
    )


def closure_funnel(tickets: DataFrame) -> DataFrame:
    """Count tickets per category that meet each closure criterion, and those that meet all."""
    is_terminal = col("status").isin(*FINISHED_STATUSES)
    has_resolution_date = col("resolution_date").isNotNull()
    has_duration = has_resolution_date & col("creation_date").isNotNull()
    is_rated = col("satisfaction_score").isNotNull()
    return tickets.groupBy("issue_category").agg(
        count("*").alias("tickets"),
        count_if(is_terminal).alias("terminal"),
        count_if(has_resolution_date).alias("dated"),
        count_if(has_duration).alias("timed"),
        count_if(is_rated).alias("rated"),
        count_if(is_terminal & has_duration & is_rated).alias("complete"),
    )
