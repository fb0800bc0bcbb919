"""Analysis report and dashboard data in long format: ``series``, ``label`` and ``value``.

Each requires a single scan of the tickets, regardless of the number of series and selections.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    col,
    explode,
    inline,
    lit,
    row_number,
    size,
    struct,
    transform,
    when,
)

from desklens.functions import measures
from desklens.operators.totals import OVERALL, roll_up_by_dimension, summarize


class _Series(NamedTuple):
    name: str
    dimension: str
    value: Column
    shown: Column | bool = True


def analysis_report(enriched: DataFrame, top_categories: int = 5) -> DataFrame:
    """Compute headline KPIs and series by category, priority and hour, including null labels."""
    dimensions = ["issue_category", "priority", "creation_hour"]
    ticket_count = col("tickets")
    rank_window = Window.partitionBy("dimension").orderBy(
        ticket_count.desc(), asc_nulls_last("label")
    )
    totals = roll_up_by_dimension(summarize(enriched, *dimensions), dimensions)
    series = [
        *_headline_series(),
        _Series("category_count", "issue_category", ticket_count),
        _Series(
            "top_category",
            "issue_category",
            ticket_count,
            col("rank") <= top_categories,
        ),
        _Series("hourly_count", "creation_hour", ticket_count),
        _Series("priority_count", "priority", ticket_count),
        _Series("within_count", "priority", col("within")),
        _Series("breached_count", "priority", col("breaches")),
        _Series("breach_rate", "priority", measures.breach_rate()),
        _Series("avg_hours", "priority", measures.avg_hours(), col("timed") > 0),
    ]
    return _unpivot_series(
        totals.withColumn("rank", row_number().over(rank_window)), series
    )


def dashboard_totals(enriched: DataFrame) -> DataFrame:
    """Aggregate totals by priority and category as input for :func:`dashboard_series`."""
    return summarize(enriched, "priority", "issue_category")


def dashboard_series(totals: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute headline KPIs and chart series for each ``selection_id`` of the priority filter.

    Each selection's ``priorities`` are matched null-safely; a null or empty list matches all
    tickets. Chart series exclude null labels and SLA counts of zero.
    """
    within = col("within")
    breaches = col("breaches")
    unknown = col("tickets") - within - breaches
    series = [
        *_headline_series(),
        _Series("category_count", "issue_category", col("tickets")),
        _Series("priority_count", "priority", col("tickets")),
        _Series("avg_hours", "priority", measures.avg_hours()),
        _Series("within_count", "priority", within, within > 0),
        _Series("breached_count", "priority", breaches, breaches > 0),
        _Series("unknown_count", "priority", unknown, unknown > 0),
    ]
    group_keys = ["selection_id"]
    selection_totals = roll_up_by_dimension(
        filter_totals_by_selection(totals, selections),
        ["issue_category", "priority"],
        group_keys,
    )
    is_displayed = (col("dimension") == OVERALL) | col("label").isNotNull()
    return _unpivot_series(selection_totals.where(is_displayed), series, group_keys)


def sort_report(report: DataFrame) -> DataFrame:
    """Sort a report by series name, with headline KPIs first.

    Categories sort by descending count, hours numerically and priorities by name, nulls last.
    """
    series = col("series")
    return report.orderBy(
        ~series.isin(*measures.headline_figures()),
        series,
        when(series.isin("category_count", "top_category"), -col("value")),
        when(series == "hourly_count", col("label").try_cast("int")).asc_nulls_last(),
        asc_nulls_last("label"),
    )


def filter_totals_by_selection(totals: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the totals matching each selection, or one row of null totals if none match."""
    keyed_totals, keyed_selections = add_selection_join_key(totals, selections)
    return keyed_selections.join(keyed_totals, "choice", "left")


def add_selection_join_key(
    df: DataFrame, selections: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return both DataFrames with a ``choice`` join key that matches rows to their selections."""

    def build_join_key(matches_all: bool, priority: Column) -> Column:
        return struct(lit(matches_all).alias("keeps_all"), priority.alias("priority"))

    wildcard_key = build_join_key(True, lit(None).cast("string"))
    priority_keys = transform(
        array_distinct("priorities"), lambda name: build_join_key(False, name)
    )
    selection_keys = when(size("priorities") > 0, priority_keys).otherwise(
        array(wildcard_key)
    )
    keyed_selections = selections.select(
        "selection_id", explode(selection_keys).alias("choice")
    )
    row_key = explode(array(wildcard_key, build_join_key(False, col("priority"))))
    return df.withColumn("choice", row_key), keyed_selections


def _headline_series() -> list[_Series]:
    return [
        _Series(name, OVERALL, value)
        for name, value in measures.headline_figures().items()
    ]


def _unpivot_series(
    totals: DataFrame, series: Sequence[_Series], group_keys: Sequence[str] = ()
) -> DataFrame:
    series_structs = [
        struct(
            lit(name).alias("series"),
            value.cast("double").alias("value"),
            ((col("dimension") == dimension) & shown).alias("shown"),
        )
        for name, dimension, value, shown in series
    ]
    unpivoted = totals.select(*group_keys, "label", inline(array(*series_structs)))
    return unpivoted.where("shown").select(*group_keys, "series", "label", "value")
