"""Query layer for the support dashboard."""

from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from desklens.functions import measures
from desklens.operators import paging, reports
from desklens.operators.filters import Selection, filter_by_priority
from desklens.operators.joins import lookup_join, spread
from desklens.operators.totals import roll_up
from desklens.sources.parquet import read_processed
from desklens.sources.sized import materialize, measure_size

PAGE_SIZE = 1000


class Dashboard:
    """Serves dashboard queries from the processed tickets table.

    As a context manager, it caches the totals per priority and category, so filter changes do
    not rescan the tickets. A missing or unreadable table raises an error.
    """

    def __init__(self, spark: SparkSession, processed_path: str):
        self._spark = spark
        self._tickets = read_processed(spark, processed_path)
        self._totals = reports.dashboard_totals(self._tickets)

    def __enter__(self) -> Self:
        self._totals.persist()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._totals.unpersist()

    def priorities(self) -> DataFrame:
        """Return the options for the priority filter."""
        return self._totals.select("priority").distinct().orderBy("priority")

    def headline_figures(self, selection: Selection = None) -> DataFrame:
        """Return the four headline KPIs for a selection as a single row."""
        totals = roll_up(filter_by_priority(self._totals, selection))
        return totals.select(*measures.kpi_columns())

    def series(self, selection: Selection = None) -> DataFrame:
        """Return the headline KPIs and chart series for a selection, in display order."""
        return reports.sort_report(
            self.refresh(self._only(selection)).drop("selection_id")
        )

    def refresh(self, selections: DataFrame) -> DataFrame:
        """Compute the rows of :meth:`series` for all ``selections`` at once."""
        return reports.dashboard_series(self._totals, selections)

    def detail_rows(self, selection: Selection = None) -> DataFrame:
        """Return the full ticket rows that match a selection."""
        return filter_by_priority(self._tickets, selection)

    def _only(self, selection: Selection) -> DataFrame:
        """Convert a selection to a single-row selections DataFrame."""
        priorities = lit(list(selection or ())).cast("array<string>")
        return (
            self._spark.range(1)
            .toDF("selection_id")
            .withColumn("priorities", priorities)
        )


class View(NamedTuple):
    """Filter options, metrics and detail rows for one dashboard view."""

    choices: DataFrame
    figures: DataFrame
    rows: DataFrame


class DashboardSession(Dashboard):
    """A dashboard with a paginated detail view.

    As a context manager, it also caches the tickets, spilling to disk if needed, so the table
    is read once for all filters and pages.
    """

    def __enter__(self) -> Self:
        self._tickets.persist()
        return super().__enter__()

    def __exit__(self, *exc_info: object) -> None:
        super().__exit__(*exc_info)
        self._tickets.unpersist()

    def serve(
        self, selection: Selection = None, page: int = 1, page_size: int = PAGE_SIZE
    ) -> View:
        """Return the filter options, plus the metrics and one page of tickets for a selection."""
        page_rows = self.page(selection, page, page_size)
        return View(self.priorities(), self.series(selection), page_rows)

    def page(
        self, selection: Selection = None, page: int = 1, page_size: int = PAGE_SIZE
    ) -> DataFrame:
        """Return one page of full ticket rows, ordered by ID. Pages past the end are empty."""
        page_assignments = _assign_selection_pages(
            self._ids, self._only(selection), page_size
        )
        return paging.get_page_rows(self._tickets, page_assignments, page)

    def page_index(
        self, selections: DataFrame, page_size: int = PAGE_SIZE
    ) -> DataFrame:
        """List the pages of every selection. A selection with no matches has one empty page."""
        by_selection = reports.filter_totals_by_selection(
            self._totals, selections
        ).groupBy("selection_id")
        selection_counts = materialize(
            by_selection.agg(zeroifnull(F.sum("tickets")).alias("selected_rows")),
            selected=zeroifnull(F.sum("selected_rows")),
        )
        # Repartition the IDs first, because the join fans out to one row per matching selection.
        row_count = selection_counts.metrics["selected"]
        ticket_ids = spread(self._ids, ["ticket_id"], row_count)
        bounds = paging.page_bounds(
            _assign_selection_pages(ticket_ids, selections, page_size, row_count)
        )
        non_empty_pages = lookup_join(
            bounds, selection_counts, ["selection_id"], row_counts="selected_rows"
        )
        return (
            non_empty_pages.unionByName(
                selection_counts.frame.where("selected_rows = 0"),
                allowMissingColumns=True,
            )
            .fillna({"page": 1, "page_rows": 0})
            .withColumn("filter_choices", self.priorities().agg(count("*")).scalar())
        )

    @cached_property
    def _ids(self) -> DataFrame:
        """Row count (``copies``) per ticket ID and priority, materialized once."""
        by_ticket = self._tickets.groupBy("ticket_id", "priority")
        return materialize(by_ticket.agg(count("*").alias("copies"))).frame


def _assign_selection_pages(
    ticket_ids: DataFrame,
    selections: DataFrame,
    page_size: int,
    row_count: int | None = None,
) -> DataFrame:
    keyed_ids, keyed_selections = reports.add_selection_join_key(ticket_ids, selections)
    matched_ids = lookup_join(keyed_ids, measure_size(keyed_selections), ["choice"])
    return paging.assign_pages(
        matched_ids.select("selection_id", "ticket_id", "copies"), page_size, row_count
    )
