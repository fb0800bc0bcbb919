"""Pagination of the dashboard's detail view, in lexicographic order of ticket id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
)

from desklens.operators.ordered import OrderedGroups, running_sum
from desklens.sources.sized import SizedFrame


def assign_pages(
    selected: DataFrame | SizedFrame, page_size: int, row_count: int | None = None
) -> DataFrame:
    """Return the number of rows (``places``) per ``selection_id``, ``page`` and ``ticket_id``.

    ``selected`` has one row per selection and ticket, with its ``copies``. Pages are 1-based, and
    a ticket's duplicates may span several pages. Large selections are sorted across tasks. An
    approximate ``row_count`` saves one scan of the input.
    """
    if page_size < 1:
        raise ValueError("a page needs room for at least one row")
    groups = OrderedGroups.of(selected, ["selection_id"], ["ticket_id"], row_count)
    offsets = groups.with_columns(end=running_sum(col("copies"))).rows
    start = col("end") - col("copies")
    end = col("end")
    page = col("page")
    pages = sequence(floor(start / page_size) + 1, ceil(end / page_size))
    rows_on_page = least(end, page * page_size) - greatest(
        start, (page - 1) * page_size
    )
    return offsets.withColumn("page", explode(pages)).select(
        "selection_id", "page", "ticket_id", rows_on_page.alias("places")
    )


def page_bounds(assignments: DataFrame) -> DataFrame:
    """Return the row count and first and last ticket id of each page from :func:`assign_pages`."""
    return assignments.groupBy("selection_id", "page").agg(
        F.sum("places").alias("page_rows"),
        F.min("ticket_id").alias("first_ticket_id"),
        F.max("ticket_id").alias("last_ticket_id"),
    )


def get_page_rows(tickets: DataFrame, assignments: DataFrame, page: int) -> DataFrame:
    """Return one sorted page from a single selection's ``assignments``, broadcasting only its ids."""
    page_tickets = assignments.where(col("page") == page).select("ticket_id", "places")
    matched = tickets.join(broadcast(page_tickets), "ticket_id").distinct()
    replicated = matched.withColumn("place", explode(sequence(lit(1), "places")))
    return replicated.select(tickets.columns).orderBy("ticket_id")
