"""Window functions over groups of any size.

A plain window sorts each group in a single task, which fails when one customer or ticket accounts
for a third of the table. Here a large group is range-partitioned into *slices* along its sort
order, using sampled boundaries. The window runs per slice, and each slice is joined to a one-row
summary of the other slices of its group. Sampling only affects load balancing; results are exact.

Slices and tasks are capped at a configured number of rows, so their number grows with the data.
Boundaries and summaries are broadcast, one of each per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from desklens import settings
from desklens.operators.joins import join_null_safe, spread
from desklens.operators.ranking import sort_prefix
from desklens.sources.sized import SizedFrame, materialize

_SAMPLES_PER_SLICE = 50
_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed into four steps so that it can run per slice.

    ``within_slice`` evaluates the function as if the slice were the whole group.
    ``summarize_slice`` aggregates a slice, given its sort key. ``across_slices`` derives each
    slice's carry value from the summaries, and ``combine`` applies it to the slice-local result.
    """

    within_slice: Callable[[WindowSpec], Column]
    summarize_slice: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> WindowFunction:
    """Return the sum of a non-null value up to and including the current row."""
    return _running_aggregate(
        F.sum, value, lambda local, carry: local + zeroifnull(carry)
    )


def running_min(value: Column) -> WindowFunction:
    """Return the minimum non-null value up to and including the current row."""
    return _running_aggregate(F.min, value, least)


def row_number() -> WindowFunction:
    """Return the 1-based row number within the group as a 64-bit integer."""
    return running_sum(lit(1))


def group_size() -> WindowFunction:
    """Return the number of rows in the current row's group."""
    unbounded = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowFunction(
        lambda window: F.count("*").over(window.rowsBetween(*unbounded)),
        lambda _sort_key: F.count("*"),
        lambda summary, window: F.sum(summary).over(window.rowsBetween(*unbounded)),
        lambda local, carry: coalesce(carry, local),
    )


def previous_row(*columns: Column | str) -> WindowFunction:
    """Return a struct of ``columns`` from the previous row, or null for a group's first row."""
    return _adjacent_row(lag, max_by, struct(*columns))


def next_row(*columns: Column | str) -> WindowFunction:
    """Return a struct of ``columns`` from the next row, or null for a group's last row."""
    return _adjacent_row(lead, min_by, struct(*columns))


def _running_aggregate(
    agg_fn: Callable, value: Column, combine_fn: Callable
) -> WindowFunction:
    start = Window.unboundedPreceding
    return WindowFunction(
        lambda window: agg_fn(value).over(window.rowsBetween(start, Window.currentRow)),
        lambda _sort_key: agg_fn(value),
        lambda summary, window: agg_fn(summary).over(window.rowsBetween(start, -1)),
        combine_fn,
    )


def _adjacent_row(
    offset_fn: Callable, boundary_fn: Callable, value: Column
) -> WindowFunction:
    return WindowFunction(
        lambda window: offset_fn(value).over(window),
        lambda sort_key: boundary_fn(value, sort_key),
        lambda summary, window: offset_fn(summary).over(window),
        coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Distinct rows, grouped by ``keys`` and in ascending ``order``. Build it with :meth:`of`."""

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool
    _count: int

    @classmethod
    def of(
        cls,
        rows: DataFrame | SizedFrame,
        keys: Sequence[str],
        order: Sequence[str],
        count: int | None = None,
        *,
        drop_repeats: bool = True,
    ) -> OrderedGroups:
        """Group and deduplicate ``rows``. ``order`` must be unique among a group's distinct rows.

        The rows are read more than once, so materialize them first if they are expensive. An
        approximate ``count`` saves one scan; it only affects load balancing. If ``drop_repeats`` is
        false, all duplicates that fit in their slice are left for the caller to drop.
        """
        df = rows.frame if isinstance(rows, SizedFrame) else rows
        if count is None:
            count = rows.rows if isinstance(rows, SizedFrame) else rows.count()
        boundaries = _sample_boundaries(df, count, keys, order)
        partition_cols = list(keys)
        if boundaries:
            if boundaries.metrics["heavy_copies"]:
                df = _deduplicate_boundary_rows(df, boundaries, keys, order)
            df = _assign_slices(df, boundaries, keys, order)
            partition_cols.append("_slice")
        # Deduplication and the window share a single shuffle.
        if partition_cols:
            df = spread(df, partition_cols, count)
        if drop_repeats:
            df = df.distinct()
        df = df.withColumn("_prefix", sort_prefix(partition_cols))
        return cls(df, keys, order, sliced=boundaries is not None, _count=count)

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self._rows.drop("_prefix", "_slice", "_is_cut")

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows that subsequent window functions operate on."""
        return replace(self, _rows=self._rows.where(condition))

    def with_columns(self, **functions: WindowFunction) -> OrderedGroups:
        """Add one column per window function."""
        partition_cols = [*self.keys, "_slice"] if self.sliced else self.keys
        window = Window.partitionBy("_prefix", *partition_cols).orderBy(*self.order)
        df = self._rows.withColumns(
            {n: f.within_slice(window) for n, f in functions.items()}
        )
        if self.sliced:
            carry_values = broadcast(self._carried(functions))
            combined = {
                n: f.combine(col(n), col("_carried")[n]) for n, f in functions.items()
            }
            df = join_null_safe(df, carry_values, partition_cols, "left")
            df = df.withColumns(combined).drop("_carried")
        return replace(self, _rows=df)

    def totals(self, **totals: tuple[Callable[[Column], Column], Column]) -> DataFrame:
        """Return one row per group, with a column for each ``(aggregate function, value)`` pair.

        The function must be able to merge its own partial results, as ``sum`` and ``max`` do. Each
        slice is aggregated in the task that sorted it, so only one row per slice is shuffled again.
        """
        partition_cols = [*self.keys, "_slice"] if self.sliced else self.keys
        slice_aggs = (
            agg_fn(value).alias(name) for name, (agg_fn, value) in totals.items()
        )
        partials = (
            self._rows.groupBy("_prefix", *partition_cols)
            .agg(*slice_aggs)
            .drop("_prefix", "_slice")
        )
        if not self.sliced:
            return partials
        if self.keys:
            partials = spread(partials, self.keys, self._count)
        final_aggs = (
            agg_fn(col(name)).alias(name) for name, (agg_fn, _) in totals.items()
        )
        return partials.groupBy(*self.keys).agg(*final_aggs)

    def _carried(self, functions: dict[str, WindowFunction]) -> DataFrame:
        """Compute each slice's carry values from its group, at most two rows per boundary."""
        sort_key = struct(*self.order)
        summaries = (
            self._rows.where("_is_cut")
            .groupBy(*self.keys, "_slice")
            .agg(*(f.summarize_slice(sort_key).alias(n) for n, f in functions.items()))
        )
        window = Window.partitionBy(*self.keys).orderBy("_slice")
        carry_cols = (
            f.across_slices(col(n), window).alias(n) for n, f in functions.items()
        )
        return summaries.select(
            *self.keys, "_slice", struct(*carry_cols).alias("_carried")
        )


def _sample_boundaries(
    rows: DataFrame, count: int, keys: Sequence[str], order: Sequence[str]
) -> SizedFrame | None:
    """Return the sorted slice boundaries of each large group, or ``None`` if no group is large."""
    spark = rows.sparkSession
    max_slice_rows = max(
        settings.min_slice_rows(spark), settings.task_rows(spark) // _SLICES_PER_TASK
    )
    slice_rows = min(settings.slice_rows(spark, count), max_slice_rows)
    if count <= 2 * slice_rows:
        return None
    step = min(_SAMPLES_PER_SLICE, slice_rows)
    sample = rows.select(*keys, struct(*order).alias("border")).sample(
        step / slice_rows, seed=0
    )
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy("border"))
    boundaries = materialize(
        sample.withColumn("number", row_num)
        .where(col("number") % step == 0)
        .groupBy(*keys)
        .agg(sort_array(collect_list("border")).alias("_borders"))
        .where(size("_borders") > 0),
        longest=F.max(size("_borders")),
        heavy_copies=bool_or(size(array_distinct("_borders")) < size("_borders")),
    )
    return boundaries if boundaries.rows else None


def _deduplicate_boundary_rows(
    rows: DataFrame, boundaries: SizedFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Drop duplicates that would overflow a slice, before they are shuffled to one partition.

    A row with that many duplicates is a boundary, so this step holds at most one row per slice.
    """
    join_keys = [*keys, *order]
    boundary_keys = broadcast(
        boundaries.frame.select(*keys, inline(array_distinct("_borders")))
    )
    deduplicated = join_null_safe(
        rows, boundary_keys, join_keys, "left_semi"
    ).distinct()
    return join_null_safe(rows, boundary_keys, join_keys, "left_anti").union(
        deduplicated
    )


def _assign_slices(
    rows: DataFrame, boundaries: SizedFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Assign each row a slice index by binary search over its group's boundaries."""
    if keys:
        rows = join_null_safe(rows, broadcast(boundaries.frame), keys, "left")
        group_boundaries = col("_borders")
    else:
        group_boundaries = boundaries.frame.scalar()
    rows = rows.withColumns({"_slice": lit(0), "_is_cut": group_boundaries.isNotNull()})
    for bit in reversed(range(boundaries.metrics["longest"].bit_length())):
        candidate = col("_slice") + 2**bit
        past_boundary = get(group_boundaries, candidate - 1) < struct(*order)
        rows = rows.withColumn(
            "_slice", when(past_boundary, candidate).otherwise(col("_slice"))
        )
    return rows.drop("_borders")


def with_previous_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each distinct row with its predecessor in ``before``, null for a group's first row.

    Sorting by all columns makes duplicates adjacent, so they can be dropped without the hash
    tables that would hold a second copy of each task's rows.
    """
    sort_cols = [
        *order,
        *(name for name in rows.columns if name not in (*keys, *order)),
    ]
    groups = OrderedGroups.of(rows, keys, sort_cols, drop_repeats=False)
    lagged = groups.with_columns(before=previous_row(*sort_cols))
    return lagged.rows.where(~struct(*sort_cols).eqNullSafe(col("before")))


def as_of_min_join(
    rows: DataFrame,
    keys: Sequence[str],
    row_id: str,
    *,
    offer: Column,
    offered_at: Column,
    asked_at: Column,
) -> DataFrame:
    """Perform an as-of self-join within each group without generating row pairs.

    Every row contributes its ``offer`` value, if not null, effective from ``offered_at``. Each
    distinct row is returned with the minimum ``offer`` in effect in its group as of ``asked_at``.
    """
    is_query = col("_asks")
    events = (
        rows.withColumn("_asks", explode(lit([False, True])))
        .where(is_query | offer.isNotNull())
        .withColumn("_at", when(is_query, asked_at).otherwise(offered_at))
    )
    groups = OrderedGroups.of(events, keys, ["_at", "_asks", row_id])
    result = groups.with_columns(offer=running_min(when(~is_query, offer))).where(
        is_query
    )
    return result.rows.drop("_at", "_asks")
