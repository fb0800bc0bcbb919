"""Additive ticket aggregates and their rollups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from desklens.functions import measures

OVERALL = "total"


def summarize(enriched: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate enriched tickets into additive totals per group."""
    return enriched.groupBy(*keys).agg(*measures.totals())


def roll_up(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the additive columns present in ``totals`` to a coarser grain."""
    measure_names = [
        name for name in measures.TOTALS_SCHEMA.names if name in totals.columns
    ]
    return totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in measure_names)
    )


def roll_up_by_dimension(
    totals: DataFrame, dimensions: Sequence[str], group_keys: Sequence[str] = ()
) -> DataFrame:
    """Roll up totals by each of ``dimensions`` separately and overall, in a single pass.

    Rows are keyed by ``group_keys``, ``dimension`` (a column name or :data:`OVERALL`) and
    ``label`` (that column's value as a string). Without ``group_keys``, the overall row is
    returned even if the input is empty.
    """
    labels = {name: col(name) for name in dimensions} | {OVERALL: lit(None)}
    dimension_structs = [
        struct(lit(name).alias("dimension"), label.cast("string").alias("label"))
        for name, label in labels.items()
    ]
    exploded = totals.select("*", inline(array(*dimension_structs)))
    if not group_keys:
        default_overall_row = totals.sparkSession.range(0, 1, numPartitions=1).select(
            lit(OVERALL).alias("dimension"), lit(0).alias("tickets")
        )
        exploded = exploded.unionByName(default_overall_row, allowMissingColumns=True)
    return roll_up(exploded, *group_keys, "dimension", "label")
