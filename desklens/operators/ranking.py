"""First, last and top-N rows per group, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, xxhash64


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position``.

    Spark applies the limit in every task before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a large group is never shuffled in full.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).where(col("position") <= n)


def aggregate_by_id(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Group by an id for sort-based aggregation of strings or structs. Supports streaming."""
    return (
        df.groupBy(sort_prefix([key]).alias("_prefix"), key)
        .agg(*aggregates)
        .drop("_prefix")
    )


def sort_prefix(keys: Sequence[str]) -> Column:
    """Return a hash to use as the leading sort key when a sort only needs to group equal keys.

    Spark sorts fastest when the first eight bytes differ, and ids usually share a prefix.
    """
    return xxhash64(lit(0), *keys)
