"""Joins and shuffles that tolerate data skew.

Each hot key is *salted*: its rows are distributed over sub-keys in proportion to its frequency.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    spark_partition_id,
)

from desklens import settings
from desklens.sources.sized import SizedFrame, materialize

_KEY_SAMPLE_FRACTION = 0.01


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    only_if: Sequence[Column] = (),
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping one copy of the join keys."""
    aliases = {key: f"_other_{key}" for key in keys}
    key_conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined = left.join(
        right.withColumnsRenamed(aliases), [*key_conditions, *only_if], how
    )
    return joined.drop(*aliases.values())


def lookup_join(
    df: DataFrame,
    lookup: SizedFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    only_if: Sequence[Column] = (),
    row_counts: str | None = None,
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a table with few rows per key, using :func:`join_null_safe`.

    A small lookup table is broadcast. Otherwise the join shuffles, with hot keys salted. Key
    frequencies come from the table's column ``row_counts``, or else from a sample of ``df``. If
    ``df`` is expensive to compute, pass a cheaper DataFrame with similar keys as ``sampled``. The
    frequencies only affect load balancing; the result is exact.
    """
    unsalted_join = join_null_safe(df, lookup.join_side(), keys, how, only_if)
    if lookup.fits_broadcast:
        return unsalted_join
    if row_counts:
        counts = lookup.select(*keys, count=row_counts).frame
    else:
        counts = _estimate_key_counts(df if sampled is None else sampled, keys)
    if not (hot_keys := _find_hot_keys(counts, keys)).rows:
        return unsalted_join

    def add_salt(frame: DataFrame, salt_expr: Column) -> DataFrame:
        joined = join_null_safe(frame, broadcast(hot_keys.frame), keys, "left")
        return joined.withColumn("_salt", salt_expr).drop("_salts")

    num_salts = coalesce("_salts", lit(1))
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted = add_salt(df, salt(num_salts))
    replicated = lookup.view(lambda frame: add_salt(frame, all_salts)).join_side()
    return join_null_safe(salted, replicated, [*keys, "_salt"], how, only_if).drop(
        "_salt"
    )


def reduce_for_keys(
    df: DataFrame, target_keys: SizedFrame, reducer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reducer``, which returns one row per key, for the distinct keys in ``target_keys``.

    If the keys can be broadcast, rows are filtered first to shrink the reducer's shuffle.
    Otherwise they are filtered afterwards, when no key has enough rows left to skew the join.
    """
    keys = target_keys.frame.columns
    if target_keys.fits_broadcast:
        return reducer(df.join(target_keys.join_side(), keys, "left_semi"))
    return reducer(df).join(target_keys.join_side(), keys)


def spread(df: DataFrame, keys: Sequence[str], total_rows: int) -> DataFrame:
    """Repartition by ``keys`` for stages that will hold ``total_rows`` across all their tasks.

    Spark never exceeds the session's number of shuffle partitions, and coalesces them by compressed
    size, which is a poor estimate of memory use. Here the partition count grows with the row count
    to keep task size bounded.
    """
    spark = df.sparkSession
    num_tasks = math.ceil(total_rows / settings.task_rows(spark))
    if num_tasks <= 1:
        return df.repartition(*keys)
    parallelism = min(
        spark.sparkContext.defaultParallelism, settings.shuffle_partitions(spark)
    )
    return df.repartition(max(num_tasks, parallelism), *keys)


def salt(num_salts: Column) -> Column:
    """Return a salt in the range ``[0, num_salts)``.

    It is derived from the row's input partition id, so it also separates identical rows and,
    unlike a random number, is stable across task retries.
    """
    return spark_partition_id() % num_salts


def is_skewed(df: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate from a sample whether any key has too many rows for one task."""
    return _find_hot_keys(_estimate_key_counts(df, keys), keys).rows > 0


def _estimate_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the ``count`` of rows per key from a sample."""
    sample = df.select(*keys).sample(_KEY_SAMPLE_FRACTION, seed=0)
    return sample.groupBy(*keys).agg((count("*") / _KEY_SAMPLE_FRACTION).alias("count"))


def _find_hot_keys(counts: DataFrame, keys: Sequence[str]) -> SizedFrame:
    """Return the keys that exceed one shuffle split, with the number of salts each needs.

    There are fewer hot keys than splits regardless of data size, so they can be broadcast.
    """
    spark = counts.sparkSession
    avg_split_rows = counts.agg(F.sum("count")).scalar() / settings.shuffle_splits(
        spark
    )
    split_rows = greatest(avg_split_rows, lit(settings.min_slice_rows(spark)))
    num_salts = ceil(col("count") / split_rows).cast("int")
    return materialize(
        counts.select(*keys, num_salts.alias("_salts")).where(col("_salts") > 1)
    )
