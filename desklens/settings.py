"""Tuning settings read from the Spark session configuration."""

from pyspark.sql import SparkSession

JOIN_TABLE_BYTES = "spark.desklens.joinTableBytes"
MIN_SLICE_ROWS = "spark.desklens.minSliceRows"
TASK_ROWS = "spark.desklens.taskRows"

_SPLITS_PER_PARTITION = 8


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size to broadcast, or -1 if broadcast joins are disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return join_table_bytes(spark)


def hash_join_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size whose shuffle partitions each fit in a task's memory."""
    return join_table_bytes(spark) * shuffle_partitions(spark)


def min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum group size worth splitting across tasks."""
    return int(spark.conf.get(MIN_SLICE_ROWS, "100000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shuffle_splits(spark: SparkSession) -> int:
    """Return the number of splits needed to hash-partition skewed data evenly."""
    return _SPLITS_PER_PARTITION * shuffle_partitions(spark)


def slice_rows(spark: SparkSession, total_rows: int) -> int:
    """Return the number of rows per task when splitting a large group."""
    return max(min_slice_rows(spark), total_rows // shuffle_splits(spark))


def task_rows(spark: SparkSession) -> int:
    """Return the target average number of rows per sort or aggregation task."""
    return int(spark.conf.get(TASK_ROWS, "400000"))


def join_table_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes of a join's build side that one task may hold."""
    return int(spark.conf.get(JOIN_TABLE_BYTES, str(64 * 1024 * 1024)))
