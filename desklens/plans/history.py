"""Status history table for point-in-time reports."""

from pyspark.sql import DataFrame, SparkSession

from desklens.operators.changes import status_history
from desklens.schema import TICKET_UPDATE
from desklens.sources.parquet import read_validated, require_disjoint_paths, store


def write_status_history(
    spark: SparkSession, feed_path: str, history_path: str
) -> DataFrame:
    """Rebuild the status history table from the change feed and return the stored rows."""
    require_disjoint_paths(spark, feed_path, history_path)
    return store(
        status_history(read_validated(spark, feed_path, TICKET_UPDATE)), history_path
    )
