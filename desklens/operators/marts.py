"""The daily and category marts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from desklens.functions import clock, measures
from desklens.operators.filters import filter_has_customer
from desklens.operators.totals import summarize


def creation_date_key() -> Column:
    """Return the daily mart's key: the UTC creation date, aliased as ``date``."""
    return clock.utc_date("creation_date").alias("date")


def build_mart(totals: DataFrame, key: str) -> DataFrame:
    """Build a mart from totals per ``key``, casting the key to a string."""
    return totals.select(col(key).cast("string"), *measures.mart_metric_columns())


def daily_metrics(enriched: DataFrame) -> DataFrame:
    """Compute daily volume, mean resolution time, mean satisfaction and breaches. Supports streaming."""
    return build_mart(
        summarize(filter_has_customer(enriched), creation_date_key()), "date"
    )


def category_metrics(enriched: DataFrame) -> DataFrame:
    """Compute volume, mean resolution time, mean satisfaction and breaches per issue category."""
    return build_mart(
        summarize(filter_has_customer(enriched), "issue_category"), "issue_category"
    )
