"""Resumable backfill of processed tickets, partitioned by creation date."""

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StringType, StructType

from desklens import schema, settings
from desklens.functions import clock, sla, text
from desklens.operators.enrich import (
    attach_customer_metrics,
    customer_metrics,
    enrich_tickets,
)
from desklens.operators.filters import filter_has_customer
from desklens.operators.joins import salt
from desklens.sources import files
from desklens.sources.parquet import (
    empty_table,
    read_table,
    read_tickets,
    require_disjoint_paths,
)
from desklens.sources.sized import materialize

UNDATED = "undated"
DAYS_PER_COMMIT = 7

_PARTITION_SCHEMA = StructType(schema.columns(date=StringType()))
_STORED_SCHEMA = StructType(schema.PROCESSED_TICKET.fields + _PARTITION_SCHEMA.fields)

_log = logging.getLogger(__name__)


class _DayStats(NamedTuple):
    """Input row count and min/max creation times (epoch microseconds) for one day."""

    date: str
    rows: int
    first: int | None
    last: int | None


class DailyBackfill:
    """Backfills processed tickets to ``<path>/tickets/date=<day>``, tracked by a commit log.

    A day is committed only after its partition is written. Reruns skip committed days and
    overwrite any uncommitted output from an interrupted run. All runs must use the same input,
    or the customer totals in previously committed partitions will be stale.
    """

    def __init__(
        self, spark: SparkSession, path: str, limits: sla.Limits = sla.SLA_LIMITS
    ):
        self._spark = spark
        self._tickets_path = f"{path}/tickets"
        self._ledger_path = f"{path}/complete_days"
        self._limits = limits

    def run(
        self,
        input_path: str,
        max_days: int | None = None,
        days_per_commit: int = DAYS_PER_COMMIT,
    ) -> list[str]:
        """Write the pending partitions, oldest first, and return their dates.

        ``max_days`` caps the number of days processed. Each commit scans only the input that may
        contain its days, and an interruption loses at most one commit's work.
        """
        require_disjoint_paths(self._spark, input_path, self._tickets_path)
        tickets = read_tickets(self._spark, input_path)
        enriched = enrich_tickets(
            filter_has_customer(tickets), self._limits
        ).withColumn("date", _date_partition())
        committed_dates = self.complete_days()
        pending_days = [
            day
            for day in _collect_day_stats(enriched)
            if day.date not in committed_dates
        ][:max_days]
        if pending_days:
            batch_offsets = range(0, len(pending_days), days_per_commit)
            # Each commit is a separate job, so a broadcast would be rebuilt and resent every time.
            metrics = materialize(customer_metrics(enriched)).for_joins(
                len(batch_offsets)
            )
            for offset in batch_offsets:
                batch_days = pending_days[offset : offset + days_per_commit]
                batch_df = attach_customer_metrics(
                    enriched.where(_is_created_on(batch_days)), metrics
                )
                self._write(batch_df, batch_days)
                self._record([day.date for day in batch_days])
        return [day.date for day in pending_days]

    def complete_days(self) -> set[str]:
        """Return the dates recorded in the commit log."""
        if not files.exists(self._spark, self._ledger_path):
            return set()
        return {
            day
            for (day,) in read_table(
                self._spark, self._ledger_path, _PARTITION_SCHEMA
            ).collect()
        }

    def read(self) -> DataFrame:
        """Read processed tickets from the committed partitions, including the ``date`` column."""
        if not (committed_dates := self.complete_days()):
            return empty_table(self._spark, _STORED_SCHEMA)
        return read_table(self._spark, self._tickets_path, _STORED_SCHEMA).where(
            col("date").isin(committed_dates)
        )

    def describe(self) -> DataFrame:
        """Summarize row count, distinct tickets and customers, and creation time range per day."""
        by_day = self.read().groupBy("date")
        return by_day.agg(
            count("*").alias("stored_rows"),
            count_distinct("ticket_id").alias("tickets"),
            count_distinct("customer_id").alias("customers"),
            F.min("creation_date").alias("first_created"),
            F.max("creation_date").alias("last_created"),
        )

    def _write(self, df: DataFrame, days: Sequence[_DayStats]) -> None:
        """Write each partition as a few large files, salting high-volume days across tasks."""
        rows_per_file = settings.slice_rows(self._spark, sum(day.rows for day in days))
        file_counts = {day.date: math.ceil(day.rows / rows_per_file) for day in days}
        file_salt = salt(text.map_lookup(col("date"), file_counts, "int"))
        repartitioned = (
            df.withColumn("_file", file_salt).repartition("date", "_file").drop("_file")
        )
        writer = repartitioned.write.partitionBy("date").mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self._tickets_path)

    def _record(self, dates: list[str]) -> None:
        commit_entries = self._spark.tvf.explode(text.string_array(dates)).toDF("date")
        commit_entries.write.mode("append").parquet(self._ledger_path)
        _log.info("Backfilled %d days from %s to %s", len(dates), dates[0], dates[-1])


def _date_partition() -> Column:
    return coalesce(clock.utc_date("creation_date").cast("string"), lit(UNDATED))


def _collect_day_stats(tickets: DataFrame) -> list[_DayStats]:
    """Return daily statistics sorted by date. One row per day is small enough to collect."""
    creation_micros = unix_micros("creation_date")
    day_stats = tickets.groupBy("date").agg(
        count("*"), F.min(creation_micros), F.max(creation_micros)
    )
    return sorted(_DayStats(*row) for row in day_stats.collect())


def _is_created_on(days: Sequence[_DayStats]) -> Column:
    """Build a filter for the given days, with a timestamp range to enable data skipping."""
    creation_date = col("creation_date")
    dated_days = [day for day in days if day.date != UNDATED]
    in_range = creation_date.isNull() & lit(len(dated_days) < len(days))
    if dated_days:
        bounds = min(day.first for day in dated_days), max(
            day.last for day in dated_days
        )
        in_range |= creation_date.between(
            *(timestamp_micros(lit(bound)) for bound in bounds)
        )
    return in_range & col("date").isin([day.date for day in days])
