"""Live SLA monitoring on the change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    max_by,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.types import StringType, StructType, TimestampType

from desklens import schema
from desklens.functions import clock, sla
from desklens.operators import changes
from desklens.operators.ranking import aggregate_by_id
from desklens.sources.keyed_table import KeyedTable
from desklens.sources.parquet import read_table, store
from desklens.streaming.job import TableJob

_DEADLINE_SCHEMA = StructType(
    schema.required_fields(ticket_id=StringType())
    + schema.columns(
        customer_id=StringType(), priority=StringType(), due_at=TimestampType()
    )
)


class BreachAlerts(TableJob):
    """Maintains an alert for each new ticket not resolved or deleted by its SLA deadline.

    The current event time is the latest ``updated_at`` in the feed, so changes to other tickets
    can trigger an alert for an idle ticket. An alert is retracted if a late change invalidates it.
    Each table commit contains exactly the alerts that a batch inserted, updated or retracted.
    """

    def __init__(
        self, spark: SparkSession, path: str, limits: sla.Limits = sla.SLA_LIMITS
    ):
        super().__init__(spark, path)
        self.table = KeyedTable(
            spark, f"{path}/alerts", _DEADLINE_SCHEMA, ["ticket_id"]
        )
        self._limits = limits

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        """Return each changed ticket with its deadline, which is null if absent or already met."""
        limit_seconds = sla.limit_hours(self._limits) * clock.SECONDS_PER_HOUR
        deadline = (unix_seconds("creation_date") + limit_seconds).alias("due")
        insert_event = struct(
            *changes.CHANGE_ORDER, "customer_id", "priority", deadline
        )
        ended_at = least(
            "resolution_date", when(changes.is_delete(), col("updated_at"))
        )
        tickets_df = aggregate_by_id(
            stream_df,
            "ticket_id",
            F.min(when(changes.is_insert(), insert_event)).alias("filing"),
            F.min(unix_seconds(ended_at)).alias("ended"),
            F.max("updated_at").alias("updated_at"),
        )
        is_sla_unmet = col("ended").isNull() | (col("ended") > col("filing.due"))
        due_at = when(is_sla_unmet, timestamp_seconds("filing.due")).alias("due_at")
        return tickets_df.select(
            "ticket_id", "filing.customer_id", "filing.priority", due_at, "updated_at"
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update alerts for changed tickets and for tickets that were not yet overdue."""
        candidates_df = batch_df.withColumn("batch_id", lit(batch_id))
        if batch_id > 0:
            previous_df = read_table(
                self.spark, self._watched_path(batch_id - 1), batch_df.schema
            )
            # Also carry the latest change forward so that event time never decreases.
            pending_df = previous_df.where(
                ~_is_overdue(previous_df)
                | (col("updated_at") == _latest_event_time(previous_df))
            )
            candidates_df = candidates_df.unionByName(
                pending_df.withColumn("batch_id", lit(batch_id - 1))
            )
        latest_record = max_by(struct(*batch_df.columns), "batch_id").alias("ticket")
        watched_df = (
            candidates_df.groupBy("ticket_id").agg(latest_record).select("ticket.*")
        )
        watched_df = store(watched_df, self._watched_path(batch_id))

        existing_alerts_df = self.table.read_matching(watched_df.select("ticket_id"))
        self.table.replace(
            existing_alerts_df, watched_df.where(_is_overdue(watched_df))
        )

    def _watched_path(self, batch_id: int) -> str:
        """Alternate between two paths, since a batch or its replay only reads the previous one."""
        return f"{self.path}/watched/{'odd' if batch_id % 2 else 'even'}"


def _latest_event_time(watched_df: DataFrame) -> Column:
    return watched_df.agg(F.max("updated_at")).scalar()


def _is_overdue(watched_df: DataFrame) -> Column:
    return clock.elapsed_seconds("due_at", _latest_event_time(watched_df)) > 0
