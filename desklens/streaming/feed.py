"""Streaming jobs over the change feed. All tolerate duplicate and out-of-order delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    first,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from desklens import schema
from desklens.functions import clock, measures, sla
from desklens.operators import changes
from desklens.operators.joins import lookup_join
from desklens.operators.ranking import aggregate_by_id
from desklens.plans.incremental import CurrentTotals
from desklens.sources.caching import cached
from desklens.sources.keyed_table import KeyedTable
from desklens.sources.parquet import write_table
from desklens.sources.sized import SizedFrame, measure_size
from desklens.streaming.job import StreamJob, TableJob, deduplicate_stream

WORKING_STATUSES = ("In Progress", "Escalated", "Resolved", "Closed")

_EVENT_SCHEMA = StructType(
    schema.required_fields(
        ticket_id=StringType(), updated_at=TimestampType(), opens=BooleanType()
    )
)
_PICKUP_SCHEMA = StructType(
    schema.required_fields(ticket_id=StringType(), opened_at=TimestampType())
    + schema.columns(picked_up_at=TimestampType(), wait_seconds=LongType())
)
_FRESHNESS_SCHEMA = StructType(
    schema.required_fields(
        hour_start=TimestampType(),
        deliveries=LongType(),
        changes=LongType(),
        late_changes=LongType(),
        max_delay_seconds=LongType(),
    )
)


class LatestTickets(TableJob):
    """Upserts the latest version of each ticket in the feed without reading the target table.

    The streaming state holds only the timestamp and ID of each ticket's latest change.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        version_fields = [
            schema.TICKET_UPDATE["update_id"],
            schema.TICKET_UPDATE["updated_at"],
        ]
        self.table = KeyedTable(
            spark,
            f"{path}/tickets",
            StructType(schema.TICKET.fields + version_fields),
            ["ticket_id"],
        )

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        # Union each ticket's changes with a marker row holding its latest version from state.
        version = struct(*changes.CHANGE_ORDER)
        latest_versions_df = aggregate_by_id(
            stream_df, "ticket_id", F.max(version).alias("latest")
        )
        change = struct(
            *self.table.empty().columns, changes.is_delete().alias("deleted")
        )
        changes_df = stream_df.select(
            "ticket_id", version.alias("moment"), change.alias("change")
        )
        return changes_df.unionByName(latest_versions_df, allowMissingColumns=True)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = aggregate_by_id(
            batch_df,
            "ticket_id",
            max_by("change", "moment").alias("change"),
            (F.max("moment") == F.max("latest")).alias("is_latest"),
        )
        self.table.upsert(
            latest_df.where("is_latest").select("change.*"), remove=col("deleted")
        )


class DashboardFigures(StreamJob):
    """Incrementally maintains KPIs per priority, starting from a ticket export.

    When a ticket is reprioritised or deleted, its previous contribution is subtracted.
    """

    def __init__(
        self, spark: SparkSession, path: str, limits: sla.Limits = sla.SLA_LIMITS
    ):
        super().__init__(spark, path)
        self._totals = CurrentTotals(spark, path, col("priority"), limits)

    def initialize(self, export_df: DataFrame, buckets: int = 0) -> None:
        """Bootstrap the totals from an export before the first batch. Later calls are no-ops."""
        self._totals.initialize(export_df, buckets)

    def read(self) -> DataFrame:
        return self._totals.read().select("priority", *measures.kpi_columns())

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # The merge is idempotent: a replayed batch has no changes newer than those stored.
        writer = stream_df.drop("description").writeStream
        return writer.foreachBatch(
            lambda batch_df, _batch_id: self._totals.merge(batch_df)
        )


class PickupTimes(TableJob):
    """Tracks when each new ticket was opened and when work began, up to ``within_hours`` later.

    A late insert can move the open time back and bring earlier work events into range. All open
    and work events are therefore stored, and each batch recomputes its tickets from them.
    """

    def __init__(self, spark: SparkSession, path: str, within_hours: int = 24):
        super().__init__(spark, path)
        self.table = KeyedTable(spark, f"{path}/pickups", _PICKUP_SCHEMA, ["ticket_id"])
        self._moments = KeyedTable(
            spark, f"{path}/moments", _EVENT_SCHEMA, _EVENT_SCHEMA.names
        )
        self._within_hours = within_hours

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        is_work_event = col("status").isin(*WORKING_STATUSES)
        return (
            stream_df.withColumn("opens", explode(lit([True, False])))
            .where(when(col("opens"), changes.is_insert()).otherwise(is_work_event))
            .select(_EVENT_SCHEMA.names)
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_events_df = self._moments.read_matching(batch_df.select("ticket_id"))
        if self._moments.commits == batch_id:
            self._moments.upsert(batch_df.distinct())
        events_df = self._moments.read_commit(batch_id).unionByName(existing_events_df)
        opens_by_ticket = events_df.where("opens").groupBy("ticket_id")
        open_times_df = opens_by_ticket.agg(F.min("updated_at").alias("opened_at"))
        with cached(existing_events_df), cached(open_times_df):
            self.table.upsert(self._pickups(events_df, measure_size(open_times_df)))

    def _pickups(self, events_df: DataFrame, open_times: SizedFrame) -> DataFrame:
        wait_micros = clock.elapsed_micros("opened_at", "updated_at")
        is_pickup = ~col("opens") & wait_micros.between(
            0, self._within_hours * clock.MICROS_PER_HOUR
        )
        return (
            lookup_join(events_df, open_times, ["ticket_id"])
            .groupBy("ticket_id", "opened_at")
            .agg(F.min(when(is_pickup, col("updated_at"))).alias("picked_up_at"))
            .withColumn(
                "wait_seconds", clock.elapsed_seconds("opened_at", "picked_up_at")
            )
        )


class FeedFreshness(TableJob):
    """Deduplicates changes, separates late arrivals and maintains an hourly freshness report.

    Changes are written to ``<path>/main/batch=<n>``, or to ``<path>/late/batch=<n>`` if they were
    received more than ``late_seconds`` after their event time.
    """

    def __init__(self, spark: SparkSession, path: str, late_seconds: int = 3600):
        super().__init__(spark, path)
        self.table = KeyedTable(
            spark, f"{path}/report", _FRESHNESS_SCHEMA, ["hour_start"]
        )
        self._late_seconds = late_seconds

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        # State holds only IDs. Union the deliveries with a marker row for each new ID.
        new_ids_df = deduplicate_stream(stream_df.select("update_id")).withColumn(
            "is_new", lit(True)
        )
        deliveries_df = stream_df.select(
            "update_id", struct(*stream_df.columns).alias("change")
        )
        return deliveries_df.unionByName(new_ids_df, allowMissingColumns=True)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = batch_df.groupBy("update_id").agg(
            first("change", ignorenulls=True).alias("change"),
            count("change").alias("deliveries"),
            bool_or("is_new").alias("is_new"),
        )
        delay = clock.elapsed_seconds("updated_at", "received_at")
        is_new = col("is_new")
        is_late = delay > self._late_seconds
        with cached(
            deduplicated_df.select("change.*", "deliveries", "is_new")
        ) as changes_df:
            for subdir, condition in [("main", ~is_late), ("late", is_late)]:
                output_df = changes_df.where(is_new & condition).drop(
                    "deliveries", "is_new"
                )
                write_table(output_df, f"{self.path}/{subdir}/batch={batch_id}")
            hourly_stats_df = changes_df.groupBy(
                clock.utc_hour_start("updated_at").alias("hour_start")
            ).agg(
                F.sum("deliveries").alias("deliveries"),
                count_if(is_new).alias("changes"),
                count_if(is_new & is_late).alias("late_changes"),
                F.max(delay).alias("max_delay_seconds"),
            )
            self.table.accumulate(
                hourly_stats_df,
                *(
                    F.sum(name).alias(name)
                    for name in ("deliveries", "changes", "late_changes")
                ),
                F.max("max_delay_seconds").alias("max_delay_seconds"),
            )
