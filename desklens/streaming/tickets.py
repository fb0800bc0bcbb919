"""Streaming jobs over raw tickets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from desklens import schema
from desklens.functions import sla
from desklens.operators.contacts import preaggregate_sessions, merge_sessions
from desklens.operators.enrich import customer_metrics, enrich_tickets
from desklens.operators.filters import filter_not_null
from desklens.operators.marts import daily_metrics
from desklens.sources.caching import cached
from desklens.sources.keyed_table import KeyedTable
from desklens.sources.parquet import read_table
from desklens.streaming.job import StreamJob, TableJob, deduplicate_stream

_WINDOW_COUNTS_SCHEMA = StructType(
    schema.required_fields(window_start=TimestampType(), window_end=TimestampType())
    + schema.columns(
        issue_category=StringType(), tickets=LongType(), critical_tickets=LongType()
    )
)
_SESSION_SCHEMA = StructType(
    schema.required_fields(
        customer_id=StringType(),
        session_start=TimestampType(),
        session_end=TimestampType(),
        tickets=LongType(),
    )
)


class EnrichedTickets(StreamJob):
    """Enriches tickets with durations, calendar fields and SLA status, and appends to Parquet."""

    def __init__(
        self, spark: SparkSession, path: str, limits: sla.Limits = sla.SLA_LIMITS
    ):
        super().__init__(spark, path)
        self._output = f"{path}/enriched_tickets"
        self._limits = limits

    def read(self) -> DataFrame:
        return read_table(self.spark, self._output, schema.ENRICHED_TICKET)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = enrich_tickets(stream_df, self._limits).writeStream
        return writer.format("parquet").option("path", self._output)


class DailyMetrics(TableJob):
    """Maintains the daily mart for non-null dates, upserting only the dates in each batch."""

    def __init__(
        self, spark: SparkSession, path: str, limits: sla.Limits = sla.SLA_LIMITS
    ):
        super().__init__(spark, path)
        self.table = KeyedTable(
            spark, f"{path}/daily_metrics", schema.DAILY_METRICS, ["date"]
        )
        self._limits = limits

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        return daily_metrics(
            enrich_tickets(filter_not_null(stream_df, "creation_date"), self._limits)
        )


class CustomerMetrics(TableJob):
    """Maintains per-customer metrics, upserting only the customers in each batch."""

    def __init__(
        self, spark: SparkSession, path: str, limits: sla.Limits = sla.SLA_LIMITS
    ):
        super().__init__(spark, path)
        self.table = KeyedTable(
            spark, f"{path}/customer_metrics", schema.CUSTOMER_METRICS, ["customer_id"]
        )
        self._limits = limits

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        return customer_metrics(enrich_tickets(stream_df, self._limits))


class SlidingVolume(TableJob):
    """Maintains distinct ticket counts (total and critical) per category and sliding window."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        super().__init__(spark, path)
        self.table = KeyedTable(
            spark,
            f"{path}/windows",
            _WINDOW_COUNTS_SCHEMA,
            ["window_start", "issue_category"],
        )
        self._window = window("creation_date", length, slide)

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        is_critical = (col("priority") == "Critical").alias("critical")
        tickets_df = stream_df.select(
            "ticket_id", "creation_date", "issue_category", is_critical
        )
        return deduplicate_stream(filter_not_null(tickets_df, "creation_date"))

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        window_counts_df = (
            batch_df.groupBy(self._window, "issue_category")
            .agg(
                count("*").alias("tickets"),
                count_if("critical").alias("critical_tickets"),
            )
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
            .drop("window")
        )
        self.table.accumulate(
            window_counts_df,
            F.max("window_end").alias("window_end"),
            *(F.sum(name).alias(name) for name in ("tickets", "critical_tickets")),
        )


class ContactSessions(TableJob):
    """Groups each customer's tickets into sessions. A late ticket can merge two stored sessions.

    Spark's ``session_window`` is not used because it would drop late tickets and process all of
    a customer's tickets in one task.
    """

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int = 30):
        super().__init__(spark, path)
        self.table = KeyedTable(
            spark, f"{path}/sessions", _SESSION_SCHEMA, ["customer_id", "session_start"]
        )
        self._gap_minutes = gap_minutes

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        required_columns = ["customer_id", "creation_date"]
        return deduplicate_stream(
            filter_not_null(stream_df, *required_columns).select(
                "ticket_id", *required_columns
            )
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            preaggregate_sessions(batch_df, self._gap_minutes)
        ) as partial_sessions_df:
            existing_df = self.table.read_matching(
                partial_sessions_df.select("customer_id")
            )
            merged_df = merge_sessions(
                partial_sessions_df.unionByName(existing_df), self._gap_minutes
            )
            self.table.replace(existing_df, merged_df)
