"""Incremental tables initialized from an export and updated from the change feed.

All of them accept the feed in any number of batches, in any order, with duplicates. Each batch is
compared against only a few columns of the stored tickets. Commits are atomic, so an interrupted
batch leaves the table unchanged and can safely be retried.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.types import BooleanType, StructField, StructType

from desklens import schema
from desklens.functions import clock, measures, sla
from desklens.operators import changes, marts
from desklens.operators.enrich import customer_metrics, enrich_tickets
from desklens.operators.filters import deduplicate_tickets, filter_has_customer
from desklens.operators.joins import reduce_for_keys, is_skewed, lookup_join
from desklens.operators.totals import summarize
from desklens.sources.keyed_table import KeyedTable
from desklens.sources.parquet import TableError
from desklens.sources.sized import materialize, measure_size

# The ticket columns that totals depend on.
_METRIC_COLUMNS = (
    "customer_id",
    "issue_category",
    "priority",
    "creation_date",
    "resolution_date",
    "satisfaction_score",
)
_METRIC_FIELDS = [schema.TICKET[name] for name in _METRIC_COLUMNS]
_METRIC_VERSION_SCHEMA = StructType(
    [schema.TICKET["ticket_id"], *_METRIC_FIELDS, *changes.VERSION_FIELDS]
    + schema.columns(
        previous=StructType(_METRIC_FIELDS + schema.columns(deleted=BooleanType()))
    )
)
_EXPORT_COMMIT = 0

_log = logging.getLogger(__name__)


def split_feed_into_batches(feed: DataFrame, days: int = 1) -> Iterator[DataFrame]:
    """Split the feed by ``received_at`` into batches of ``days`` days, oldest first.

    Batches start at midnight UTC; weekly batches start on Mondays.
    """
    batch_seconds = days * clock.SECONDS_PER_DAY
    seconds = unix_seconds("received_at")
    batch_starts = feed.select(
        seconds - pmod(seconds - clock.FIRST_MONDAY_EPOCH_SECONDS, batch_seconds)
    ).distinct()
    for (start,) in sorted(batch_starts.collect()):
        start_ts, end_ts = (
            timestamp_seconds(lit(bound)) for bound in (start, start + batch_seconds)
        )
        yield feed.where(
            (col("received_at") >= start_ts) & (col("received_at") < end_ts)
        )


class FeedTable(ABC):
    """Base class for tables updated incrementally from the change feed."""

    table: KeyedTable

    @abstractmethod
    def initialize(self, export: DataFrame, buckets: int = 0) -> None:
        """Run the initial load from the export. Must precede any merge; later calls are no-ops.

        If ``buckets`` is set, tickets are permanently bucketed by id into that many buckets, so
        joins need not shuffle them. This requires permission to create external catalog tables.
        """

    @abstractmethod
    def merge(self, feed: DataFrame) -> None:
        """Apply one batch of inserts, updates and deletes."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def compact(self) -> list[str]:
        """Compact all commits into one folder for faster reads and return the obsolete folders."""
        return self.table.compact()


class CurrentTickets(FeedTable):
    """The current state of every ticket. Each batch upserts only the changed tickets."""

    def __init__(self, spark: SparkSession, path: str):
        version_schema = StructType(schema.TICKET.fields + changes.VERSION_FIELDS)
        self.table = KeyedTable(spark, path, version_schema, ["ticket_id"])

    def initialize(self, export: DataFrame, buckets: int = 0) -> None:
        if not self.table.commits:
            _load_initial_versions(
                self.table, export, changes.export_to_versions(export), buckets
            )

    def merge(self, feed: DataFrame) -> None:
        self.table.upsert(_get_newer_versions(self.table, feed, changes.TICKET_COLUMNS))

    def read(self) -> DataFrame:
        """Return the nine ticket columns for all non-deleted tickets."""
        return self.table.read().where(~col("deleted")).select(schema.TICKET.names)


class CurrentProcessedTickets(FeedTable):
    """Processed tickets whose customer metrics are refreshed as tickets change or are reassigned."""

    def __init__(
        self, spark: SparkSession, path: str, limits: sla.Limits = sla.SLA_LIMITS
    ):
        version_schema = StructType(
            schema.PROCESSED_TICKET.fields + changes.VERSION_FIELDS
        )
        self.table = KeyedTable(spark, path, version_schema, ["ticket_id"])
        self._limits = limits

    def initialize(self, export: DataFrame, buckets: int = 0) -> None:
        if self.table.commits:
            return
        export = filter_has_customer(export)
        deduplicated = deduplicate_tickets(
            enrich_tickets(export, self._limits),
            "customer_id",
            "satisfaction_score",
            "sla_status",
        )
        metrics = materialize(customer_metrics(deduplicated))
        versions = enrich_tickets(changes.export_to_versions(export), self._limits)
        # The versions still contain duplicates, so the metrics' counts cannot identify skewed keys.
        _load_initial_versions(
            self.table, export, lookup_join(versions, metrics, ["customer_id"]), buckets
        )

    def merge(self, feed: DataFrame) -> None:
        """Apply the feed and refresh all tickets of the affected customers in one commit.

        High-volume customers change every day, so this touches most of the table. The table is
        therefore rewritten in full, which keeps reads to a single scan.
        """
        newer_versions = materialize(
            _get_newer_versions(
                self.table, feed, changes.TICKET_COLUMNS, remember=["customer_id"]
            )
        )
        if not newer_versions.rows:
            return
        changed = enrich_tickets(newer_versions.frame.drop("previous"), self._limits)
        changed_ids = measure_size(changed.select("ticket_id")).join_side()
        stored = self.table.read()
        merged = stored.join(changed_ids, "ticket_id", "left_anti").unionByName(
            changed, allowMissingColumns=True
        )

        # A reassigned ticket also affects its previous customer.
        customer_ids = explode(array("customer_id", "previous.customer_id")).alias(
            "customer_id"
        )
        affected_ids = measure_size(newer_versions.frame.select(customer_ids)).view(
            DataFrame.distinct
        )
        metrics = materialize(
            reduce_for_keys(
                merged.where(_is_countable()), affected_ids, customer_metrics
            )
        )
        totals = struct(*schema.CUSTOMER_METRICS.names[1:])
        updated_totals = metrics.select("customer_id", totals.alias("totals"))
        self.table.rewrite(
            lookup_join(merged, updated_totals, ["customer_id"], "left", sampled=stored)
            .withColumn("totals", coalesce("totals", totals))
            .select(*changed.columns, "totals.*")
        )

    def read(self) -> DataFrame:
        """Return the sixteen processed columns for non-deleted tickets that have a customer."""
        return (
            self.table.read()
            .where(_is_countable())
            .select(schema.PROCESSED_TICKET.names)
        )


class CurrentTotals(FeedTable):
    """Totals per ``key`` over the current tickets that have a customer.

    A change subtracts the ticket's previous version from its group and adds the new version to the
    same or another group, so only affected groups are written. Each totals commit follows the
    versions commit with the same number; pending commits are applied after an interruption.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Column,
        limits: sla.Limits = sla.SLA_LIMITS,
    ):
        self.versions = KeyedTable(
            spark, f"{path}/versions", _METRIC_VERSION_SCHEMA, ["ticket_id"]
        )
        (key_field,) = self.versions.empty().select(key).schema
        totals_schema = StructType(
            [StructField(key_field.name, key_field.dataType), *measures.TOTALS_SCHEMA]
        )
        self.table = KeyedTable(
            spark, f"{path}/totals", totals_schema, [key_field.name]
        )
        self._key = key
        self._key_name = key_field.name
        self._limits = limits

    def initialize(self, export: DataFrame, buckets: int = 0) -> None:
        if not self.versions.commits:
            versions = changes.export_to_versions(
                filter_has_customer(export), _METRIC_COLUMNS
            )
            null_previous = lit(None).cast(_METRIC_VERSION_SCHEMA["previous"].dataType)
            _load_initial_versions(
                self.versions,
                export,
                versions.withColumn("previous", null_previous),
                buckets,
            )
        self._catch_up()

    def merge(self, feed: DataFrame) -> None:
        self.versions.upsert(
            _get_newer_versions(
                self.versions, feed, _METRIC_COLUMNS, remember=_METRIC_COLUMNS
            )
        )
        self._catch_up()

    def read(self) -> DataFrame:
        """Return the totals of every non-empty group."""
        return self.table.read()

    def compact(self) -> list[str]:
        self._catch_up()
        return self.versions.compact() + self.table.compact()

    def _catch_up(self) -> None:
        for commit in range(self.table.commits, self.versions.commits):
            _log.info("Applying commit %d to the totals per %s", commit, self._key_name)
            versions = self.versions.read_commit(commit)
            deltas = versions.select(*_METRIC_COLUMNS, "deleted", lit(1).alias("sign"))
            if commit != _EXPORT_COMMIT:
                deltas = deltas.unionByName(
                    versions.select("previous.*", lit(-1).alias("sign"))
                )
            self.table.accumulate(
                self._signed_totals(deltas),
                *measures.sum_totals(),
                remove=col("tickets") == 0,
            )

    def _signed_totals(self, deltas: DataFrame) -> DataFrame:
        """Aggregate deltas per group: positive totals for new versions, negative for replaced ones."""
        totals = summarize(
            enrich_tickets(deltas.where(_is_countable()), self._limits),
            self._key,
            "sign",
        )
        signed_columns = (
            (col("sign") * col(name)).alias(name)
            for name in measures.TOTALS_SCHEMA.names
        )
        return totals.select(self._key_name, *signed_columns)


class CurrentDailyMetrics(CurrentTotals):
    """The daily mart over the current tickets."""

    def __init__(
        self, spark: SparkSession, path: str, limits: sla.Limits = sla.SLA_LIMITS
    ):
        super().__init__(spark, path, marts.creation_date_key(), limits)

    def read(self) -> DataFrame:
        """Return the rows of the daily mart."""
        return marts.build_mart(super().read(), "date")


def _is_countable() -> Column:
    """Return a predicate matching non-deleted ticket versions that have a customer."""
    return ~col("deleted") & col("customer_id").isNotNull()


def _load_initial_versions(
    table: KeyedTable, export: DataFrame, versions: DataFrame, buckets: int
) -> None:
    """Deduplicate the export's versions and load them into the table."""
    # One shuffle covers both bucketing and deduplication, unless ticket_id is so skewed that
    # duplicates have to be reduced map-side before the shuffle.
    if buckets and not is_skewed(export, ["ticket_id"]):
        versions = versions.repartition(buckets, "ticket_id")
    table.load(versions.distinct(), buckets)


def _get_newer_versions(
    table: KeyedTable,
    feed: DataFrame,
    columns: Sequence[str],
    remember: Sequence[str] = (),
) -> DataFrame:
    """Return the versions in the feed that supersede those in the table."""
    if not table.commits:
        raise TableError(
            "the table must be started from an export before it takes changes"
        )
    # Every change supersedes the export, so read its commit only when previous values are needed.
    start_commit = _EXPORT_COMMIT if remember else _EXPORT_COMMIT + 1
    stored = table.read_matching(feed.select("ticket_id"), start_commit)
    return changes.filter_newer_versions(
        changes.get_latest_versions(feed, columns), stored, remember
    )
