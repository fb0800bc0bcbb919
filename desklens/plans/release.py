"""The nightly pipeline, which publishes its tables as one atomic release."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size, zeroifnull

from desklens import schema
from desklens.functions import sla
from desklens.operators import changes, quality, reports
from desklens.plans import etl
from desklens.sources import parquet
from desklens.sources.journal import Journal
from desklens.sources.sized import materialize

QUARANTINE = "quarantine"

_log = logging.getLogger(__name__)


class Release(NamedTuple):
    """DataFrames for the tables of one release. The analysis report is sorted for display."""

    processed_tickets: DataFrame
    daily_metrics: DataFrame
    category_metrics: DataFrame
    quarantine: DataFrame
    analysis_report: DataFrame

    def by_category(self) -> DataFrame:
        """Return the category mart with the number of quarantined tickets per category."""
        quarantine_counts = self.quarantine.groupBy("issue_category").agg(
            count("*").alias("quarantined")
        )
        combined = self.category_metrics.unionByName(
            quarantine_counts, allowMissingColumns=True
        )
        return combined.groupBy("issue_category").agg(
            zeroifnull(F.max("total_tickets")).alias("total_tickets"),
            zeroifnull(F.max("quarantined")).alias("quarantined"),
            F.max("avg_resolution_time").alias("avg_resolution_time"),
            F.max("avg_satisfaction").alias("avg_satisfaction"),
            zeroifnull(F.max("sla_breaches")).alias("sla_breaches"),
        )


class Releases:
    """A folder of numbered releases, with a journal of the published ones.

    A run stages the next release in a folder hidden from readers, then publishes it by appending
    one journal record. The previous release stays intact and readable during and after the run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._published = Journal(spark, f"{path}/published")

    def publish(
        self, export_path: str, feed_path: str, limits: sla.Limits = sla.SLA_LIMITS
    ) -> Release:
        """Merge the feed into the export, validate, run the ETL and the analysis, and publish.

        Tickets that fail validation are quarantined, with their violations in ``broken_rules``.
        Nothing is published unless ticket and breach counts reconcile across the three ETL tables.
        """
        parquet.require_disjoint_paths(self._spark, export_path, feed_path, self._path)
        name = f"release-{len(self._published)}"
        folder = f"{self._path}/{name}"

        merged = changes.apply_change_feed(
            parquet.read_tickets(self._spark, export_path),
            parquet.read_validated(self._spark, feed_path, schema.TICKET_UPDATE),
        )
        checked = materialize(
            merged.withColumn("broken_rules", quality.broken_rules())
        ).frame
        is_valid = size("broken_rules") == 0
        valid = checked.where(is_valid).select(schema.TICKET.names)
        parquet.write_table(checked.where(~is_valid), f"{folder}/{QUARANTINE}")

        _require_reconciled(
            etl.reconcile(valid, etl.write_tables(valid, folder, limits))
        )
        report = etl.run_analysis(self._spark, f"{folder}/{etl.PROCESSED_TICKETS}")
        parquet.write_table(report, f"{folder}/{etl.ANALYSIS_REPORT}")
        self._published.append({"folder": name})
        _log.info("Published %s", folder)
        return self.current()

    def current(self) -> Release:
        """Return the latest published release."""
        if not (record := self._published.latest()):
            raise parquet.TableError(f"{self._path} holds no published release")
        folder = f"{self._path}/{record['folder']}"
        release = Release(
            *(self._spark.read.parquet(f"{folder}/{n}") for n in Release._fields)
        )
        return release._replace(
            analysis_report=reports.sort_report(release.analysis_report)
        )


def _require_reconciled(reconciliation: DataFrame) -> None:
    rows = reconciliation.where(col("dataset") != etl.RAW).collect()
    if len({(row.tickets, row.sla_breaches) for row in rows}) > 1:
        raise parquet.TableError(
            f"the tables disagree, so they are not published: {rows}"
        )
