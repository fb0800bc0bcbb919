"""The core batch pipeline: raw load, ETL and analysis."""

import logging
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from desklens.functions import sla
from desklens.operators import marts, reports
from desklens.operators.enrich import enrich_tickets, process_tickets
from desklens.operators.totals import roll_up, summarize
from desklens.schema import TICKET
from desklens.sources import parquet
from desklens.sources.sized import materialize
from desklens.sources.synthetic import generate_tickets

RAW = "raw"
PROCESSED_TICKETS = "processed_tickets"
DAILY_METRICS = "daily_metrics"
CATEGORY_METRICS = "category_metrics"
ANALYSIS_REPORT = "analysis_report"

_log = logging.getLogger(__name__)


class EtlOutput(NamedTuple):
    """DataFrames that read the three ETL output tables."""

    processed_tickets: DataFrame
    daily_metrics: DataFrame
    category_metrics: DataFrame


def store_raw(tickets: DataFrame, raw_path: str) -> DataFrame:
    """Overwrite the raw dataset with ``tickets``, unchanged, and return the stored rows.

    Input that fails schema validation is rejected before anything is overwritten.
    """
    parquet.require_columns(tickets.schema, TICKET, "the input", exact=True)
    if not tickets.where(col("ticket_id").isNull()).isEmpty():
        raise parquet.TableError("the input has rows without a ticket_id")
    return parquet.store(tickets.select(TICKET.names), raw_path)


def run_raw_load(spark: SparkSession, input_path: str, raw_path: str) -> DataFrame:
    """Validate every file of a Parquet export, then load it with :func:`store_raw`."""
    parquet.require_disjoint_paths(spark, input_path, raw_path)
    return store_raw(
        parquet.read_validated(spark, input_path, TICKET, exact=True), raw_path
    )


def write_sample_tickets(
    spark: SparkSession, num_tickets: int, seed: int, end: datetime, raw_path: str
) -> DataFrame:
    """Overwrite the raw dataset with synthetic tickets and return the stored rows."""
    return parquet.store(generate_tickets(spark, num_tickets, seed, end), raw_path)


def run_etl(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    limits: sla.Limits = sla.SLA_LIMITS,
) -> EtlOutput:
    """Overwrite the processed tickets and both marts in ``output_dir``.

    The raw tickets are scanned twice, once without their text columns. Both marts share one
    column-pruned scan of the processed table. The job is safe to rerun after an interruption.
    """
    parquet.require_disjoint_paths(
        spark, input_path, *(f"{output_dir}/{name}" for name in EtlOutput._fields)
    )
    return write_tables(parquet.read_tickets(spark, input_path), output_dir, limits)


def write_tables(
    tickets: DataFrame, output_dir: str, limits: sla.Limits = sla.SLA_LIMITS
) -> EtlOutput:
    """Write the :func:`run_etl` tables from raw ``tickets``, which should be cheap to rescan."""
    _log.info("Writing the processed tickets and the marts to %s", output_dir)
    processed = parquet.store(
        process_tickets(tickets, limits), f"{output_dir}/{PROCESSED_TICKETS}"
    )
    totals = materialize(
        summarize(processed, marts.creation_date_key(), "issue_category")
    ).frame
    daily_mart, category_mart = (
        parquet.store(
            marts.build_mart(roll_up(totals, key), key), f"{output_dir}/{name}"
        )
        for name, key in [(DAILY_METRICS, "date"), (CATEGORY_METRICS, "issue_category")]
    )
    return EtlOutput(processed, daily_mart, category_mart)


def write_processed_tickets(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    limits: sla.Limits = sla.SLA_LIMITS,
) -> DataFrame:
    """Overwrite only the processed tickets and return the stored rows."""
    path = f"{output_dir}/{PROCESSED_TICKETS}"
    _log.info("Processing the tickets in %s into %s", input_path, path)
    return parquet.store(
        process_tickets(_read_input(spark, input_path, path), limits), path
    )


def write_daily_metrics(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    limits: sla.Limits = sla.SLA_LIMITS,
) -> DataFrame:
    """Rebuild only the daily mart directly from raw tickets and return the stored rows."""
    path = f"{output_dir}/{DAILY_METRICS}"
    enriched = enrich_tickets(_read_input(spark, input_path, path), limits)
    return parquet.store(marts.daily_metrics(enriched), path)


def write_category_metrics(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    limits: sla.Limits = sla.SLA_LIMITS,
) -> DataFrame:
    """Rebuild only the category mart directly from raw tickets and return the stored rows."""
    path = f"{output_dir}/{CATEGORY_METRICS}"
    enriched = enrich_tickets(_read_input(spark, input_path, path), limits)
    return parquet.store(marts.category_metrics(enriched), path)


def run_analysis(spark: SparkSession, processed_path: str) -> DataFrame:
    """Build the analysis report from the processed tickets table, in display order."""
    processed = parquet.read_processed(spark, processed_path)
    return reports.sort_report(reports.analysis_report(processed))


def run_all(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    limits: sla.Limits = sla.SLA_LIMITS,
) -> DataFrame:
    """Run raw load, ETL and analysis, each reading the previous stage's stored output.

    Returns the :func:`reconcile` table for the run.
    """
    parquet.require_disjoint_paths(spark, input_path, output_dir)
    raw = run_raw_load(spark, input_path, f"{output_dir}/{RAW}")
    output = write_tables(raw, output_dir, limits)
    report = run_analysis(spark, f"{output_dir}/{PROCESSED_TICKETS}")
    parquet.write_table(report, f"{output_dir}/{ANALYSIS_REPORT}")
    return reconcile(raw, output)


def reconcile(raw: DataFrame, output: EtlOutput) -> DataFrame:
    """Count rows, tickets and breaches per dataset. Totals must match across the ETL tables."""

    def summarize_dataset(
        name: str, df: DataFrame, ticket_count: Column, breach_count: Column
    ) -> DataFrame:
        return df.agg(
            lit(name).alias("dataset"),
            count("*").alias("stored_rows"),
            ticket_count.alias("tickets"),
            breach_count.cast("long").alias("sla_breaches"),
        )

    mart_sums = [zeroifnull(F.sum(name)) for name in ("total_tickets", "sla_breaches")]
    breach_count = count_if(sla.is_breached())
    summaries = [
        summarize_dataset(RAW, raw, count("*"), lit(None)),
        summarize_dataset(
            PROCESSED_TICKETS, output.processed_tickets, count("*"), breach_count
        ),
        summarize_dataset(DAILY_METRICS, output.daily_metrics, *mart_sums),
        summarize_dataset(CATEGORY_METRICS, output.category_metrics, *mart_sums),
    ]
    return reduce(DataFrame.unionByName, summaries)


def _read_input(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    parquet.require_disjoint_paths(spark, input_path, output_path)
    return parquet.read_tickets(spark, input_path)
