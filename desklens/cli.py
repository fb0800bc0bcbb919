"""The command line: one sub-command per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from desklens import schema
from desklens.functions import sla
from desklens.models import holdout, outcomes, routing
from desklens.models.trait_model import TraitModel
from desklens.operators.changes import audit_feed
from desklens.operators.summaries import count_by, dataset_statistics
from desklens.plans import etl, history, incremental, intake
from desklens.plans.backfill import DAYS_PER_COMMIT, DailyBackfill
from desklens.plans.dashboard import PAGE_SIZE, DashboardSession, View
from desklens.plans.release import Releases
from desklens.queries.catalog import available_queries, get_query_summary
from desklens.queries.inputs import validate_tables
from desklens.session import get_session
from desklens.sources import parquet
from desklens.streaming import alerts, feed, tickets

Arguments = argparse.Namespace
Built = TypeVar("Built")

_log = logging.getLogger(__name__)

_PATH_HELP = {
    "data": "the folder that holds the help desk's tables",
    "export": "the exported tickets",
    "feed": "the change feed",
    "folder": "the model's folder",
    "inbox": "the inbox messages",
    "input": "the folder in which files arrive",
    "output": "the folder to write to",
    "processed": "the processed tickets that the ETL wrote",
    "quarantine": "the folder for rejected rows",
    "raw": "the raw tickets",
    "valid": "the folder for valid tickets",
}
_MERGE_TARGETS = {
    "tickets": incremental.CurrentTickets,
    "processed-tickets": incremental.CurrentProcessedTickets,
    "daily-metrics": incremental.CurrentDailyMetrics,
}
_STREAM_JOBS = {
    "enrich": (tickets.EnrichedTickets, schema.TICKET),
    "daily-metrics": (tickets.DailyMetrics, schema.TICKET),
    "customer-metrics": (tickets.CustomerMetrics, schema.TICKET),
    "sliding-volume": (tickets.SlidingVolume, schema.TICKET),
    "contact-sessions": (tickets.ContactSessions, schema.TICKET),
    "latest-tickets": (feed.LatestTickets, schema.TICKET_UPDATE),
    "dashboard": (feed.DashboardFigures, schema.TICKET_UPDATE),
    "pickup-times": (feed.PickupTimes, schema.TICKET_UPDATE),
    "freshness": (feed.FeedFreshness, schema.TICKET_UPDATE),
    "breach-alerts": (alerts.BreachAlerts, schema.TICKET_UPDATE),
}
_ROUTING = "routing"
_OUTCOMES = {
    "breach-risk": outcomes.BreachRisk,
    "resolution-time": outcomes.ResolutionTime,
    "satisfaction": outcomes.Satisfaction,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("desklens").setLevel(logging.INFO)
    try:
        args.run(get_session(args.master), args).show(args.rows, truncate=60)
    except parquet.TableError as error:
        parser.exit(1, f"desklens: {error}\n")


def _generate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write sample tickets."""
    stored = etl.write_sample_tickets(spark, args.count, args.seed, args.end, args.raw)
    return dataset_statistics(stored).orderBy("dimension", "label")


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check an export and store it as the raw data set."""
    stored = etl.run_raw_load(spark, args.export, args.raw)
    return dataset_statistics(stored).orderBy("dimension", "label")


def _etl(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the processed tickets and both marts."""
    return etl.run_etl(spark, args.raw, args.output, args.limits).processed_tickets


def _analyze(spark: SparkSession, args: Arguments) -> DataFrame:
    """Print the analysis report."""
    return etl.run_analysis(spark, args.processed)


def _dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Print the dashboard's figures, a page of its tickets, or the choices of its filter."""
    dashboard = DashboardSession(spark, args.processed)
    if args.show == "rows":
        return dashboard.page(args.priority, args.page, args.page_size)
    return (
        dashboard.series(args.priority)
        if args.show == "figures"
        else dashboard.priorities()
    )


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run raw load, ETL and analysis, and reconcile their outputs."""
    return etl.run_all(spark, args.export, args.output, args.limits)


def _publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge, validate, run the ETL, publish its tables as one release, and print its report."""
    release = Releases(spark, args.output).publish(args.export, args.feed, args.limits)
    return release.analysis_report


def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store the changes that show lost, contradictory or badly timed history."""
    parquet.require_disjoint_paths(spark, args.export, args.feed, args.output)
    changes = parquet.read_validated(spark, args.feed, schema.TICKET_UPDATE)
    faults = audit_feed(parquet.read_tickets(spark, args.export), changes)
    return count_by(parquet.store(faults, args.output), "rule").orderBy("rule")


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Turn inbox messages into raw tickets."""
    return count_by(
        intake.ingest_inbox(spark, args.inbox, args.raw, args.quarantine), "verdict"
    )


def _validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Set tickets that break the ticket model apart from valid ones."""
    return count_by(
        intake.validate_tickets(spark, args.raw, args.valid, args.quarantine), "rule"
    )


def _clean(spark: SparkSession, args: Arguments) -> DataFrame:
    """Remove repeats and repair ids and labels."""
    stored = intake.write_clean_tickets(spark, args.raw, args.output)
    return dataset_statistics(stored).orderBy("dimension", "label")


def _backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write processed tickets into one folder per day, going on where the last run stopped."""
    backfill = DailyBackfill(spark, args.output, args.limits)
    backfill.run(args.raw, args.max_days, args.days_per_commit)
    return count_by(backfill.read(), "date").orderBy("date")


def _history(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the status history of the tickets in a change feed."""
    return history.write_status_history(spark, args.feed, args.output)


def _merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply a load of the change feed to a stored table, which starts from the export."""
    parquet.require_disjoint_paths(spark, args.export, args.feed, args.output)
    target = _build(
        _MERGE_TARGETS[args.table], spark=spark, path=args.output, limits=args.limits
    )
    target.initialize(parquet.read_tickets(spark, args.export), args.buckets)
    target.merge(parquet.read_validated(spark, args.feed, schema.TICKET_UPDATE))
    if args.compact:
        for folder in target.compact():
            _log.info(
                "%s is no longer needed once running readers have finished", folder
            )
    return target.read()


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming job on the files that arrive in a folder."""
    parquet.require_disjoint_paths(spark, args.input, args.output)
    job_type, declared = _STREAM_JOBS[args.job]
    job = _build(job_type, spark=spark, path=args.output, limits=args.limits)
    if isinstance(job, feed.DashboardFigures):
        if not args.export:
            raise parquet.TableError(
                "the dashboard job needs the --export that it starts from"
            )
        job.initialize(parquet.read_tickets(spark, args.export), args.buckets)
    stream = parquet.read_stream(spark, args.input, declared, args.files_per_batch)
    job.start(stream, args.every).awaitTermination()
    return job.read()


def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit a model, save it, and print how it does on the held-out tickets."""
    parquet.require_disjoint_paths(
        spark, *filter(None, [args.raw, args.accounts, args.folder])
    )
    raw = parquet.read_tickets(spark, args.raw)
    if args.model == _ROUTING:
        router = routing.fit_router(raw)
        router.save(args.folder)
        return holdout.evaluate_accuracy(
            routing.route_tickets(raw, router), "issue_category", "predicted_category"
        )
    outcome = _build_outcome(spark, args)
    model = outcome.fit(raw)
    model.save(args.folder)
    return holdout.evaluate_regression(outcome.predict(raw, model), *outcome.columns)


def _predict(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply a saved model to tickets and store its predictions."""
    parquet.require_disjoint_paths(
        spark, *filter(None, [args.raw, args.accounts, args.folder, args.output])
    )
    raw = parquet.read_tickets(spark, args.raw)
    if args.model == _ROUTING:
        predictions = routing.route_tickets(
            raw, routing.Router.load(spark, args.folder)
        )
    else:
        predictions = _build_outcome(spark, args).predict(
            raw, TraitModel.load(spark, args.folder)
        )
    return parquet.store(predictions, args.output)


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query on a folder of tables."""
    validate_tables(spark, args.data)
    result = available_queries()[args.name](spark, args.data)
    if not args.output:
        return result
    parquet.require_disjoint_paths(spark, args.data, args.output)
    return parquet.store(result, args.output)


def _build_outcome(spark: SparkSession, args: Arguments) -> outcomes.Outcome:
    if args.accounts:
        accounts = parquet.read_validated(spark, args.accounts, schema.CUSTOMER_ACCOUNT)
    else:
        accounts = parquet.empty_table(spark, schema.CUSTOMER_ACCOUNT)
    return _build(_OUTCOMES[args.model], accounts=accounts, limits=args.limits)


def _build(kind: Callable[..., Built], **offered: object) -> Built:
    """Build a job or model from those arguments that it takes. Not all depend on SLA limits."""
    taken = inspect.signature(kind).parameters
    return kind(**{name: value for name, value in offered.items() if name in taken})


def _add_limits_argument(command: argparse.ArgumentParser) -> None:
    meaning = "the SLA hours of all priorities that have any, as in High=8,Low=48"
    command.add_argument("--limits", type=_limits, default=sla.SLA_LIMITS, help=meaning)


def _limits(text: str) -> sla.Limits:
    pairs = (pair.split("=") for pair in text.split(","))
    return {priority: int(hours) for priority, hours in pairs}


def _positive(text: str) -> int:
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "desklens", description="Help-desk analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=120, help="how many result rows to print"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *paths: str, **choices: Sequence[str]
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for name, options in choices.items():
            sub.add_argument(
                name, choices=options, metavar=name, help=", ".join(options)
            )
        for path in paths:
            sub.add_argument(path, help=_PATH_HELP[path])
        return sub

    generate = command(_generate, "raw")
    generate.add_argument("--count", type=int, default=1000)
    generate.add_argument("--seed", type=int, default=0)
    generate.add_argument(
        "--end", type=_instant, default=datetime.now(UTC), help="ISO time"
    )
    command(_load, "export", "raw")
    _add_limits_argument(command(_etl, "raw", "output"))
    command(_analyze, "processed")
    _add_limits_argument(command(_run, "export", "output"))
    dashboard = command(_dashboard, "processed")
    dashboard.add_argument(
        "--priority", action="append", help="show only these; may be repeated"
    )
    dashboard.add_argument(
        "--no-priority",
        dest="priority",
        action="append_const",
        const=None,
        help="show tickets without a priority, like one more --priority",
    )
    dashboard.add_argument("--show", choices=View._fields, default="figures")
    dashboard.add_argument("--page", type=_positive, default=1)
    dashboard.add_argument("--page-size", type=_positive, default=PAGE_SIZE)
    _add_limits_argument(command(_publish, "export", "feed", "output"))
    command(_audit, "export", "feed", "output")
    command(_ingest, "inbox", "raw", "quarantine")
    command(_validate, "raw", "valid", "quarantine")
    command(_clean, "raw", "output")
    backfill = command(_backfill, "raw", "output")
    backfill.add_argument("--max-days", type=int, help="stop after so many days")
    backfill.add_argument(
        "--days-per-commit",
        type=_positive,
        default=DAYS_PER_COMMIT,
        help="the most days of work that a stop can lose",
    )
    command(_history, "feed", "output")
    merge = command(_merge, "export", "feed", "output", table=list(_MERGE_TARGETS))
    merge.add_argument(
        "--compact", action="store_true", help="then fold the table into one folder"
    )
    stream = command(_stream, "input", "output", job=list(_STREAM_JOBS))
    stream.add_argument(
        "--every", help="keep running with a batch this often, as in '1 minute'"
    )
    stream.add_argument(
        "--export", help="the tickets that the dashboard job starts from"
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)
    for sub in (merge, stream):
        sub.add_argument(
            "--buckets", type=int, default=0, help="store the export in buckets by id"
        )
    models = [*_OUTCOMES, _ROUTING]
    train = command(_train, "raw", "folder", model=models)
    predict = command(_predict, "raw", "folder", "output", model=models)
    for sub in (train, predict):
        sub.add_argument(
            "--accounts", help="the customer accounts, for their support plans"
        )
    for sub in (backfill, merge, stream, train, predict):
        _add_limits_argument(sub)

    queries = available_queries()
    query = command(_query, "data", name=list(queries))
    query.add_argument("--output", help="also store the whole result here")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {get_query_summary(run)}" for name, run in queries.items()
    )
    return parser
