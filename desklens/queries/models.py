"""Queries that train and apply a model in a single call.

Tickets whose ID ends in 0 or 5 are flagged as ``held_out`` and excluded from training, so
comparing their predictions with actual outcomes measures performance on unseen tickets.
"""

from pyspark.sql import DataFrame, SparkSession

from desklens.models import forecast, outcomes, routing, segments, topics
from desklens.queries.inputs import (
    ACCOUNTS,
    read_enriched_tickets,
    read_raw_tickets,
    table,
)


def breach_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ticket's SLA breach risk so that staff can prioritize high-risk tickets.

    Returns one row per ticket whose priority has an SLA. Uses only features known at creation
    time: customer, plan, category, priority and time of week.
    """
    model = outcomes.BreachRisk(table(spark, data_dir, ACCOUNTS))
    return model.fit_and_predict(read_raw_tickets(spark, data_dir))


def resolution_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ticket's resolution time to give customers an expected wait.

    Returns one row per ticket, including open tickets. Uses only features known at creation time.
    Tickets resolved before their creation date are excluded from training.
    """
    model = outcomes.ResolutionTime(table(spark, data_dir, ACCOUNTS))
    return model.fit_and_predict(read_raw_tickets(spark, data_dir))


def satisfaction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each resolved ticket's satisfaction score, to cover customers who left no rating.

    Returns one row per ticket with creation and resolution dates. Trains only on scores 1 to 5.
    """
    return outcomes.Satisfaction().fit_and_predict(read_raw_tickets(spark, data_dir))


def category_routing_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ticket's category, for routing and for imputing missing categories.

    Returns one row per ticket with a description, which is the model's only input.
    """
    tickets = read_raw_tickets(spark, data_dir)
    return routing.route_tickets(tickets, routing.fit_router(tickets))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by ticket volume, breach rate and satisfaction.

    Returns one row per customer. Segments are numbered from 0 in no particular order.
    """
    return segments.segment_customers(read_enriched_tickets(spark, data_dir))


def ticket_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily ticket volume per category two weeks ahead, for staffing.

    Also includes a backtest of the export's last two weeks, forecast from earlier data and
    returned alongside the actual counts.
    """
    return forecast.forecast_volume(read_raw_tickets(spark, data_dir))


def description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from ticket descriptions to find recurring issues worth a permanent fix.

    Topics are more granular than categories. Returns one row per topic with its name, top terms,
    main category, volume and breach rate. Unassigned tickets are grouped under a null ``topic``.
    """
    return topics.extract_topics(read_enriched_tickets(spark, data_dir))
