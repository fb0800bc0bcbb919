"""Ticket outcome models: SLA breach risk, resolution time and satisfaction score.

Holdout tickets are excluded from training, so their predictions can be used for evaluation.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    when,
)

from desklens.functions import clock, sla
from desklens.models.holdout import held_out
from desklens.models.trait_model import Family, TraitModel, with_features
from desklens.operators.accounts import with_support_plan
from desklens.operators.filters import (
    deduplicate_tickets,
    filter_resolved,
    filter_by_priority,
)
from desklens.schema import MAX_SCORE, MIN_SCORE
from desklens.sources.sized import materialize

_LABELS = ("issue_category", "priority")


class Outcome(ABC):
    """Base class for the prediction targets of a :class:`TraitModel`.

    ``columns`` holds the output column names for the actual and predicted values.
    """

    columns: tuple[str, str]
    family: Family = "gaussian"

    def fit(self, tickets: DataFrame) -> TraitModel:
        """Fit a model on the tickets outside the holdout set."""
        return self._fit(materialize(self._examples(tickets)).frame)

    def predict(self, tickets: DataFrame, model: TraitModel) -> DataFrame:
        """Return one row per ticket with its actual outcome so far and its predicted outcome."""
        return self._predict(self._examples(tickets), model)

    def fit_and_predict(self, tickets: DataFrame) -> DataFrame:
        """Run :meth:`fit` and :meth:`predict` on the same tickets, computing features only once."""
        examples = materialize(self._examples(tickets)).frame
        return self._predict(examples, self._fit(examples))

    @abstractmethod
    def _examples(self, tickets: DataFrame) -> DataFrame:
        """Return one row per ticket with its IDs, features and ``actual`` outcome."""

    @abstractmethod
    def _to_learn(self, actual: Column) -> Column:
        """Convert the outcome to a training label, or to null to exclude the row from training."""

    @abstractmethod
    def _from_learned(self, prediction: Column) -> Column:
        """Convert a model prediction back to the units and range of the outcome."""

    def _fit(self, examples: DataFrame) -> TraitModel:
        outcome = self._to_learn(col("actual")).cast("double")
        training = examples.where(~held_out()).withColumn("outcome", outcome)
        return TraitModel.fit(training, self.family)

    def _predict(self, examples: DataFrame, model: TraitModel) -> DataFrame:
        predicted = self._from_learned(col("prediction"))
        scored = model.predict(examples).select(
            "ticket_id", held_out(), "actual", predicted
        )
        return scored.toDF("ticket_id", "held_out", *self.columns)


class BreachRisk(Outcome):
    """Predicts the breach ``risk`` of tickets under an SLA, using features known at creation."""

    columns = ("breached", "risk")
    family = "binomial"

    def __init__(self, accounts: DataFrame, limits: sla.Limits = sla.SLA_LIMITS):
        self._accounts = accounts
        self._limits = limits

    def _examples(self, tickets: DataFrame) -> DataFrame:
        breached = sla.sla_status(sla.resolution_hours(), self._limits) == sla.BREACHED
        return _build_examples_at_creation(
            filter_by_priority(tickets, self._limits), self._accounts, breached
        )

    def _to_learn(self, actual: Column) -> Column:
        return actual

    def _from_learned(self, prediction: Column) -> Column:
        return coalesce(prediction, lit(0.5))


class ResolutionTime(Outcome):
    """Predicts resolution time (``predicted_hours``), using features known at creation.

    The model is fitted on log-transformed hours, so it predicts the typical time rather than a
    mean dominated by a few outliers.
    """

    columns = ("resolution_time_hours", "predicted_hours")

    def __init__(self, accounts: DataFrame):
        self._accounts = accounts

    def _examples(self, tickets: DataFrame) -> DataFrame:
        return _build_examples_at_creation(
            tickets, self._accounts, sla.resolution_hours()
        )

    def _to_learn(self, actual: Column) -> Column:
        return when(actual >= 0, log1p(actual))

    def _from_learned(self, prediction: Column) -> Column:
        return when(prediction < 0, 0.0).otherwise(expm1(prediction))


class Satisfaction(Outcome):
    """Predicts satisfaction (``predicted_score``) for resolved tickets, including unrated ones."""

    columns = ("satisfaction_score", "predicted_score")

    def __init__(self, limits: sla.Limits = sla.SLA_LIMITS):
        self._limits = limits

    def _examples(self, tickets: DataFrame) -> DataFrame:
        hours = col("hours")
        score = col("satisfaction_score").alias("actual")
        resolved = filter_resolved(tickets).withColumn("hours", sla.resolution_hours())
        return with_features(
            deduplicate_tickets(resolved, "customer_id", *_LABELS, hours, score),
            category=col("issue_category"),
            priority=col("priority"),
            sla=sla.sla_status(hours, self._limits),
            delay=floor(log2(1 + greatest(hours, lit(0))) * 2),
        ).drop(*_LABELS, "hours")

    def _to_learn(self, actual: Column) -> Column:
        return when(actual.between(MIN_SCORE, MAX_SCORE), actual)

    def _from_learned(self, prediction: Column) -> Column:
        return (
            when(prediction < MIN_SCORE, MIN_SCORE)
            .when(prediction > MAX_SCORE, MAX_SCORE)
            .otherwise(prediction)
        )


def _build_examples_at_creation(
    tickets: DataFrame, accounts: DataFrame, actual: Column
) -> DataFrame:
    """Build examples using only the features available at ticket creation."""
    deduped = deduplicate_tickets(
        tickets, "customer_id", *_LABELS, "creation_date", actual.alias("actual")
    )
    return with_features(
        with_support_plan(deduped, accounts, raw=tickets),
        category=col("issue_category"),
        priority=col("priority"),
        plan=col("support_plan"),
        weekday=clock.utc_weekday("creation_date"),
        quarter_of_day=floor(clock.utc_hour("creation_date") / 6),
    ).drop(*_LABELS, "creation_date", "support_plan")
