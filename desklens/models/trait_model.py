"""A generalised linear model over categorical ticket features, plus a per-customer effect.

Input rows have a ``customer_id``, string feature columns named ``trait_...`` and, for training, an
``outcome`` label. Features are categorical, so rows are first aggregated by feature combination.
This makes the cost of the iterative fit independent of the ticket count while using every ticket.

Frequent feature values are fitted jointly. Effects for rare values and customers are estimated from
the residuals and stored in lookup tables, so features may have any cardinality.
"""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    collect_set,
    concat,
    count,
    exp,
    explode,
    lit,
    size,
    substring_index,
    when,
    zeroifnull,
)

from desklens.functions.text import map_lookup
from desklens.operators.filters import filter_not_null
from desklens.operators.joins import lookup_join
from desklens.sources.parquet import write_table
from desklens.sources.sized import SizedFrame, materialize, measure_size

Family = Literal["gaussian", "binomial"]
Weights = dict[str, dict[str, float]]

_TABLES = ("value_effects", "customer_effects")
_FEATURE_PREFIX = "trait_"
_MISSING = "(missing)"
# Minimum share of tickets for a value to count as frequent, giving at most 200 per feature.
_MIN_COMMON_SHARE = 0.005
_L2_PENALTY = 1e-4
# Shrinkage priors: the total weight at which a rare value or customer keeps half its raw effect.
_VALUE_PRIOR_WEIGHT = 1.0
_CUSTOMER_PRIOR_WEIGHT = 6.0
# Caps the log-odds, which would be infinite for a constant label.
_MAX_LOG_ODDS = 10.0


def with_features(df: DataFrame, **features: Column) -> DataFrame:
    """Add string feature columns with the prefix the model expects. Null is its own category."""
    columns = {
        _FEATURE_PREFIX + name: column.cast("string")
        for name, column in features.items()
    }
    return df.withColumns(columns).fillna(_MISSING, list(columns))


@dataclass(frozen=True)
class TraitModel:
    """A fitted model. ``intercept`` is ``None`` if there were no labelled training rows.

    ``open_traits`` lists the features with rare values, whose effects are in ``value_effects``.
    """

    family: Family
    intercept: float | None
    weights: Weights
    open_traits: list[str]
    value_effects: SizedFrame
    customer_effects: SizedFrame

    @classmethod
    def fit(cls, df: DataFrame, family: Family) -> TraitModel:
        """Fit the model in two passes over the rows with a non-null ``outcome``."""
        training_df = filter_not_null(df, "outcome")
        aggregated = materialize(
            training_df.groupBy(_get_feature_columns(training_df)).agg(
                avg("outcome").alias("outcome"), count("*").alias("tickets")
            ),
            least=F.min("outcome"),
            greatest=F.max("outcome"),
            tickets=F.sum("tickets"),
        )
        intercept, weights = _fit_common_values(aggregated, family)
        predictor = _linear_predictor(intercept, weights)
        value_effects = materialize(
            _fit_value_effects(
                aggregated.frame.withColumn("linear", predictor), weights, family
            ),
            traits=collect_set(substring_index("term", "=", 1)),
        )
        rare_value_features = sorted(value_effects.metrics["traits"])
        scored_df = filter_not_null(training_df, "customer_id").withColumn(
            "linear", predictor
        )
        scored_df = _add_value_effects(scored_df, rare_value_features, value_effects)
        effect = _estimate_effect(family, lit(1), _CUSTOMER_PRIOR_WEIGHT)
        customer_effects = materialize(
            scored_df.groupBy("customer_id").agg(effect.alias("effect"))
        )
        return cls(
            family,
            intercept,
            weights,
            rare_value_features,
            value_effects,
            customer_effects,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Unseen feature values and customers have zero effect."""
        scored_df = df.withColumn(
            "linear", _linear_predictor(self.intercept, self.weights)
        )
        scored_df = _add_value_effects(scored_df, self.open_traits, self.value_effects)
        scored_df = _add_effect(scored_df, self.customer_effects, "customer_id", df)
        return scored_df.withColumn("prediction", _inverse_link(self.family)).drop(
            "linear"
        )

    def save(self, path: str) -> None:
        """Save the model to a directory, overwriting any existing model."""
        parameters = {
            name: value for name, value in vars(self).items() if name not in _TABLES
        }
        row_df = self.value_effects.frame.sparkSession.range(0, 1, numPartitions=1)
        for name in _TABLES:
            write_table(getattr(self, name).frame, f"{path}/{name}")
        write_table(
            row_df.select(lit(json.dumps(parameters)).alias("json")), f"{path}/traits"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TraitModel:
        """Load a model written by :meth:`save`."""
        parameters = json.loads(spark.read.parquet(f"{path}/traits").first()["json"])
        return cls(
            **parameters,
            **{n: measure_size(spark.read.parquet(f"{path}/{n}")) for n in _TABLES},
        )


def _get_feature_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.startswith(_FEATURE_PREFIX)]


def _feature_term(trait: str) -> Column:
    """Encode a feature column as a ``name=value`` string."""
    return concat(lit(f"{trait}="), trait)


def _fit_common_values(
    aggregated: SizedFrame, family: Family
) -> tuple[float | None, Weights]:
    """Fit the intercept and a weight for each frequent feature value."""
    min_outcome = aggregated.metrics["least"]
    max_outcome = aggregated.metrics["greatest"]
    if not aggregated.rows or (family == "gaussian" and min_outcome == max_outcome):
        return min_outcome, {}
    if family == "binomial" and (max_outcome == 0 or min_outcome == 1):
        return (_MAX_LOG_ODDS if min_outcome else -_MAX_LOG_ODDS), {}

    terms_df = aggregated.frame.withColumn(
        "terms", array(*map(_feature_term, _get_feature_columns(aggregated.frame)))
    )
    counts_df = (
        terms_df.withColumn("term", explode("terms"))
        .groupBy("term")
        .agg(F.sum("tickets"))
    )
    frequent_df = counts_df.where(
        col("sum(tickets)") >= _MIN_COMMON_SHARE * aggregated.metrics["tickets"]
    )
    vocabulary = sorted(row.term for row in frequent_df.collect())
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "terms", "features")
    regression = GeneralizedLinearRegression(
        family=family,
        labelCol="outcome",
        weightCol="tickets",
        regParam=_L2_PENALTY,
        tol=1e-3,
    )
    model = regression.fit(vectorizer.transform(terms_df))
    weights: Weights = defaultdict(dict)
    for term, weight in zip(vocabulary, model.coefficients.toArray(), strict=True):
        feature, _, value = term.partition("=")
        weights[feature][value] = float(weight)
    return model.intercept, dict(weights)


def _linear_predictor(intercept: float | None, weights: Weights) -> Column:
    """Build the linear predictor as a column expression, so scoring needs no feature vectors."""
    terms = (
        map_lookup(col(feature), weights[feature], "double")
        for feature in sorted(weights)
    )
    return sum(map(zeroifnull, terms), lit(intercept).cast("double"))


def _fit_value_effects(
    aggregated_df: DataFrame, weights: Weights, family: Family
) -> DataFrame:
    """Estimate the ``effect`` of each rare ``term``, splitting it among co-occurring rare values."""
    rare_terms = [
        when(
            map_lookup(col(feature), weights.get(feature, {}), "double").isNull(),
            _feature_term(feature),
        )
        for feature in _get_feature_columns(aggregated_df)
    ]
    ticket_count = col("tickets")
    avg_rare_terms = F.sum(ticket_count * size("rare")) / F.sum(ticket_count)
    return (
        aggregated_df.withColumn("rare", array_compact(array(*rare_terms)))
        .withColumn("term", explode("rare"))
        .groupBy("term")
        .agg(
            (
                _estimate_effect(family, ticket_count, _VALUE_PRIOR_WEIGHT)
                / avg_rare_terms
            ).alias("effect")
        )
    )


def _add_value_effects(
    df: DataFrame, features: list[str], value_effects: SizedFrame
) -> DataFrame:
    """Add the rare-value effects of the given features to the ``linear`` predictor."""
    scored_df = df
    for feature in features:
        terms_df, unjoined_df = (
            frame.withColumn("term", _feature_term(feature))
            for frame in (scored_df, df)
        )
        scored_df = _add_effect(terms_df, value_effects, "term", unjoined_df).drop(
            "term"
        )
    return scored_df


def _add_effect(
    scored_df: DataFrame, effects: SizedFrame, join_key: str, unjoined_df: DataFrame
) -> DataFrame:
    joined_df = lookup_join(scored_df, effects, [join_key], "left", sampled=unjoined_df)
    return joined_df.withColumn("linear", col("linear") + zeroifnull("effect")).drop(
        "effect"
    )


def _estimate_effect(
    family: Family, ticket_count: Column, prior_weight: float
) -> Column:
    """Estimate a group's offset from ``linear`` with one Newton step, shrunk toward zero."""
    expected = _inverse_link(family)
    variance = expected * (1 - expected) if family == "binomial" else lit(1.0)
    residual_sum = F.sum(ticket_count * (col("outcome") - expected))
    return residual_sum / (F.sum(ticket_count * variance) + prior_weight)


def _inverse_link(family: Family) -> Column:
    predictor = col("linear")
    return 1 / (1 + exp(-predictor)) if family == "binomial" else predictor
