"""Customer satisfaction in relation to resolution time and SLA breaches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from desklens.functions import measures, sla
from desklens.operators.filters import filter_rated, filter_resolved
from desklens.operators.totals import summarize
from desklens.schema import MAX_SCORE, MIN_SCORE

MIN_SATISFIED_SCORE = 4


def satisfaction_and_breaches_by_category(enriched: DataFrame) -> DataFrame:
    """Compute mean satisfaction and two SLA breach metrics per category.

    ``category_breaches`` counts the breached tickets in the category. ``customer_breach_sum``
    sums each customer's breaches across all categories, once per ticket in this category. It
    measures how affected the category's customers are by breaches, and is not a ticket count.
    """
    customer_breaches = F.sum("breaches").over(Window.partitionBy("customer_id"))
    return (
        summarize(enriched, "customer_id", "issue_category")
        .withColumn("burden", col("tickets") * customer_breaches)
        .groupBy("issue_category")
        .agg(F.sum("burden").alias("customer_breach_sum"), *measures.sum_totals())
        .select(
            "issue_category",
            measures.avg_satisfaction().alias("avg_satisfaction"),
            "customer_breach_sum",
            col("breaches").alias("category_breaches"),
        )
    )


def satisfaction_by_sla_status(enriched: DataFrame) -> DataFrame:
    """Compute the score distribution and satisfaction rate per category and SLA status."""
    score = col("satisfaction_score")
    satisfied_count = count_if(score.between(MIN_SATISFIED_SCORE, MAX_SCORE))
    valid_count = count_if(score.between(MIN_SCORE, MAX_SCORE))
    return enriched.groupBy("issue_category", "sla_status").agg(
        count("*").alias("tickets"),
        *(
            count_if(score == n).alias(f"score_{n}")
            for n in range(MIN_SCORE, MAX_SCORE + 1)
        ),
        measures.percent(satisfied_count, valid_count).alias("satisfied_pct"),
    )


def satisfaction_delay_fit(tickets: DataFrame) -> DataFrame:
    """Compute the least-squares fit and correlation of score on resolution hours per category."""
    hours = sla.resolution_hours()
    score = col("satisfaction_score")
    # Compare min and max to detect constant values; variance is subject to floating-point error.
    hours_vary = F.min(hours) < F.max(hours)
    scores_vary = F.min(score) < F.max(score)
    covariance = when(scores_vary, covar_pop(hours, score)).otherwise(0.0)
    slope = when(hours_vary, try_divide(covariance, var_pop(hours)))
    correlation = try_divide(covariance, sqrt(var_pop(hours) * var_pop(score)))
    return (
        filter_rated(filter_resolved(tickets))
        .groupBy("issue_category")
        .agg(
            count("*").alias("rated_tickets"),
            slope.alias("slope"),
            (avg(score) - slope * avg(hours)).alias("intercept"),
            when(hours_vary & scores_vary, correlation).alias("correlation"),
        )
    )
