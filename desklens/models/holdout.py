"""Train/test split and evaluation metrics on the holdout set."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, stddev_pop, substring


def held_out() -> Column:
    """Return whether a ticket is in the holdout set, a deterministic 20% split by ticket ID."""
    return substring("ticket_id", -1, 1).isin("0", "5")


def evaluate_regression(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute regression error metrics on the labelled holdout tickets.

    ``rms_error_of_mean`` is the baseline: the RMSE of always predicting the mean label.
    """
    label = col(label_col).cast("double")
    error = col(prediction_col) - label
    return predictions.where(held_out() & label.isNotNull()).agg(
        count("*").alias("tickets"),
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mean_absolute_error"),
        sqrt(avg(error * error)).alias("rms_error"),
        stddev_pop(label).alias("rms_error_of_mean"),
    )


def evaluate_accuracy(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute classification accuracy on the labelled holdout tickets."""
    is_correct = col(label_col).eqNullSafe(col(prediction_col)).cast("int")
    holdout = predictions.where(held_out() & col(label_col).isNotNull())
    return holdout.agg(count("*").alias("tickets"), avg(is_correct).alias("accuracy"))
