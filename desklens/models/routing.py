"""Naive Bayes classifier that predicts the issue category from a ticket's description.

The model is stored as two tables and applied with joins, so it scales to any number of words and
categories. Weights are quantized to integers so that scores do not depend on summation order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    explode,
    explode_outer,
    log,
    max_by,
    struct,
    when,
)

from desklens.functions import text
from desklens.models.holdout import held_out
from desklens.operators.filters import filter_not_null
from desklens.operators.joins import is_skewed, lookup_join, spread
from desklens.operators.ranking import sort_prefix
from desklens.sources.parquet import write_table
from desklens.sources.sized import SizedFrame, materialize, measure_size

# Minimum share of a word's tickets that a category needs for the word to count toward it. This
# way, rare labels are predicted from distinctive words, not common ones that co-occur by chance.
_MIN_SHARE = 0.01
_UNITS_PER_NAT = 10_000


@dataclass(frozen=True)
class Router:
    """Fitted model with a log ``prior`` per category and a ``weight`` per word-category pair."""

    priors: SizedFrame
    evidence: SizedFrame

    def save(self, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        write_table(self.priors.frame, f"{path}/priors")
        write_table(self.evidence.frame, f"{path}/evidence")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Router:
        """Load a model written by :meth:`save`."""
        return cls(
            *(
                measure_size(spark.read.parquet(f"{path}/{n}"))
                for n in ("priors", "evidence")
            )
        )


def fit_router(tickets: DataFrame) -> Router:
    """Fit the classifier on the labelled tickets outside the holdout set."""
    labelled = filter_not_null(tickets, "issue_category", "description").where(
        ~held_out()
    )
    examples = labelled.select("ticket_id", "issue_category", "description")
    # Append a null sentinel word to count both words and tickets per category in a single pass.
    word = explode(array_append(_distinct_words(), None)).alias("word")
    counts = materialize(
        _deduplicate_and_repartition(examples, DataFrame.distinct, examples.count())
        .select(col("issue_category").alias("category"), word)
        .groupBy("category", "word")
        .count(),
        tickets=F.sum(when(col("word").isNull(), col("count"))),
    )
    count = col("count")
    share = col("share")
    doc_freq = col("uses")
    category_counts = counts.frame.where(col("word").isNull())
    shares = materialize(
        category_counts.select(
            "category", (count / counts.metrics["tickets"]).alias("share")
        )
    )
    word_counts = counts.view(
        lambda df: df.groupBy("word").agg(F.sum(count).alias("uses"))
    )
    pair_counts = lookup_join(
        filter_not_null(counts.frame, "word"), word_counts, ["word"], row_counts="uses"
    )

    # Lift is P(category | word) / P(category), smoothed toward the prior with a pseudocount of 1.
    lift = (count + share) / (doc_freq + 1) / share
    word_weights = (
        lookup_join(
            pair_counts.where(count >= _MIN_SHARE * doc_freq), shares, ["category"]
        )
        .select("word", "category", _quantize_log_ratio(lift).alias("weight"))
        .where(col("weight") > 0)
    )
    return Router(
        shares.select("category", _quantize_log_ratio(share).alias("prior")),
        materialize(word_weights),
    )


def route_tickets(tickets: DataFrame, router: Router) -> DataFrame:
    """Return the ``predicted_category`` for each ticket that has a description.

    Picks the highest-scoring category with a matching word, falling back to the most frequent one.
    """
    keys = ["ticket_id", "issue_category"]
    documents = filter_not_null(tickets, "description").select(*keys, "description")
    # Tasks hold one score per ticket and category, and _MIN_SHARE caps the categories per word.
    estimated_rows = documents.count() * (
        1 + min(router.priors.rows, round(1 / _MIN_SHARE))
    )

    def explode_words(df: DataFrame) -> DataFrame:
        return df.select(*keys, explode_outer(_distinct_words()).alias("word"))

    def join_model_table(
        df: DataFrame, table: SizedFrame, key: str, sampled: DataFrame
    ) -> DataFrame:
        joined = lookup_join(df, table, [key], "left", sampled=sampled)
        return (
            joined
            if table.fits_broadcast
            else spread(joined, ["ticket_id"], estimated_rows)
        )

    # Both aggregations reuse the deduplication shuffle, unless the model is too large to broadcast.
    deduped = _deduplicate_and_repartition(
        documents, lambda df: df.dropDuplicates(["ticket_id"]), estimated_rows
    )
    weighted_words = join_model_table(
        explode_words(deduped),
        router.evidence,
        "word",
        sampled=explode_words(documents),
    )
    scores = weighted_words.groupBy(*keys, "category").agg(
        F.sum("weight").alias("weight")
    )
    best_category = max_by("category", struct(col("weight") + col("prior"), "category"))
    most_frequent = router.priors.frame.agg(
        max_by("category", struct("prior", "category"))
    )
    return (
        join_model_table(scores, router.priors, "category", sampled=scores)
        .groupBy(sort_prefix(["ticket_id"]), *keys)
        .agg(best_category.alias("best"))
        .select(
            "ticket_id",
            held_out().alias("held_out"),
            "issue_category",
            coalesce("best", most_frequent.scalar()).alias("predicted_category"),
        )
    )


def _deduplicate_and_repartition(
    df: DataFrame, deduplicate: Callable[[DataFrame], DataFrame], estimated_rows: int
) -> DataFrame:
    """Deduplicate rows and repartition by ticket ID with :func:`~desklens.operators.joins.spread`.

    If ``ticket_id`` is skewed, duplicates are dropped first to avoid an oversized partition.
    """
    if is_skewed(df, ["ticket_id"]):
        return spread(deduplicate(df), ["ticket_id"], estimated_rows)
    return deduplicate(spread(df, ["ticket_id"], estimated_rows))


def _distinct_words() -> Column:
    return array_distinct(text.tokenize("description"))


def _quantize_log_ratio(ratio: Column) -> Column:
    return F.round(log(ratio) * _UNITS_PER_NAT).cast("long")
