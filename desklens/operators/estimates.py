"""Low-cost approximate aggregations based on sketches and sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    sha2,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from desklens.functions import clock, measures, sla
from desklens.operators.filters import (
    filter_finished,
    deduplicate_tickets,
    filter_not_null,
    filter_resolved,
    filter_has_customer,
)
from desklens.operators.joins import join_null_safe
from desklens.operators.ranking import top_n_per_group
from desklens.operators.totals import summarize

_HLL_LOG2_BUCKETS = 15  # standard error of 0.6%
_PERCENTILE_ACCURACY = 1000  # relative rank error of at most 0.1%
_SKETCH_MERGE_GROUPS = 256


def active_customers(tickets: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct customers per day and over the trailing days from daily HLL sketches."""
    daily = (
        filter_not_null(tickets, "customer_id", "creation_date")
        .groupBy(clock.utc_date("creation_date").alias("day"))
        .agg(
            count("*").alias("tickets"),
            # Hash the id first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("customer_id"), _HLL_LOG2_BUCKETS).alias("sketch"),
        )
    )
    is_same_day = col("age") == 0
    return (
        daily.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("day", col("age")).alias("day"))
        .agg(
            F.max(when(is_same_day, col("tickets"))).alias("tickets"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "customers_1d"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(f"customers_{days}d"),
        )
        .where(col("tickets").isNotNull())
    )


def resolution_percentiles(
    tickets: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of resolution hours per category and priority in a single scan."""
    quantiles = [pct / 100 for pct in percentiles]
    estimates = percentile_approx(
        sla.resolution_hours(), quantiles, _PERCENTILE_ACCURACY
    )
    return (
        filter_resolved(tickets)
        .groupBy("issue_category", "priority")
        .agg(
            count("*").alias("resolved_tickets"),
            *(
                estimates[index].alias(f"p{pct}_hours")
                for index, pct in enumerate(percentiles)
            ),
        )
    )


def heavy_hitter_customers(tickets: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find customers with at least ``min_share`` of all tickets using frequent-items sketches.

    There are no false negatives, no customer below half the threshold is reported, and the count
    error is under a quarter of the threshold. Only sketches are shuffled, not customer rows.
    """
    # A sketch that tracks m items has an error below 3.5 / m of the total row count.
    max_items = lit(round(20 / min_share))
    top_k = lit(round(2 / min_share))
    partial_sketches = (
        filter_has_customer(tickets)
        .withColumn("merger", spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("merger")
        .agg(
            count("*").alias("tickets"),
            call_function("approx_top_k_accumulate", "customer_id", max_items).alias(
                "sketch"
            ),
        )
    )
    # Without a grouping key, a task with no input would emit a sketch that Spark cannot read.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("tickets").alias("all_tickets"),
        call_function("approx_top_k_combine", "sketch", max_items).alias("sketch"),
    )
    top_items = inline(call_function("approx_top_k_estimate", "sketch", top_k))
    estimates = merged.select(
        top_items.alias("customer_id", "estimated_tickets"), "all_tickets"
    )
    return estimates.where(
        col("estimated_tickets") >= 0.75 * min_share * col("all_tickets")
    )


def dashboard_preview(
    enriched: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate ticket count and breach rate by sampling. ``margin`` is five standard errors."""
    sample_size = col("tickets")
    # A percentage estimated from n sampled rows has a standard error of at most 50 / sqrt(n).
    margin = try_divide(lit(5 * 50.0), sqrt(sample_size))
    return summarize(enriched.sample(fraction, seed)).select(
        sample_size.alias("sample_rows"),
        F.round(sample_size / fraction).cast("long").alias("estimated_tickets"),
        measures.breach_rate().alias("breach_rate"),
        margin.alias("margin"),
    )


def review_sample(
    tickets: DataFrame, per_stratum: int = 20, salt: str = "review"
) -> DataFrame:
    """Return a deterministic sample of finished tickets, stratified by category and priority.

    Selects the tickets with the smallest SHA-256 of ``<salt>:<ticket_id>``, so an auditor can
    reproduce the sample with any tool. The sampling weights sum to the number of finished tickets.
    """
    keys = ["issue_category", "priority"]
    population = deduplicate_tickets(filter_finished(tickets), *keys)
    hashed = population.withColumn(
        "lot", sha2(concat(lit(f"{salt}:"), "ticket_id"), 256)
    )
    sizes = population.groupBy(*keys).agg(count("*").alias("stratum_tickets"))
    weight = col("stratum_tickets") / least("stratum_tickets", lit(per_stratum))
    return join_null_safe(
        top_n_per_group(hashed, keys, ["lot"], per_stratum), sizes, keys
    ).select("ticket_id", *keys, "stratum_tickets", weight.alias("weight"))
