"""Customer segmentation with k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    var_pop,
    zeroifnull,
)

from desklens.operators.enrich import customer_metrics
from desklens.operators.filters import filter_has_customer
from desklens.sources.sized import materialize


def segment_customers(
    enriched: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each customer a k-means ``segment`` based on volume, breach rate and satisfaction.

    Features are standardized to z-scores. Volume is log-transformed so that one very large
    customer does not get its own segment. Missing satisfaction scores are imputed with the mean.
    """
    features = {
        "breaches": col("breach_share"),
        "satisfaction": col("avg_satisfaction"),
        "volume": log("total_tickets"),
    }
    customers = materialize(
        customer_metrics(filter_has_customer(enriched)).select(
            "customer_id",
            "total_tickets",
            (col("sla_breaches") / col("total_tickets")).alias("breach_share"),
            "avg_satisfaction",
        ),
        **{name: _mean_and_stddev(feature) for name, feature in features.items()},
    )
    z_scores = [
        zeroifnull((features[name] - mean) / stddev)
        for name, (mean, stddev) in customers.metrics.items()
        if stddev
    ]
    if not z_scores:
        return customers.frame.withColumn("segment", lit(0))
    scaled = customers.frame.withColumn("features", array(*z_scores))
    model = KMeans(
        k=num_segments, seed=seed, tol=0.01, maxIter=50, predictionCol="segment"
    ).fit(scaled)
    return model.transform(scaled).drop("features")


def _mean_and_stddev(feature: Column) -> Column:
    # Nulls are imputed with the mean, so they add to the count but not to the squared deviations.
    stddev = sqrt(try_divide(var_pop(feature) * count(feature), count("*")))
    return struct(avg(feature).alias("mean"), stddev.alias("deviation"))
