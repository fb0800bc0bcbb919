"""Daily ticket volume forecasting."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from desklens.functions import clock
from desklens.operators.filters import deduplicate_tickets, filter_not_null
from desklens.operators.joins import join_null_safe
from desklens.sources.sized import materialize

# Volume above this multiple of the mean is treated as an outage spike and capped before fitting.
_OUTAGE_FACTOR = 1.5
# Longer gaps with no tickets in any category are treated as missing data, not zero demand.
_MAX_GAP_DAYS = 28


def forecast_volume(
    tickets: DataFrame, horizon: int = 14, half_life_days: int = 364
) -> DataFrame:
    """Forecast daily ticket counts per category for the next ``horizon`` days, with a backtest.

    The forecast is the category's level times the overall weekday seasonality and linear trend.
    It is fitted on the full history, with weights that halve every ``half_life_days``. The
    backtest covers the last ``horizon`` days and is fitted only on earlier data.
    """
    day = unix_date(clock.utc_date("creation_date")).alias("day")
    deduped = deduplicate_tickets(
        filter_not_null(tickets, "creation_date"), "issue_category", day
    )
    daily_counts = materialize(
        deduped.groupBy("issue_category", "day").agg(count("*").alias("actual")),
        last=zeroifnull(F.max("day")),
    )
    last_day = daily_counts.metrics["last"]
    covered_day = explode(sequence("day", col("day") + _MAX_GAP_DAYS))
    recorded_days = (
        daily_counts.frame.select("day").distinct().select(covered_day.alias("day"))
    )
    output_days = sequence(lit(last_day - horizon + 1), lit(last_day + horizon))
    # The number of distinct days is bounded by the date range, so they fit in a single array.
    calendar = (
        daily_counts.frame.select("issue_category")
        .distinct()
        .withColumn("days", recorded_days.agg(collect_set("day")).scalar())
        .select(
            "issue_category", explode(array_union("days", output_days)).alias("day")
        )
        .join(recorded_days.distinct().withColumn("recorded", lit(True)), "day", "left")
    )
    is_observed = col("recorded") & (col("ahead") <= 0)
    grid = (
        join_null_safe(calendar, daily_counts.frame, ["issue_category", "day"], "left")
        .fillna(0, "actual")
        .withColumn("cutoff", explode(lit([last_day - horizon, last_day])))
        .withColumn("ahead", col("day") - col("cutoff"))
        .withColumn(
            "weight", when(is_observed, F.pow(2, col("ahead") / half_life_days))
        )
    )
    is_backtest = col("cutoff") < last_day
    return (
        _extrapolate(grid)
        .where(col("ahead").between(1, horizon))
        .select(
            "issue_category",
            date_from_unix_date("day").alias("day"),
            is_backtest.alias("backtest"),
            when(is_backtest, col("actual")).alias("actual"),
            "forecast",
        )
    )


def _extrapolate(grid: DataFrame) -> DataFrame:
    """Add a ``forecast`` to a category-by-day grid, fitted on rows with a non-null ``weight``."""
    weekday = pmod("day", 7)
    by_cutoff = Window.partitionBy("cutoff")
    by_weekday = Window.partitionBy("cutoff", weekday)
    by_category = Window.partitionBy("cutoff", "issue_category")
    by_category_weekday = Window.partitionBy("cutoff", "issue_category", weekday)

    weight = col("weight")
    days_ahead = col("ahead")
    mean_volume = col("usual")
    volume, level = col("volume"), col("steady")

    def weighted_mean(value: Column, window: WindowSpec) -> Column:
        return try_divide(
            F.sum(weight * value).over(window), F.sum(weight).over(window)
        )

    volume_cap = _OUTAGE_FACTOR * mean_volume + 3 * sqrt(mean_volume)
    capped = grid.withColumn("usual", weighted_mean(col("actual"), by_category_weekday))
    capped = capped.withColumn("volume", least("actual", volume_cap))

    seasonality = coalesce(
        try_divide(weighted_mean(volume, by_weekday), weighted_mean(volume, by_cutoff)),
        lit(1.0),
    )
    baseline = capped.withColumn(
        "steady", weighted_mean(volume, by_category) * seasonality
    )

    # Weighted least squares for: volume = level * (1 + growth * days from the history's midpoint).
    midpoint = try_divide(
        weighted_mean(level * days_ahead, by_cutoff), weighted_mean(level, by_cutoff)
    )
    offset = col("offset")
    growth = try_divide(
        weighted_mean((volume - level) * offset, by_cutoff),
        weighted_mean(level * offset * offset, by_cutoff),
    )
    forecast = col("steady") * (1 + zeroifnull(growth * offset))
    centred = baseline.withColumn("offset", days_ahead - midpoint)
    return centred.withColumn("forecast", greatest(forecast, lit(0.0)))
