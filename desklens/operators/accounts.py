"""Ticket enrichment with account attributes.

If ``tickets`` is the result of a shuffle, also pass the pre-shuffle tickets as ``raw``. Skewed
customer keys are then detected on ``raw``, so the shuffle runs only once.
"""

from pyspark.sql import DataFrame

from desklens.functions import clock
from desklens.operators.joins import lookup_join
from desklens.sources.sized import measure_size


def with_support_plan(
    tickets: DataFrame, accounts: DataFrame, raw: DataFrame | None = None
) -> DataFrame:
    """Add the customer's ``support_plan`` to each row, or null if no account matches."""
    plans = measure_size(accounts.select("customer_id", "support_plan"))
    return lookup_join(tickets, plans, ["customer_id"], "left", sampled=raw)


def with_time_zone(
    tickets: DataFrame, accounts: DataFrame, raw: DataFrame | None = None
) -> DataFrame:
    """Add the customer's ``time_zone`` to each row, defaulting to ``UTC`` if missing or invalid."""
    zone = clock.zone_or_utc("time_zone").alias("time_zone")
    zones = measure_size(accounts.select("customer_id", zone))
    return lookup_join(tickets, zones, ["customer_id"], "left", sampled=raw).fillna(
        {"time_zone": "UTC"}
    )
