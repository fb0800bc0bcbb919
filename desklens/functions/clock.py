"""Column expressions for durations and calendar fields.

Calendar fields use epoch arithmetic, so they are in UTC regardless of the session time zone.
"""

from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    dayofweek,
    expr,
    floor,
    from_utc_timestamp,
    greatest,
    least,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND
FIRST_MONDAY_EPOCH_SECONDS = (
    4 * SECONDS_PER_DAY
)  # 1970-01-05, in seconds since the epoch

_SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
_WORKDAYS_PER_WEEK = 5

# IANA zone names that the JVM supports only under a different name.
_JVM_ZONE_NAMES = {"ROC": "Asia/Taipei", "Factory": "UTC"}


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start``, truncating each to whole seconds first."""
    return unix_seconds(end) - unix_seconds(start)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def elapsed_whole_hours(start: Column | str, end: Column | str) -> Column:
    """Return the exact duration from ``start`` to ``end``, truncated toward zero to whole hours."""
    return call_function("div", elapsed_micros(start, end), lit(MICROS_PER_HOUR))


def add_hours(timestamp: Column | str, hours: Column) -> Column:
    """Add the given number of elapsed hours to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + hours * MICROS_PER_HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the UTC week."""
    return trunc(utc_date(timestamp), "week")


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (pmod(unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )


def utc_weekday(timestamp: Column | str) -> Column:
    """Return the UTC day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return dayofweek(utc_date(timestamp))


def utc_hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    epoch_hour = floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)
    return timestamp_seconds(epoch_hour * SECONDS_PER_HOUR)


def zone_or_utc(column_name: str) -> Column:
    """Return the column's value if it exactly matches an IANA zone name, otherwise ``UTC``."""
    return expr(f"if(`{column_name}` in ({iana_zones_sql()}), `{column_name}`, 'UTC')")


def to_local_time(timestamp: Column | str, zone: Column) -> Column:
    """Shift a timestamp so that its UTC fields show the local time in an IANA zone."""
    jvm_aliases = [when(zone == name, alias) for name, alias in _JVM_ZONE_NAMES.items()]
    return from_utc_timestamp(timestamp, coalesce(*jvm_aliases, zone))


def cumulative_business_seconds(
    local_time: Column | str, open_hour: int, close_hour: int
) -> Column:
    """Return cumulative business seconds: ``open_hour`` to ``close_hour``, Monday to Friday.

    Subtract two values to get the business time between them, however far apart they are.
    """
    workday_seconds = (close_hour - open_hour) * SECONDS_PER_HOUR
    seconds = unix_seconds(local_time) - FIRST_MONDAY_EPOCH_SECONDS
    weeks = floor(seconds / _SECONDS_PER_WEEK)
    days = floor(pmod(seconds, _SECONDS_PER_WEEK) / SECONDS_PER_DAY)
    seconds_since_open = pmod(seconds, SECONDS_PER_DAY) - open_hour * SECONDS_PER_HOUR
    seconds_today = least(greatest(seconds_since_open, lit(0)), lit(workday_seconds))
    seconds_this_week = least(
        days * workday_seconds + seconds_today,
        lit(_WORKDAYS_PER_WEEK * workday_seconds),
    )
    return weeks * (_WORKDAYS_PER_WEEK * workday_seconds) + seconds_this_week


@cache
def iana_zones_sql() -> str:
    """Return the IANA zone names as a SQL list, without engine-specific ids such as ``PST``."""
    # Some systems include a "localtime" link to the host's time zone among the zone files.
    return ", ".join(
        f"'{name}'" for name in sorted(available_timezones() - {"localtime"})
    )
