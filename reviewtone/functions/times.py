"""Calendar periods in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, unix_seconds

_SECONDS_PER_DAY = 24 * 60 * 60


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(utc_date(timestamp), "month")


def quarter_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's quarter."""
    return trunc(utc_date(timestamp), "quarter")
