"""Date and timestamp conversions that use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    month,
    timestamp_add,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_text(instant: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(instant), epoch).cast("string")


def date_sk(date: Column | str) -> Column:
    """Compute the ``yyyyMMdd`` surrogate key, so facts avoid a join to the date dimension."""
    return (year(date) * 10_000 + month(date) * 100 + dayofmonth(date)).cast("long")
