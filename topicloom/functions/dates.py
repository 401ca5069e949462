"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    regexp_extract,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def on_utc_date(timestamp: Column, day: date) -> Column:
    """Check whether a timestamp falls on a UTC date, using a range to allow Parquet predicate pushdown."""
    start = datetime.combine(day, time(), UTC)
    return (timestamp >= start) & (timestamp < start + timedelta(days=1))


def leading_year(text: Column | str) -> Column:
    """Return the leading four-digit year of a date string in any source format, or ``unknown``."""
    year = regexp_extract(text, "^[0-9]{4}", 0)
    return when(year != "", year).otherwise("unknown")
