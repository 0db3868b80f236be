"""Date arithmetic that is independent of the session time zone."""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    regexp_extract,
    unix_seconds,
)

from sparestock.functions import as_column

# Sentinel earlier than any business date. ``date.min`` cannot be passed to Spark.
MIN_DATE = date(1900, 1, 1)

SECONDS_PER_DAY = 86_400
ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def is_on_utc_days(timestamp: str, days: Sequence[date]) -> Column:
    """Check if a timestamp's UTC date is in ``days``, with a lower bound for predicate pushdown."""
    start = datetime.combine(min(days, default=MIN_DATE), time(), timezone.utc)
    return (col(timestamp) >= start) & utc_date(timestamp).isin(list(days))


def written_date(text: Column | str) -> Column:
    """Return the date part of an ISO timestamp string, ignoring its time zone; null if invalid."""
    return regexp_extract(text, ISO_DATE, 0).try_cast("date")


def month_index(day: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(day) * 12 + F.month(day)


def shift_months(day: date, months: int) -> date:
    """Add months to a Python date, clamping to the end of the month like ``add_months``."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


def month_start(day: date, months: int = 0) -> date:
    """Return the first day of a Python date's month, optionally offset by ``months``."""
    return shift_months(day.replace(day=1), months)


def in_period(day: Column | str, start: date, end: date) -> Column:
    """Check if a date is in the half-open interval ``[start, end)``."""
    day = as_column(day)
    return (day >= start) & (day < end)
