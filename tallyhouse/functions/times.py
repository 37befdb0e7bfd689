"""Date and time arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``timestamp_diff`` and ``lit(datetime)`` all convert through the session time zone
and shift around DST transitions. These helpers are independent of the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp(value: datetime | date) -> Column:
    """Return a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return fractional seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (_column(end) - _column(start)).cast("decimal(20,6)").cast("double")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end) / SECONDS_PER_HOUR


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return fractional days from ``start`` to ``end``."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def epoch_hour(column: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return F.unix_date(F.to_date(column)).cast("bigint") * 24 + F.hour(column)


def week_start(column: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(F.to_date(column), "week")


def month_start(column: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(F.to_date(column), "month")


def in_date_range(
    column: Column | str, start_date: date | None = None, end_date: date | None = None
) -> Column:
    """Check whether a timestamp is in an inclusive date range with optional bounds. Never returns null.

    The column is compared directly to allow predicate pushdown.
    """
    column = _column(column)
    in_range = column.isNotNull()
    if start_date is not None:
        in_range &= column >= timestamp(start_date)
    if end_date is not None:
        in_range &= column < timestamp(end_date + timedelta(days=1))
    return in_range


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Explode each row into one row per date in an inclusive range."""
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
