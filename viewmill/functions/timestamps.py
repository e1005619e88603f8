"""Arithmetic on UTC timestamps stored without a time zone (`timestamp_ntz`).

Built-ins such as `date_trunc` and `timestampdiff` convert these values using the session time zone and
shift those that fall in a daylight saving gap. These expressions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewmill.functions.columns import ColumnOrName, as_column, integer_divide

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
_EPOCH = date(1970, 1, 1)


def timestamp_literal(value: date | datetime | str) -> Column:
    """Create a timestamp literal. Dates are interpreted as midnight."""
    return F.lit(str(value)).cast("timestamp_ntz")


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's calendar date."""
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def start_of_day(day: ColumnOrName) -> Column:
    """Return the midnight timestamp at the start of the day."""
    return truncate_to_day(day).cast("timestamp_ntz")


def days_until(day: ColumnOrName, as_of: date | str) -> Column:
    """Return the number of calendar days from `day` to `as_of`, negative if `day` is later."""
    return F.datediff(truncate_to_day(timestamp_literal(as_of)), day)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return integer_divide(as_column(end) - as_column(start), F.lit(MICROSECOND))


def elapsed_time(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the elapsed time as a fractional number of units."""
    return micros_between(start, end) / (unit // MICROSECOND)


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(_EPOCH), timestamp)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_literal(_EPOCH) + F.lit(MICROSECOND) * as_column(micros)


def floor_time(timestamp: ColumnOrName, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of `step`, aligned to the Unix epoch."""
    return as_column(timestamp) - F.lit(MICROSECOND) * F.pmod(
        epoch_micros(timestamp), F.lit(step // MICROSECOND)
    )
