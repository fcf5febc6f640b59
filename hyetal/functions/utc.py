"""UTC date and time arithmetic.

Spark's date functions depend on the session time zone. These helpers use epoch microseconds
instead, so they return the same hours and days in any session and avoid a per-row time zone lookup.
"""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    make_dt_interval,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
POLLING_SLOT = 10 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Epoch seconds for 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
FIRST_EPOCH_SECOND = -62_135_596_800
LAST_EPOCH_SECOND = 253_402_300_799

# The dashboard's default range covers today plus this many previous days.
DEFAULT_DAYS_BACK = 30


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of UTC dates, empty if ``start`` is after ``end``."""

    start: date
    end: date

    @classmethod
    def ending(cls, end_date: date) -> "DayRange":
        """Return the dashboard's default 31-day range ending on ``end_date``."""
        return cls(end_date - timedelta(days=DEFAULT_DAYS_BACK), end_date)

    def holds(self, instant: Column) -> Column:
        """Return whether a timestamp is within the range. Supports predicate pushdown."""
        end_ts = datetime.combine(self.end, time.max, UTC)
        return instant.between(lit(midnight(self.start)), lit(end_ts))


def midnight(day: date) -> datetime:
    """Return the start of ``day`` in UTC."""
    return datetime.combine(day, time.min, UTC)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_number(instant: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods of ``period_micros`` between the epoch and ``instant``."""
    return floor_div(unix_micros(instant), period_micros)


def hour_start(instant: Column | str) -> Column:
    """Truncate ``instant`` to the UTC hour."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(HOUR)))


def period_of_day(instant: Column | str, period_micros: int) -> Column:
    """Return the zero-based period index of ``instant`` in its UTC day (0 to 23 for ``HOUR``)."""
    since_midnight = pmod(unix_micros(instant), lit(DAY))
    return call_function("div", since_midnight, lit(period_micros)).cast("int")


def day_of(instant: Column | str) -> Column:
    """Return the UTC date of ``instant``."""
    return date_from_unix_date(period_number(instant, DAY).cast("int"))


def add_micros(instant: Column | str, micros: Column | int) -> Column:
    """Add an exact number of microseconds to ``instant``, regardless of daylight saving time."""
    return timestamp_micros(unix_micros(instant) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def format_epoch_seconds(epoch_seconds: Column) -> Column:
    """Format integer epoch seconds as a UTC string like ``2025-08-02 12:04:09``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return (epoch + make_dt_interval(secs=epoch_seconds)).cast("string")


def date_sequence(start: Column, end: Column) -> Column:
    """Return dates from ``start`` to ``end``, or null if reversed (``sequence`` would descend)."""
    return when(start <= end, sequence(start, end))
