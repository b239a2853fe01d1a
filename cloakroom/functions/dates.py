"""Date arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

TEMPORAL_TYPES = (DateType, TimestampNTZType, TimestampType)

MICROS_PER_DAY = 86_400_000_000


def max_shift_days(data_type: DataType) -> int:
    """Return how many days any date in years 1 to 9999 can shift without overflowing its type."""
    max_epoch_days = (
        2**31 if isinstance(data_type, DateType) else 2**63 // MICROS_PER_DAY
    )
    return max_epoch_days - (date.max - date.min).days


def add_days(value: Column, data_type: DataType, days: Column) -> Column:
    """Add ``days`` to a date or timestamp, preserving its type and time of day.

    A ``TimestampType`` value shifts by exactly 24 hours per day. Adding an interval would apply
    the session time zone's daylight saving transitions instead.
    """
    if isinstance(data_type, DateType):
        return F.date_add(value, days)
    if isinstance(data_type, TimestampNTZType):
        return value + F.make_dt_interval(days)
    if isinstance(data_type, TimestampType):
        return F.timestamp_micros(
            F.unix_micros(value) + days.cast("long") * MICROS_PER_DAY
        )
    raise TypeError(f"cannot add days to {data_type.simpleString()}")


def epoch_micros(value: Column, data_type: DataType) -> Column:
    """Return microseconds since the Unix epoch, treating dates and ``timestamp_ntz`` as UTC."""
    if isinstance(data_type, TimestampType):
        return F.unix_micros(value)
    if isinstance(data_type, DateType):
        return F.unix_date(value).cast("long") * MICROS_PER_DAY
    seconds = (value - _epoch()).cast("decimal(20, 6)")
    return (seconds * 1_000_000).cast("long")


def to_utc_wall_clock(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), _epoch())


def utc_period_start(timestamp: Column, period: str) -> Column:
    """Return the first day of a timestamp's UTC ``week`` (a Monday), ``month`` or ``year``."""
    return F.trunc(to_utc_wall_clock(timestamp).cast("date"), period)


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
