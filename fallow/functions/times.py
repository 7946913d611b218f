"""Date and time arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

TimestampLike = datetime | Column | str
Days = int | Column

# Timestamp resolution.
NEXT_INSTANT = timedelta(microseconds=1)


def moment(value: TimestampLike) -> Column:
    """Return a column from a datetime (as a ``timestamp_ntz`` literal), a column or a column name."""
    if isinstance(value, datetime):
        return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")
    return F.col(value) if isinstance(value, str) else value


def plus_days(start: TimestampLike, days: Days) -> Column:
    """Add a whole number of 24-hour days to ``start``."""
    return moment(start) + F.make_dt_interval(F.lit(days))


def cutoff(as_of: TimestampLike, days: Days) -> Column:
    """Return the timestamp ``days`` days before ``as_of``, at the same time of day."""
    return plus_days(as_of, -days)


def deadline(as_of: TimestampLike, days: Days) -> Column:
    """Return the calendar date ``days`` days after ``as_of``."""
    return F.date_add(day_of(as_of), days)


def just_after(value: TimestampLike) -> Column:
    """Add one microsecond, turning an exclusive lower bound into an inclusive one."""
    return moment(value) + F.expr("INTERVAL 1 MICROSECOND")


def just_before(value: TimestampLike) -> Column:
    """Subtract one microsecond to get the previous representable timestamp."""
    return moment(value) - F.expr("INTERVAL 1 MICROSECOND")


def within(value: TimestampLike, start: TimestampLike, end: TimestampLike) -> Column:
    """Check whether ``start <= value < end``."""
    return (moment(value) >= moment(start)) & (moment(value) < moment(end))


def seconds_between(start: TimestampLike, end: TimestampLike) -> Column:
    """Return the whole seconds elapsed from ``start`` to a later ``end``."""
    return (moment(end) - moment(start)).cast("long")


def days_between(start: TimestampLike, end: TimestampLike) -> Column:
    """Return the fractional number of 24-hour days from ``start`` to a later ``end``."""
    return seconds_between(start, end) / 86_400


def day_of(value: TimestampLike) -> Column:
    """Cast a timestamp to a date."""
    return moment(value).cast("date")


def month_of(value: TimestampLike) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(day_of(value), "month")


def month_number(value: TimestampLike) -> Column:
    """Return a month index counted from year 0, for computing differences in months."""
    return F.year(moment(value)) * 12 + F.month(moment(value))


def start_of_day(day: Column | str) -> Column:
    """Convert a date to a timestamp at the start of that day."""
    return moment(day).cast("timestamp_ntz")


def hour_bucket(value: TimestampLike) -> Column:
    """Return the hourly bucket index, counted from the Unix epoch."""
    return F.unix_date(day_of(value)).cast("long") * 24 + F.hour(moment(value))


def day_bucket(value: TimestampLike, days: int) -> Column:
    """Return the bucket index for fixed-width buckets of ``days`` days, counted from the Unix epoch."""
    return F.floor(F.unix_date(day_of(value)) / days)
