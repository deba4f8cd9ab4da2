"""Timestamp arithmetic in UTC.

All calculations use epoch microseconds, so results are independent of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtide.functions import ColumnOrName, as_column
from roomtide.functions.numbers import floor_div

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

SLOTS_PER_DAY = DAY // QUARTER_HOUR
MIDNIGHT_SLOT = -1


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def shift_time(ts: ColumnOrName, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(offset))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def time_bucket(ts: ColumnOrName, length: timedelta) -> Column:
    """Return the index of the timestamp's epoch-aligned bucket. Buckets are start-inclusive."""
    return floor_div(F.unix_micros(ts), to_micros(length))


def time_bucket_start(bucket_index: ColumnOrName, length: timedelta) -> Column:
    """Return the start timestamp of the bucket with the given index."""
    return F.timestamp_micros(as_column(bucket_index) * to_micros(length))


def floor_time(ts: ColumnOrName, length: timedelta) -> Column:
    """Truncate a timestamp to the start of its time bucket."""
    return time_bucket_start(time_bucket(ts, length), length)


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def year_month(date: ColumnOrName) -> Column:
    """Return the year and month as an integer like 202503, for sorting and partition names."""
    return F.year(date) * 100 + F.month(date)


def hour_of_day(ts: ColumnOrName) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.pmod(time_bucket(ts, HOUR), 24).cast("int")


def is_weekend(ts: ColumnOrName) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday."""
    return F.weekday(utc_date(ts)) >= 5


def time_slot(ts: ColumnOrName, wrap_midnight: bool = False) -> Column:
    """Return the zero-based 15-minute slot of the day (start-exclusive, end-inclusive).

    Exact midnight therefore belongs to the previous day: slot -1, or 95 with ``wrap_midnight``.
    """
    micros_since_midnight = F.pmod(F.unix_micros(ts), to_micros(DAY))
    slot = floor_div(micros_since_midnight - 1, to_micros(QUARTER_HOUR))
    return (F.pmod(slot, SLOTS_PER_DAY) if wrap_midnight else slot).cast("int")
