"""Trailing periods. "Now" is the latest timestamp in the data, not wall-clock time."""

import re
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.arguments import validate_periods
from roomtide.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    SECOND,
    floor_time,
    to_micros,
    shift_time,
    time_bucket,
    utc_date,
)
from roomtide.sources.schemas import DATE_FOLDER


def _iter_partitions_newest_first(df: DataFrame) -> Iterator[DataFrame]:
    """Yield all rows of a date-partitioned table in growing date ranges, newest partition first."""
    dates = set(
        re.findall(rf"/{DATE_FOLDER}=(\d{{4}}-\d\d-\d\d)/", " ".join(df.inputFiles()))
    )
    dates_desc = sorted(dates, reverse=True)
    lookback = 1
    while lookback < len(dates_desc):
        is_recent = F.col(DATE_FOLDER) >= F.lit(dates_desc[lookback - 1]).cast("date")
        yield df.filter(is_recent)
        df, lookback = df.filter(~is_recent), 4 * lookback
    yield df


def get_latest_time(df: DataFrame, column: str = "ts") -> Column:
    """Return the latest timestamp as a literal column, or null if there are no rows.

    It is computed eagerly so that filters on it are pushed down to the scan and skip old files.
    A date-partitioned table is scanned newest first, stopping as soon as a row is found.
    """
    chunks = (
        _iter_partitions_newest_first(df)
        if column == "ts" and DATE_FOLDER in df.columns
        else [df]
    )
    chunk_maxima = (
        chunk.agg(F.unix_micros(F.max(column))).first()[0] for chunk in chunks
    )
    latest_micros = next(
        (micros for micros in chunk_maxima if micros is not None), None
    )
    return F.timestamp_micros(F.lit(latest_micros).cast("long"))


def resolve_report_time(df: DataFrame, as_of: datetime | None) -> Column:
    """Return the end time of a report's periods: ``as_of``, defaulting to the latest timestamp.

    A naive datetime is interpreted as UTC.
    """
    if as_of is None:
        return get_latest_time(df)
    return F.lit(as_of if as_of.tzinfo else as_of.replace(tzinfo=UTC))


def filter_trailing_period(
    df: DataFrame, period: timedelta, now: Column | None = None
) -> DataFrame:
    """Return the rows where ``now - period < ts <= now``."""
    now = get_latest_time(df) if now is None else now
    start = shift_time(now, -period)
    if DATE_FOLDER in df.columns:
        df = df.filter(F.col(DATE_FOLDER).between(utc_date(start), utc_date(now)))
    return df.filter((F.col("ts") > start) & (F.col("ts") <= now))


def with_age(df: DataFrame, periods: Iterable[int], now: Column) -> DataFrame:
    """Filter to the longest period and add ``age_days``, the shortest period containing each row.

    Periods are nested, so readings can be aggregated once by age instead of once per period.
    """
    periods = validate_periods(periods)
    ages = [
        F.when(F.col("ts") > shift_time(now, -days * DAY), days) for days in periods
    ]
    return filter_trailing_period(df, periods[-1] * DAY, now).withColumn(
        "age_days", F.coalesce(*ages)
    )


def explode_periods(df: DataFrame, periods: Iterable[int]) -> DataFrame:
    """Explode each row into one row per ``period_days`` that covers its ``age_days``."""
    exploded = df.withColumn(
        "period_days", F.explode(F.lit(list(validate_periods(periods))))
    )
    return exploded.filter(F.col("age_days") <= F.col("period_days"))


def compute_load_boundaries(
    df: DataFrame, arrival_col: str, num_loads: int
) -> list[int]:
    """Return the arrival times, in microseconds, that split the rows into roughly equal loads.

    Boundaries are inclusive upper bounds on whole seconds, and the last covers the latest arrival.
    Rows with the same arrival time are never split, so there may be fewer loads than requested.
    """
    if num_loads < 1:
        raise ValueError(f"there must be at least one load, got {num_loads}")
    probabilities = [load / num_loads for load in range(1, num_loads + 1)]
    seconds = df.select(
        (time_bucket(shift_time(arrival_col, -MICROSECOND), SECOND) + 1).alias("second")
    )
    boundaries = seconds.approxQuantile(
        "second", probabilities, relativeError=0.05 / num_loads
    )
    return sorted({int(boundary) * to_micros(SECOND) for boundary in boundaries})


def load_number(arrival_col: str, boundaries: Sequence[int], offset: int = 0) -> Column:
    """Return each row's load index using a binary search over the load boundaries."""
    if len(boundaries) <= 1:
        return F.lit(offset)
    mid = len(boundaries) // 2
    left = load_number(arrival_col, boundaries[:mid], offset)
    right = load_number(arrival_col, boundaries[mid:], offset + mid)
    return F.when(F.unix_micros(arrival_col) <= boundaries[mid - 1], left).otherwise(
        right
    )


def in_last_day(now: Column) -> Column:
    """Check whether ``hour_start`` is in the 24 hourly buckets ending with the hour of ``now``."""
    return F.col("hour_start") > shift_time(floor_time(now, HOUR), -DAY)
