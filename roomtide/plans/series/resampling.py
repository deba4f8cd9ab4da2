"""Resample irregular temperature readings to regular time intervals."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    QUARTER_HOUR,
    SECOND,
    to_micros,
    micros_between,
    shift_time,
    time_bucket,
    time_bucket_start,
    utc_date,
)
from roomtide.operators.places import with_space
from roomtide.operators.readings import filter_temperatures
from roomtide.operators.sequences import (
    sequence_by_time,
    latest,
    with_following_aggregates,
)
from roomtide.sources.tables import Tables

# A temperature reading is considered stale after this long.
MAX_HOLD_DURATION = HOUR


def build_temperature_steps(readings: DataFrame) -> DataFrame:
    """Return each sensor's ``ts`` and ``value`` points with their ``next_ts`` and ``next_value``.

    Temperatures with the same sensor and timestamp are averaged into a single point.
    """
    keys = ["sensor_id"]
    points = (
        filter_temperatures(readings)
        .groupBy("ts", *keys)
        .agg(F.avg("measurement").alias("value"))
    )
    return with_following_aggregates(
        sequence_by_time(points), keys, next_ts=latest("ts"), next_value=latest("value")
    )


def resample_to_grid(
    steps: DataFrame, interval: timedelta, max_gap: timedelta
) -> DataFrame:
    """Resample to a regular time grid, linearly interpolating gaps of up to ``max_gap``."""
    can_interpolate = F.col("next_ts") <= shift_time("ts", max_gap)
    last_covered_ts = F.when(
        can_interpolate, shift_time("next_ts", -MICROSECOND)
    ).otherwise(F.col("ts"))
    first_bucket = time_bucket(shift_time("ts", -MICROSECOND), interval) + 1
    last_bucket = time_bucket(last_covered_ts, interval)

    fraction = micros_between("ts", "grid_ts") / micros_between("ts", "next_ts")
    interpolated_value = (
        F.col("value") + (F.col("next_value") - F.col("value")) * fraction
    )
    is_interpolated = F.col("grid_ts") > F.col("ts")
    return (
        steps.filter(first_bucket <= last_bucket)
        .withColumn("mark", F.explode(F.sequence(first_bucket, last_bucket)))
        .withColumn("grid_ts", time_bucket_start("mark", interval))
        .select(
            "sensor_id",
            "grid_ts",
            F.when(is_interpolated, interpolated_value)
            .otherwise(F.col("value"))
            .alias("temperature"),
            is_interpolated.alias("interpolated"),
        )
    )


def resample_to_quarter_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's temperatures to a 15-minute grid, interpolating gaps up to an hour."""
    return resample_to_grid(
        build_temperature_steps(Tables(spark, data_dir).readings),
        QUARTER_HOUR,
        MAX_HOLD_DURATION,
    )


def compute_daily_weighted_means(
    steps: DataFrame, sensors: DataFrame, max_hold: timedelta
) -> DataFrame:
    """Compute the time-weighted mean per space and date.

    Each value is carried forward until the next point, for at most ``max_hold``.
    """
    days = F.sequence(
        time_bucket("ts", DAY), time_bucket(shift_time("held_until", -MICROSECOND), DAY)
    )
    day_start = time_bucket_start("day", DAY)
    day_end = time_bucket_start(F.col("day") + 1, DAY)
    overlap_micros = micros_between(
        F.greatest("ts", day_start), F.least("held_until", day_end)
    )
    return (
        with_space(steps, sensors)
        .withColumn("held_until", F.least("next_ts", shift_time("ts", max_hold)))
        .withColumn("day", F.explode(days))
        .withColumn("held", overlap_micros)
        .groupBy("space_id", utc_date(day_start).alias("reading_date"))
        .agg(
            (F.sum("held") / to_micros(SECOND)).alias("covered_seconds"),
            (F.sum(F.col("value") * F.col("held")) / F.sum("held")).alias(
                "weighted_mean"
            ),
        )
    )


def time_weighted_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each space's daily mean temperature, time-weighted so that bursts do not bias it."""
    tables = Tables(spark, data_dir)
    return compute_daily_weighted_means(
        build_temperature_steps(tables.readings), tables.sensors, MAX_HOLD_DURATION
    )
