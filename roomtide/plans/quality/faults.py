"""Detect sensors that report faulty values."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtide.domain import HUMIDITY, TEMPERATURE
from roomtide.functions.clock import MINUTE, shift_time
from roomtide.functions.numbers import is_finite, round_down
from roomtide.operators.places import with_space
from roomtide.operators.readings import (
    is_plausible,
    filter_finite_measurements,
    filter_by_type,
    filter_temperatures,
)
from roomtide.operators.sequences import sequence_by_keys, find_runs
from roomtide.operators.summaries import hourly_means
from roomtide.sources.tables import Tables

CLIMATE_TYPES = (TEMPERATURE, HUMIDITY)
VOLTAGE_BAND = 0.125

# Two degrees plus an epsilon, so rounding error cannot flag a difference of exactly two.
PEER_TOLERANCE = 2.000001


def find_stuck_runs(
    readings: DataFrame, min_readings: int, min_duration: timedelta
) -> DataFrame:
    """Find long runs of identical measurements per sensor key and type."""
    keys = ["sensor_key", "sensor_type"]
    order_by = ["ts", "reading_id"]
    series = filter_finite_measurements(filter_by_type(readings, CLIMATE_TYPES)).select(
        *keys, *order_by, "measurement"
    )
    return (
        find_runs(
            sequence_by_keys(series, keys, order_by),
            keys,
            "measurement",
            order_by,
            min_readings,
        )
        .filter(F.col("last_ts") >= shift_time("first_ts", min_duration))
        .select(
            "first_reading_id",
            *keys,
            F.col("first_ts").alias("run_start"),
            F.col("last_ts").alias("run_end"),
            F.col("run_length").alias("reading_count"),
            "measurement",
        )
    )


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, *, min_readings: int = 10, min_minutes: int = 10
) -> DataFrame:
    """Find temperature and humidity sensors that keep reporting exactly the same value.

    Light and movement are excluded because they can legitimately stay at zero for hours.
    """
    return find_stuck_runs(
        Tables(spark, data_dir).readings, min_readings, min_minutes * MINUTE
    )


def find_peer_outliers(
    readings: DataFrame, sensors: DataFrame, tolerance: float, min_sensors: int
) -> DataFrame:
    """Find hourly sensor means more than ``tolerance`` from their space's median for that hour.

    Each window partition has one row per sensor, regardless of reporting frequency.
    """
    means = with_space(
        hourly_means(filter_temperatures(readings), "sensor_id"), sensors
    )
    sorted_window = Window.partitionBy("space_id", "hour_start").orderBy("sensor_mean")
    full_window = sorted_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_median_row = F.abs(2 * F.col("place") - F.col("sensor_count") - 1) <= 1
    return (
        means.withColumnRenamed("mean_value", "sensor_mean")
        .withColumn("place", F.row_number().over(sorted_window))
        .withColumn("sensor_count", F.count("*").over(full_window))
        .filter(F.col("sensor_count") >= min_sensors)
        .withColumn(
            "space_median",
            F.avg(F.when(is_median_row, F.col("sensor_mean"))).over(full_window),
        )
        .filter(F.abs(F.col("sensor_mean") - F.col("space_median")) > tolerance)
        .select(
            "sensor_id",
            "hour_start",
            "space_id",
            "sensor_mean",
            "space_median",
            "sensor_count",
        )
    )


def peer_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: float = PEER_TOLERANCE,
    min_sensors: int = 3
) -> DataFrame:
    """Flag the hours in which a sensor's temperature deviates from the others in its space.

    At least three sensors are needed to identify the outlier.
    """
    tables = Tables(spark, data_dir)
    return find_peer_outliers(tables.readings, tables.sensors, tolerance, min_sensors)


def is_implausible() -> Column:
    """Return whether a temperature or humidity reading is finite but outside its plausible range."""
    conditions = [
        (F.col("sensor_type") == sensor_type) & ~is_plausible(sensor_type)
        for sensor_type in CLIMATE_TYPES
    ]
    return is_finite("measurement") & F.greatest(*conditions)


def compute_fault_rates(readings: DataFrame) -> DataFrame:
    """Compute the rate of missing and implausible measurements per sensor type and voltage band."""
    fault_count = F.col("missing_count") + F.col("implausible_count")
    return (
        filter_by_type(readings, CLIMATE_TYPES)
        .filter(is_finite("voltage"))
        .groupBy(
            "sensor_type", round_down("voltage", VOLTAGE_BAND).alias("voltage_band")
        )
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(~is_finite("measurement")).alias("missing_count"),
            F.count_if(is_implausible()).alias("implausible_count"),
        )
        .withColumn("fault_share", fault_count / F.col("reading_count"))
    )


def faults_by_voltage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fault rates by battery voltage, to help decide when to replace batteries."""
    return compute_fault_rates(Tables(spark, data_dir).readings)
