"""Estimate each sensor's battery discharge rate and remaining life."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.domain import EMPTY_BATTERY_VOLTS
from roomtide.functions.clock import DAY, to_micros, micros_between, shift_time
from roomtide.functions.numbers import TOLERANCE, is_finite
from roomtide.operators.periods import get_latest_time
from roomtide.operators.readings import with_sensor_id
from roomtide.sources.tables import Tables

# Voltage follows the daily temperature cycle, which masks the discharge trend in shorter histories.
MIN_HISTORY_DURATION = DAY


def fit_voltage_trends(readings: DataFrame, empty_volts: float) -> DataFrame:
    """Fit a linear regression of voltage on time for each sensor in a single aggregation."""
    days_from_now = micros_between(get_latest_time(readings), "ts") / to_micros(DAY)
    slope = F.col("volts_per_day")
    headroom = F.col("voltage_now") - empty_volts
    days_left = F.when(headroom <= 0, 0.0).when(slope < 0, headroom / -slope)
    return (
        with_sensor_id(readings.filter(is_finite("voltage")))
        .withColumn("day", days_from_now)
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.regr_slope("voltage", "day").alias("volts_per_day"),
            F.regr_intercept("voltage", "day").alias("voltage_now"),
            (F.max("ts") >= shift_time(F.min("ts"), MIN_HISTORY_DURATION)).alias(
                "has_history"
            ),
        )
        .filter("has_history")
        .withColumn(
            "volts_per_day", F.when(F.abs(slope) < TOLERANCE, 0.0).otherwise(slope)
        )
        .withColumn("days_left", days_left)
        .drop("has_history")
    )


def battery_life_trend(
    spark: SparkSession, data_dir: str, *, empty_volts: float = EMPTY_BATTERY_VOLTS
) -> DataFrame:
    """Fit each sensor's voltage trend and estimate the days until its battery needs replacing.

    ``days_left`` is 0 if the battery is already empty, and null if its voltage is not declining.
    """
    return fit_voltage_trends(Tables(spark, data_dir).readings, empty_volts)
