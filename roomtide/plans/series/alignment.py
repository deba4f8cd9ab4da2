"""As-of joins between readings of different sensor types.

A range join would pair every reading with all nearby readings. Instead, both types are merged
into one time series, and each reading takes the latest value from the preceding rows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.domain import HUMIDITY, LIGHT, MOVEMENT, TEMPERATURE
from roomtide.functions.clock import MINUTE, shift_time, utc_date
from roomtide.functions.keys import has_type_suffix
from roomtide.operators.places import with_space
from roomtide.operators.readings import filter_by_key_type, filter_valid_readings
from roomtide.operators.sequences import (
    greatest,
    sequence_by_time,
    with_preceding_aggregates,
)
from roomtide.sources.tables import Tables

# Minimum illuminance, in lux, for a space to count as brightly lit.
LIT_LUX = 300.0


def with_latest_humidity(readings: DataFrame, max_age: timedelta) -> DataFrame:
    """Return each temperature with its sensor's latest humidity, null if older than ``max_age``.

    Humidity readings with the same timestamp are included. Ties go to the highest reading id.
    """
    is_temperature = F.col("is_temperature")
    series = (
        filter_by_key_type(readings, TEMPERATURE, HUMIDITY)
        .withColumn("is_temperature", has_type_suffix("sensor_key", TEMPERATURE))
        .select("reading_id", "sensor_id", "ts", "measurement", "is_temperature")
    )
    humidity = F.when(~is_temperature, F.struct("ts", "reading_id", "measurement"))
    ordered_series = sequence_by_time(series, goes_last=is_temperature)
    aligned = with_preceding_aggregates(
        ordered_series, ["sensor_id"], latest=greatest(humidity)
    )
    is_fresh = F.col("latest.ts") >= shift_time("ts", -max_age)
    return aligned.filter(is_temperature).select(
        "reading_id",
        "sensor_id",
        "ts",
        F.col("measurement").alias("temperature"),
        F.when(is_fresh, F.col("latest.measurement")).alias("humidity"),
        F.when(is_fresh, F.col("latest.ts")).alias("humidity_ts"),
    )


def humidity_at_temperature(
    spark: SparkSession, data_dir: str, *, minutes: int = 30
) -> DataFrame:
    """Enrich each temperature reading with the most recent humidity from the same sensor."""
    return with_latest_humidity(Tables(spark, data_dir).readings, minutes * MINUTE)


def count_wasted_light(
    readings: DataFrame, sensors: DataFrame, lit_lux: float, lookback: timedelta
) -> DataFrame:
    """Count lit readings per space and date, and how many occurred while the space was vacant."""
    is_light = F.col("sensor_type") == LIGHT
    events = (
        with_space(filter_valid_readings(readings, [LIGHT, MOVEMENT]), sensors)
        .filter(~is_light | (F.col("measurement") >= lit_lux))
        .select(
            "space_id",
            "ts",
            is_light.alias("is_lit"),
            (~is_light & (F.col("measurement") > 0)).alias("is_detection"),
        )
    )
    aligned = with_preceding_aggregates(
        sequence_by_time(events, goes_last=F.col("is_lit")),
        ["space_id"],
        last_watched=greatest(F.when(~F.col("is_lit"), F.col("ts"))),
        last_detected=greatest(F.when(F.col("is_detection"), F.col("ts"))),
    )
    is_monitored = F.col("last_watched") >= shift_time("ts", -lookback)
    no_recent_movement = F.col("last_detected").isNull() | (
        F.col("last_detected") < shift_time("ts", -lookback)
    )
    return (
        aligned.filter("is_lit")
        .groupBy("space_id", utc_date("ts").alias("reading_date"))
        .agg(
            F.count("*").alias("lit_count"),
            F.count_if(is_monitored).alias("watched_count"),
            F.count_if(is_monitored & no_recent_movement).alias("vacant_count"),
        )
        .withColumn("vacant_share", F.try_divide("vacant_count", "watched_count"))
    )


def lights_on_while_vacant(
    spark: SparkSession, data_dir: str, *, lit_lux: float = LIT_LUX, minutes: int = 30
) -> DataFrame:
    """Count how often each space was brightly lit with no movement detected, per day.

    A lit reading adds to ``watched_count`` if a movement sensor in the space reported within the
    preceding ``minutes``. Only those can count as vacant, so missing data is not taken for vacancy.
    """
    tables = Tables(spark, data_dir)
    return count_wasted_light(
        tables.readings, tables.sensors, lit_lux, minutes * MINUTE
    )
