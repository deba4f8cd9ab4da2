"""Hourly conditions per space, pivoted to one column per sensor type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.domain import SENSOR_TYPES, TYPE_NAMES
from roomtide.operators.places import with_space
from roomtide.operators.readings import filter_valid_readings
from roomtide.operators.summaries import hour_start, mean_where, summarize
from roomtide.sources.tables import Tables


def mean_of_type(sensor_type: int) -> Column:
    """Aggregate a group's summaries of one sensor type to a mean, aliased like ``mean_light``."""
    type_name = TYPE_NAMES[sensor_type].lower()
    return mean_where(F.col("sensor_type") == sensor_type).alias(f"mean_{type_name}")


def aggregate_space_hours(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Aggregate readings by space and clock hour, with a mean for each sensor type present."""
    by_sensor = summarize(
        filter_valid_readings(readings), "sensor_id", "sensor_type", hour_start()
    )
    return (
        with_space(by_sensor, sensors)
        .groupBy("space_id", "hour_start")
        .agg(
            *(mean_of_type(sensor_type) for sensor_type in SENSOR_TYPES),
            F.sum("reading_count").alias("reading_count"),
            F.count_distinct("sensor_id").alias("sensor_count"),
        )
    )


def hourly_space_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each space's hourly mean temperature, humidity, light and movement in wide format."""
    tables = Tables(spark, data_dir)
    return aggregate_space_hours(tables.readings, tables.sensors)
