"""Frequent temperatures per municipality and clock hour."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtide.operators.places import with_municipality, with_space
from roomtide.operators.readings import filter_temperatures
from roomtide.operators.sliding import HISTORY_FACTOR, is_frequent, rounded_value
from roomtide.operators.summaries import hour_start
from roomtide.sources.tables import Tables


def find_frequent_by_municipality(
    readings: DataFrame, sensors: DataFrame, spaces: DataFrame, factor: float
) -> DataFrame:
    """Find rounded temperatures above ``factor`` times a uniform share per municipality and hour.

    Readings are pre-aggregated before the shuffle, so each window partition has one row per
    distinct tenth of a degree.
    """
    hour_window = Window.partitionBy("municipality", "hour_start")
    return (
        with_municipality(with_space(filter_temperatures(readings), sensors), spaces)
        .groupBy("municipality", hour_start(), rounded_value())
        .agg(F.sum("listing_count").alias("reading_count"))
        .withColumn("total_count", F.sum("reading_count").over(hour_window))
        .withColumn("distinct_values", F.count("*").over(hour_window))
        .filter(is_frequent("reading_count", "distinct_values", factor))
        .withColumn("frequency", F.col("reading_count") / F.col("total_count"))
    )


def frequent_values_by_municipality(
    spark: SparkSession, data_dir: str, *, factor: float = HISTORY_FACTOR
) -> DataFrame:
    """Report unusually frequent temperatures per municipality and clock hour."""
    tables = Tables(spark, data_dir)
    return find_frequent_by_municipality(
        tables.readings, tables.sensors, tables.spaces, factor
    )
