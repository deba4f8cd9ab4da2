"""Exact percentiles, an outlier-robust complement to minimum, maximum and mean."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.domain import CITY, CITY_ID, SPACE
from roomtide.functions.keys import parse_sensor_id
from roomtide.operators.percentiles import exact_percentiles
from roomtide.operators.places import with_space
from roomtide.operators.readings import filter_finite_measurements, filter_by_type
from roomtide.sources.tables import Tables

PERCENTS = {"p05": 5, "p25": 25, "p50": 50, "p75": 75, "p95": 95}


def compute_place_percentiles(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute five exact percentiles per sensor type, for each space and for the city."""
    sensor_readings = filter_finite_measurements(filter_by_type(readings)).withColumn(
        "sensor_id", parse_sensor_id("sensor_key")
    )
    places = F.stack(
        F.lit(2), F.lit(SPACE), "space_id", F.lit(CITY), F.lit(CITY_ID).cast("long")
    )
    place_readings = (
        with_space(sensor_readings, sensors, "left")
        .select("sensor_type", "measurement", places.alias("place_level", "place_id"))
        .filter(F.col("place_id").isNotNull())
    )
    group_keys = ["sensor_type", "place_level", "place_id"]
    percentiles = exact_percentiles(place_readings, group_keys, "measurement", PERCENTS)
    return percentiles.withColumnRenamed("value_count", "reading_count")


def measurement_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact percentiles of each sensor type per space and for the city.

    Each percentile is an observed measurement, with no interpolation.
    """
    tables = Tables(spark, data_dir)
    return compute_place_percentiles(tables.readings, tables.sensors)
