"""A public release of hourly values, aggregated so that no private space can be identified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.domain import CITY_ID, MUNICIPALITY, SPACE
from roomtide.operators.joins import lookup_join
from roomtide.operators.places import with_space
from roomtide.operators.readings import filter_valid_readings
from roomtide.operators.summaries import hour_start
from roomtide.sources.scratch import output_folder
from roomtide.sources.tables import Tables, overwrite_table

MIN_POOL_SIZE = 3
REST_OF_CITY = "rest_of_city"

_HOUR_KEYS = ["sensor_type", "hour_start"]
_PLACE_KEYS = ["place_level", "place_id"]


def _assign_release_places(spaces: DataFrame) -> DataFrame:
    """Map each space to itself if all its listings are public, otherwise to a municipality."""
    is_public = F.every(F.col("privacy") == "public")
    return spaces.groupBy("space_id").agg(
        F.when(is_public, SPACE).otherwise(MUNICIPALITY).alias("place_level"),
        F.when(is_public, F.col("space_id"))
        .otherwise(F.min("municipality"))
        .alias("place_id"),
    )


def build_open_data(
    readings: DataFrame,
    sensors: DataFrame,
    spaces: DataFrame,
    smallest_pool: int = MIN_POOL_SIZE,
) -> DataFrame:
    """Compute ``space_count`` and the mean of space means per type, hour and released place."""
    space_means = (
        with_space(filter_valid_readings(readings), sensors)
        .groupBy("space_id", "sensor_type", hour_start())
        .agg(F.avg("measurement").alias("space_mean"))
    )
    is_publishable = (F.col("place_level") == SPACE) | (
        F.col("space_count") >= smallest_pool
    )
    rollup_columns = {
        "place_level": F.when(is_publishable, F.col("place_level")).otherwise(
            REST_OF_CITY
        ),
        "place_id": F.when(is_publishable, F.col("place_id")).otherwise(CITY_ID),
    }
    space_count = F.sum("space_count")
    return (
        lookup_join(space_means, _assign_release_places(spaces), ["space_id"])
        .groupBy(*_HOUR_KEYS, *_PLACE_KEYS)
        .agg(F.count("*").alias("space_count"), F.sum("space_mean").alias("summed"))
        .withColumns(rollup_columns)
        .groupBy(*_HOUR_KEYS, *_PLACE_KEYS)
        .agg(
            space_count.alias("space_count"),
            (F.sum("summed") / space_count).alias("mean_value"),
        )
        .filter(is_publishable)
    )


def publish_open_data(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    smallest_pool: int = MIN_POOL_SIZE,
) -> DataFrame:
    """Publish hourly values, individually for public spaces and pooled for all others.

    Non-public spaces are pooled by municipality. Pools with fewer than ``smallest_pool`` spaces
    are rolled up into ``rest_of_city``, which is suppressed if it is also too small. Overwrites
    the ``open_data`` table.
    """
    tables = Tables(spark, data_dir)
    release = build_open_data(
        tables.readings, tables.sensors, tables.spaces, smallest_pool
    )
    return overwrite_table(release, output_folder(spark, out_dir), "open_data")
