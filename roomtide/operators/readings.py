"""Common input filters for sensor readings. All support batch and streaming DataFrames.

A reading's type is recorded twice: in the ``sensor_type`` it was ingested with, and in the last
digit of its key. The two can disagree. Statistics use the column, while temperature-only
processing uses the key.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.arguments import validate_choices
from roomtide.domain import PLAUSIBLE_RANGE, SENSOR_TYPES, TEMPERATURE
from roomtide.functions.keys import (
    has_type_suffix,
    is_well_formed,
    extract_sensor_id_unchecked,
)
from roomtide.functions.numbers import is_finite


def filter_by_type(
    readings: DataFrame, sensor_types: Iterable[int] = SENSOR_TYPES
) -> DataFrame:
    """Return the readings whose ``sensor_type`` is one of the given types."""
    sensor_types = validate_choices("sensor types", sensor_types, SENSOR_TYPES)
    return readings.filter(F.col("sensor_type").isin(*sensor_types))


def filter_finite_measurements(readings: DataFrame) -> DataFrame:
    """Return the readings that have a finite measurement."""
    return readings.filter(is_finite("measurement"))


def with_sensor_id(readings: DataFrame) -> DataFrame:
    """Extract ``sensor_id`` from the sensor key, dropping readings with malformed keys."""
    well_formed = readings.filter(is_well_formed("sensor_key"))
    return well_formed.withColumn(
        "sensor_id", extract_sensor_id_unchecked("sensor_key")
    )


def filter_valid_readings(
    readings: DataFrame, sensor_types: Iterable[int] = SENSOR_TYPES
) -> DataFrame:
    """Return the readings of the given types that have a finite measurement and a ``sensor_id``."""
    return with_sensor_id(
        filter_finite_measurements(filter_by_type(readings, sensor_types))
    )


def filter_by_key_type(readings: DataFrame, *sensor_types: int) -> DataFrame:
    """Return finite readings whose key suffix matches a given type, adding ``sensor_id``."""
    matches = reduce(
        or_,
        (has_type_suffix("sensor_key", sensor_type) for sensor_type in sensor_types),
    )
    return with_sensor_id(filter_finite_measurements(readings).filter(matches))


def filter_temperatures(readings: DataFrame) -> DataFrame:
    """Return finite readings whose key has the temperature suffix, adding ``sensor_id``."""
    return filter_by_key_type(readings, TEMPERATURE)


def is_plausible(sensor_type: int) -> Column:
    """Check whether the measurement is within the plausible range for the sensor type."""
    return F.col("measurement").between(*PLAUSIBLE_RANGE[sensor_type])


def filter_plausible_temperatures(readings: DataFrame) -> DataFrame:
    """Return the temperature readings within the plausible range, for model training."""
    return filter_temperatures(readings).filter(is_plausible(TEMPERATURE))
