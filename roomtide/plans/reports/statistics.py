"""The statistics report: maximum, minimum and mean per place over trailing periods."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.domain import (
    MUNICIPALITY,
    PLACE_LEVELS,
    REPORT_PERIODS,
    SENSOR_TYPES,
    SPACE,
)
from roomtide.functions.keys import parse_sensor_id
from roomtide.functions.labels import type_name
from roomtide.functions.numbers import round_tenth
from roomtide.operators.periods import explode_periods, resolve_report_time, with_age
from roomtide.operators.places import (
    explode_place_levels,
    weight_by_listing_count,
    with_space,
)
from roomtide.operators.readings import filter_finite_measurements, filter_by_type
from roomtide.operators.summaries import merge_summaries, statistics, summarize
from roomtide.sources import schemas
from roomtide.sources.tables import Tables


def place_statistics(
    readings: DataFrame,
    sensors: DataFrame,
    spaces: DataFrame,
    *,
    sensor_types: Sequence[int] = SENSOR_TYPES,
    levels: Sequence[str] = PLACE_LEVELS,
    periods: Sequence[int] = REPORT_PERIODS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute statistics per sensor type, period and place, sorted ascending by those keys.

    Readings are pre-aggregated once by sensor key and age. Key parsing and place joins run on the
    summaries, so their cost scales with the number of sensors rather than the number of readings.
    """
    report_time = resolve_report_time(readings, as_of)
    readings_with_age = with_age(
        filter_finite_measurements(filter_by_type(readings, sensor_types)),
        periods,
        report_time,
    )
    by_key = summarize(readings_with_age, "sensor_key", "sensor_type", "age_days")
    summaries_with_space = with_space(
        by_key.withColumn("sensor_id", parse_sensor_id("sensor_key")), sensors, "left"
    )
    period_summaries = explode_periods(
        weight_by_listing_count(
            explode_place_levels(summaries_with_space, spaces, levels)
        ),
        periods,
    )

    group_keys = ["sensor_type", "period_days", "place_level", "place_id"]
    type_label = type_name("sensor_type").alias("type_name")
    return (
        merge_summaries(period_summaries, *group_keys)
        .select(*group_keys, type_label, *statistics())
        .orderBy(*group_keys)
    )


def sensor_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    sensor_types: Sequence[int] = SENSOR_TYPES,
    levels: Sequence[str] = PLACE_LEVELS,
    periods: Sequence[int] = REPORT_PERIODS,
    as_of: datetime | None = None,
    rounded: bool = False,
    table: str = "readings",
) -> DataFrame:
    """Report the maximum, minimum and mean of each sensor type per place over trailing periods.

    Periods end at the latest reading of any type, or at ``as_of``. The city includes every reading,
    even from unknown sensors. A municipality counts a reading once per listing of its space.
    With ``rounded``, measurements are first rounded to the nearest tenth. To report on the
    reception stream's output, pass "statistics" as the ``table``.
    """
    tables = Tables(spark, data_dir)
    readings = tables.read(table, schemas.READINGS)
    if rounded:
        readings = readings.withColumn("measurement", round_tenth("measurement"))
    return place_statistics(
        readings,
        tables.sensors,
        tables.spaces,
        sensor_types=sensor_types,
        levels=levels,
        periods=periods,
        as_of=as_of,
    )


def find_places_with_readings(
    readings: DataFrame, sensors: DataFrame, spaces: DataFrame
) -> DataFrame:
    """Return one row per sensor type and place with any readings, regardless of their values."""
    by_key = (
        filter_by_type(readings)
        .groupBy("sensor_key", "sensor_type")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .withColumn("sensor_id", parse_sensor_id("sensor_key"))
    )
    return (
        explode_place_levels(
            with_space(by_key, sensors, "left"), spaces, [SPACE, MUNICIPALITY]
        )
        .groupBy("sensor_type", "place_level", "place_id")
        .agg(
            F.count_distinct("sensor_id").alias("sensor_count"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def active_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spaces and municipalities with their first and last reading times per sensor type."""
    tables = Tables(spark, data_dir)
    return find_places_with_readings(tables.readings, tables.sensors, tables.spaces)
