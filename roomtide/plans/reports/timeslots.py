"""The time slot report: classify 15-minute slots as daytime or nighttime by temperature."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.domain import (
    CITY,
    DAYTIME_THRESHOLD,
    MUNICIPALITY,
    PLACE_LEVELS,
    PRIVACY_CLASSES,
    SLOT_PERIODS,
    SPACE,
)
from roomtide.functions.clock import time_slot
from roomtide.functions.labels import day_or_night
from roomtide.operators.periods import explode_periods, resolve_report_time, with_age
from roomtide.operators.places import (
    explode_listing_levels,
    filter_by_privacy,
    weight_by_listing_count,
    with_listing,
    with_space,
)
from roomtide.operators.readings import filter_temperatures
from roomtide.operators.summaries import mean_value, merge_summaries, summarize
from roomtide.sources import schemas
from roomtide.sources.scratch import materialize
from roomtide.sources.tables import Tables

_PLACE_KEYS = ["period_days", "privacy", "place_level", "place_id"]


def summarize_slots(
    readings: DataFrame,
    sensors: DataFrame,
    periods: Sequence[int],
    as_of: datetime | None = None,
) -> DataFrame:
    """Summarize temperatures across days, per ``space_id``, ``slot`` and ``age_days``.

    By default, periods end at the latest temperature reading, even from an unregistered sensor.
    """
    temperatures = filter_temperatures(readings)
    space_readings = with_space(
        with_age(temperatures, periods, resolve_report_time(temperatures, as_of)),
        sensors,
    )
    return summarize(
        space_readings, "space_id", time_slot("ts").alias("slot"), "age_days"
    )


def label_slots(
    summaries: DataFrame,
    spaces: DataFrame,
    *,
    levels: Sequence[str] = PLACE_LEVELS,
    privacy: Sequence[str] = PRIVACY_CLASSES,
    periods: Sequence[int] = SLOT_PERIODS,
    threshold: float = DAYTIME_THRESHOLD,
) -> DataFrame:
    """Roll up slot summaries to a mean and label per period, privacy class, place and slot."""
    weighted_summaries = weight_by_listing_count(
        with_listing(summaries, filter_by_privacy(spaces, privacy))
    )
    period_summaries = explode_periods(
        explode_listing_levels(weighted_summaries, levels), periods
    )
    return (
        merge_summaries(period_summaries, *_PLACE_KEYS, "slot")
        .select(*_PLACE_KEYS, "slot", mean_value())
        .withColumn("label", day_or_night("mean_value", threshold))
    )


def classify_timeslots(
    spark: SparkSession,
    data_dir: str,
    *,
    levels: Sequence[str] = PLACE_LEVELS,
    privacy: Sequence[str] = PRIVACY_CLASSES,
    periods: Sequence[int] = SLOT_PERIODS,
    threshold: float = DAYTIME_THRESHOLD,
    as_of: datetime | None = None,
    table: str = "readings",
) -> DataFrame:
    """Label each 15-minute slot daytime or nighttime by its mean temperature, per place.

    Private and public spaces are reported separately. So, unlike in the statistics report, the
    city level also counts only sensors in listed spaces, once per listing. To report on the
    reception stream's output, pass "timeslots" as the ``table``.
    """
    tables = Tables(spark, data_dir)
    labels = label_slots(
        summarize_slots(
            tables.read(table, schemas.READINGS), tables.sensors, periods, as_of
        ),
        tables.spaces,
        levels=levels,
        privacy=privacy,
        periods=periods,
        threshold=threshold,
    )
    return labels.orderBy(*_PLACE_KEYS, "slot")


def city_headline_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city's label for the last slot with data, per period and privacy class."""
    tables = Tables(spark, data_dir)
    summaries = summarize_slots(tables.readings, tables.sensors, SLOT_PERIODS)
    return (
        label_slots(summaries, tables.spaces, levels=[CITY])
        .groupBy("period_days", "privacy")
        .agg(F.max(F.struct("slot", "mean_value", "label")).alias("highest"))
        .select("period_days", "privacy", "highest.*")
    )


def get_observed_slots(readings: DataFrame) -> DataFrame:
    """Return the distinct slots that have any temperature reading. There are at most 97."""
    return (
        filter_temperatures(readings).select(time_slot("ts").alias("slot")).distinct()
    )


def _explode_values(small_df: DataFrame) -> Column:
    """Explode each row over the values of a single-column DataFrame, which must be very small."""
    return F.explode(small_df.agg(F.collect_list(small_df.columns[0])).scalar())


def build_chart_grid(
    readings: DataFrame, sensors: DataFrame, spaces: DataFrame
) -> DataFrame:
    """Build the dense grid for the time slot chart, with a null label for cells without readings.

    Each privacy class has a row for every space with recent temperature readings, so that both
    charts align. A municipality gets a row only if it has recent readings in that class.
    """
    summaries = materialize(summarize_slots(readings, sensors, SLOT_PERIODS))
    labels = label_slots(summaries, spaces, levels=[SPACE, MUNICIPALITY])
    privacy_classes = filter_by_privacy(spaces).select("privacy").distinct()

    active_spaces = explode_periods(summaries, SLOT_PERIODS).select(
        "period_days", "space_id"
    )
    active_spaces = active_spaces.distinct()
    space_rows = active_spaces.select(
        "period_days",
        _explode_values(privacy_classes).alias("privacy"),
        F.lit(SPACE).alias("place_level"),
        F.col("space_id").alias("place_id"),
    )
    space_listings = with_listing(active_spaces, filter_by_privacy(spaces))
    municipality_rows = (
        explode_listing_levels(space_listings, [MUNICIPALITY])
        .select(*_PLACE_KEYS)
        .distinct()
    )
    return (
        space_rows.unionByName(municipality_rows)
        .withColumn("slot", _explode_values(get_observed_slots(readings)))
        .join(labels, [*_PLACE_KEYS, "slot"], "left")
        .select(*_PLACE_KEYS, "slot", "label")
    )


def slot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full place-by-slot grid for the time slot chart, including empty cells."""
    tables = Tables(spark, data_dir)
    return build_chart_grid(tables.readings, tables.sensors, tables.spaces)
