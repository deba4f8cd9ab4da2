"""Infer the heating schedules of spaces from their daily temperature curves."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtide.domain import DAYTIME, PRIVATE, PUBLIC, SLOT_PERIODS
from roomtide.functions.clock import MIDNIGHT_SLOT, is_weekend, time_slot
from roomtide.functions.labels import day_or_night, first_matching_label
from roomtide.functions.numbers import TOLERANCE
from roomtide.operators.places import (
    filter_by_privacy,
    weight_by_listing_count,
    with_listing,
    with_space,
)
from roomtide.operators.readings import filter_temperatures
from roomtide.operators.summaries import (
    count_where,
    mean_value,
    mean_where,
    summary_merge_aggregates,
    summarize,
)
from roomtide.plans.reports.timeslots import summarize_slots
from roomtide.sources.tables import Tables

MONTH, YEAR = SLOT_PERIODS


def find_daytime_runs(summaries: DataFrame) -> DataFrame:
    """Find consecutive daytime slots (gaps and islands), given one summary per space and slot."""
    is_daytime = (F.col("slot") != MIDNIGHT_SLOT) & (
        day_or_night(mean_value()) == DAYTIME
    )
    daytime_row_number = F.row_number().over(
        Window.partitionBy("space_id").orderBy("slot")
    )
    return (
        summaries.filter(is_daytime)
        .withColumn("slots_skipped", F.col("slot") - daytime_row_number)
        .groupBy("space_id", "slots_skipped")
        .agg(
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
            *summary_merge_aggregates()
        )
        .select("space_id", "first_slot", "last_slot", "reading_count", mean_value())
    )


def daytime_periods(
    spark: SparkSession, data_dir: str, *, days: int = MONTH
) -> DataFrame:
    """Return each space's heating schedule as runs of consecutive slots at daytime temperature.

    A run ends at a nighttime slot, at a slot with no temperature readings, or at midnight.
    """
    tables = Tables(spark, data_dir)
    return find_daytime_runs(summarize_slots(tables.readings, tables.sensors, [days]))


def find_label_changes(summaries: DataFrame, recent_days: int) -> DataFrame:
    """Find each space's slots whose label differs between recent and earlier summaries."""
    is_recent = F.col("age_days") <= recent_days
    return (
        summaries.groupBy("space_id", "slot")
        .agg(
            mean_where(is_recent).alias("recent_mean"),
            mean_where(~is_recent).alias("earlier_mean"),
        )
        .withColumn("recent_label", day_or_night("recent_mean"))
        .withColumn("earlier_label", day_or_night("earlier_mean"))
        .filter(F.col("recent_label") != F.col("earlier_label"))
    )


def slot_label_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report slots whose day or night label in the last month differs from the rest of the year."""
    tables = Tables(spark, data_dir)
    return find_label_changes(
        summarize_slots(tables.readings, tables.sensors, [MONTH, YEAR]), MONTH
    )


def compute_privacy_curves(
    readings: DataFrame, sensors: DataFrame, spaces: DataFrame
) -> DataFrame:
    """Compute private and public mean temperatures per municipality, weekend flag and slot."""
    by_space = summarize(
        with_space(filter_temperatures(readings), sensors),
        "space_id",
        is_weekend("ts").alias("is_weekend"),
        time_slot("ts").alias("slot"),
    )
    is_private = F.col("privacy") == PRIVATE
    is_public = F.col("privacy") == PUBLIC
    mean_diff = F.col("private_mean") - F.col("public_mean")
    warmer_class = first_matching_label(
        neither=F.abs(mean_diff) <= TOLERANCE,
        private=mean_diff > 0,
        public=mean_diff < 0,
    )
    return (
        weight_by_listing_count(with_listing(by_space, filter_by_privacy(spaces)))
        .groupBy("municipality", "is_weekend", "slot")
        .agg(
            count_where(is_private).alias("private_count"),
            count_where(is_public).alias("public_count"),
            mean_where(is_private).alias("private_mean"),
            mean_where(is_public).alias("public_mean"),
        )
        .withColumn("warmer", warmer_class)
    )


def privacy_slot_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily curves of private and public spaces, on weekdays and at weekends."""
    tables = Tables(spark, data_dir)
    return compute_privacy_curves(tables.readings, tables.sensors, tables.spaces)
