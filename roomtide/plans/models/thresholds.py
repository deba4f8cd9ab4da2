"""Per-space thresholds between night and day temperatures."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtide.domain import DAYTIME_THRESHOLD
from roomtide.functions.clock import time_slot
from roomtide.functions.labels import day_or_night
from roomtide.functions.numbers import TOLERANCE
from roomtide.operators.places import with_space
from roomtide.operators.readings import filter_plausible_temperatures
from roomtide.sources.scratch import materialize
from roomtide.sources.tables import Tables


def compute_daily_curves(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute the ``mean_value`` of plausible temperatures per space and slot, across all days."""
    return (
        with_space(filter_plausible_temperatures(readings), sensors)
        .groupBy("space_id", time_slot("ts").alias("slot"))
        .agg(F.avg("measurement").alias("mean_value"))
    )


def find_best_splits(slot_means: DataFrame) -> DataFrame:
    """Split each space's slot means into a lower and an upper group, minimizing squared error.

    In one dimension the optimum is a split point in the sorted values. A space has at most 97, so
    the search is exhaustive. Well-separated, evenly sized groups give the largest error reduction.
    """
    sorted_window = Window.partitionBy("space_id").orderBy("mean_value", "slot")
    lower_window = sorted_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    upper_window = sorted_window.rowsBetween(1, Window.unboundedFollowing)
    full_window = sorted_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    night = F.col("night_level")
    day = F.col("day_level")
    night_slots = F.col("night_slots")
    error_reduction = (
        night_slots * (1 - night_slots / F.col("slot_count")) * (day - night) ** 2
    )
    candidate_splits = slot_means.select(
        "space_id",
        F.count("*").over(full_window).cast("int").alias("slot_count"),
        F.count("*").over(lower_window).alias("night_slots"),
        F.avg("mean_value").over(lower_window).alias("night_level"),
        F.avg("mean_value").over(upper_window).alias("day_level"),
        (
            F.max("mean_value").over(full_window)
            - F.min("mean_value").over(full_window)
        ).alias("span"),
    )
    gap_to_best = (
        F.max(error_reduction).over(Window.partitionBy("space_id")) - error_reduction
    )
    return (
        candidate_splits.filter((F.col("span") > TOLERANCE) & day.isNotNull())
        .withColumn("shortfall", gap_to_best)
        .filter(F.col("shortfall") <= TOLERANCE)
        .groupBy("space_id", "slot_count")
        .agg(
            F.min_by(night, night_slots).alias("night_level"),
            F.min_by(day, night_slots).alias("day_level"),
        )
        .withColumn("threshold", (night + day) / 2)
    )


def learn_day_night_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a day/night temperature threshold per space, to use instead of the fixed one.

    Spaces whose slots all have the same mean have no threshold and are omitted.
    """
    tables = Tables(spark, data_dir)
    return find_best_splits(compute_daily_curves(tables.readings, tables.sensors))


def label_by_learned_threshold(slot_means: DataFrame) -> DataFrame:
    """Label each slot using its space's learned threshold, falling back to the fixed one."""
    return (
        slot_means.join(find_best_splits(slot_means), "space_id", "left")
        .fillna({"threshold": DAYTIME_THRESHOLD})
        .select("space_id", "slot", "mean_value", "threshold")
        .withColumn("label", day_or_night("mean_value", F.col("threshold")))
        .withColumn("fixed_label", day_or_night("mean_value"))
    )


def learned_slot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each space's slots using both its learned threshold and the fixed threshold.

    The fixed threshold misses the daily cycle of spaces that never cross 19.5 degrees, such as
    cellars (always below) and server rooms (always above).
    """
    tables = Tables(spark, data_dir)
    return label_by_learned_threshold(
        materialize(compute_daily_curves(tables.readings, tables.sensors))
    )
