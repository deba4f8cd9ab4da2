"""Episodes: continuous periods during which a temperature was unusually frequent."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtide.operators.sliding import (
    DASHBOARD_FACTOR,
    SLIDING_HOUR,
    SlidingWindow,
    frequent_values,
)
from roomtide.plans.frequency.snapshots import count_temperatures_per_slide
from roomtide.sources.tables import Tables


def find_frequent_episodes(
    entries: DataFrame, window: SlidingWindow, factor: float
) -> DataFrame:
    """Return one row per value and maximal run of consecutive windows in which it is frequent.

    Uses gaps-and-islands grouping. A value has at most one row per slide here, so its partition
    size is bounded by the time range.
    """
    window_count = F.col("until") - F.col("slide")
    cumulative_count = F.sum(window_count).over(
        Window.partitionBy("measurement").orderBy("slide")
    )
    return (
        frequent_values(entries, window, factor, quiet_windows=True)
        .withColumn("windows_missed", F.col("until") - cumulative_count)
        .groupBy("measurement", "windows_missed")
        .agg(
            window.end_of(F.min("slide")).alias("first_window_end"),
            window.end_of(F.max("until") - 1).alias("last_window_end"),
            F.sum(window_count).alias("window_count"),
            F.max("frequency").alias("peak_frequency"),
        )
        .drop("windows_missed")
    )


def frequent_value_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    factor: float = DASHBOARD_FACTOR,
    window: SlidingWindow = SLIDING_HOUR,
) -> DataFrame:
    """Merge sliding-window snapshots into episodes during which a temperature stayed frequent.

    Windows with no new readings are included, so a pause in the data does not end an episode.
    """
    entries = count_temperatures_per_slide(
        Tables(spark, data_dir).readings, "ts", window
    )
    return find_frequent_episodes(entries, window, factor)
