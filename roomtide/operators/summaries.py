"""Mergeable summaries of measurements: count, sum, minimum and maximum.

Jobs pre-aggregate readings once, at the finest grain they need and before any shuffle. Rollups
merge these summaries, so every mean stays weighted by reading count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions import ColumnOrName
from roomtide.functions.clock import HOUR, floor_time


def summary_aggregates() -> list[Column]:
    """Return the aggregate expressions that summarize a group's ``measurement``."""
    return [
        F.count("*").alias("reading_count"),
        F.sum("measurement").alias("value_sum"),
        F.min("measurement").alias("min_value"),
        F.max("measurement").alias("max_value"),
    ]


def summary_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge a group's summaries into one."""
    return [
        F.sum("reading_count").alias("reading_count"),
        F.sum("value_sum").alias("value_sum"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]


def summarize(readings: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate readings into one summary per group."""
    return readings.groupBy(*keys).agg(*summary_aggregates())


def as_summaries(readings: DataFrame, *keys: str) -> DataFrame:
    """Convert each reading to the summary schema without aggregating."""
    value_cols = [
        F.col("measurement").alias(name)
        for name in ("value_sum", "min_value", "max_value")
    ]
    return readings.select(*keys, F.lit(1).alias("reading_count"), *value_cols)


def merge_summaries(summaries: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Merge summaries into one per group."""
    return summaries.groupBy(*keys).agg(*summary_merge_aggregates())


def mean_value() -> Column:
    """Return the mean of a summary."""
    return (F.col("value_sum") / F.col("reading_count")).alias("mean_value")


def statistics() -> list[ColumnOrName]:
    """Return a summary's report columns: count, maximum, minimum and mean."""
    return ["reading_count", "max_value", "min_value", mean_value()]


def count_where(condition: Column) -> Column:
    """Sum the reading counts of a group's summaries that match ``condition``."""
    return F.sum(F.when(condition, F.col("reading_count")).otherwise(0))


def mean_where(condition: Column) -> Column:
    """Return the mean over a group's summaries that match ``condition``, or null if none do."""
    return F.try_divide(
        F.sum(F.when(condition, F.col("value_sum"))), count_where(condition)
    )


def hour_start() -> Column:
    """Truncate a reading's timestamp to the hour, for use as a grouping key."""
    return floor_time("ts", HOUR).alias("hour_start")


def hourly_means(readings: DataFrame, key: str) -> DataFrame:
    """Compute ``mean_value`` grouped by ``key`` and ``hour_start``."""
    return summarize(readings, key, hour_start()).select(
        key, "hour_start", mean_value()
    )
