"""Rankings and period-over-period comparisons of places."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtide.arguments import validate_periods
from roomtide.domain import REPORT_PERIODS
from roomtide.functions.clock import DAY
from roomtide.operators.periods import get_latest_time, filter_trailing_period, with_age
from roomtide.operators.places import (
    weight_by_listing_count,
    with_municipality,
    with_space,
)
from roomtide.operators.readings import filter_temperatures, filter_valid_readings
from roomtide.operators.summaries import count_where, mean_value, mean_where, summarize
from roomtide.sources.tables import Tables

# Round means to this many decimals before ranking, so that summation order cannot break a tie.
rank_extreme_spaces = 9


def extreme_spaces(
    readings: DataFrame, sensors: DataFrame, spaces: DataFrame, *, days: int, count: int
) -> DataFrame:
    """Return the top and bottom ``count`` spaces by mean temperature in each municipality."""
    recent_readings = with_space(
        filter_trailing_period(filter_temperatures(readings), days * DAY), sensors
    )
    space_means = summarize(recent_readings, "space_id").select(
        "space_id", "reading_count", mean_value()
    )
    rounded_mean = F.round("mean_value", rank_extreme_spaces)
    sort_key = F.when(F.col("side") == "warmest", -rounded_mean).otherwise(rounded_mean)
    rank_window = Window.partitionBy("municipality", "side").orderBy(
        sort_key, "space_id"
    )
    return (
        with_municipality(space_means, spaces)
        .withColumn("side", F.explode(F.lit(["warmest", "coldest"])))
        .withColumn("place_no", F.row_number().over(rank_window))
        .filter(F.col("place_no") <= count)
        .select(
            "municipality",
            "side",
            "place_no",
            "space_id",
            "reading_count",
            "mean_value",
        )
    )


def warmest_and_coldest_spaces(
    spark: SparkSession, data_dir: str, *, days: int = 7, count: int = 3
) -> DataFrame:
    """Rank the warmest and the coldest spaces of each municipality over the last ``days`` days.

    A space is ranked once in each municipality that lists it. Ties go to the smaller space id.
    """
    tables = Tables(spark, data_dir)
    return extreme_spaces(
        tables.readings, tables.sensors, tables.spaces, days=days, count=count
    )


def compare_periods(
    readings: DataFrame, sensors: DataFrame, spaces: DataFrame, periods: Sequence[int]
) -> DataFrame:
    """Compute current and previous period counts and means per municipality and sensor type."""
    periods = validate_periods(periods)
    age_buckets = [*periods, *(2 * days for days in periods)]
    readings_with_age = with_space(
        with_age(
            filter_valid_readings(readings), age_buckets, get_latest_time(readings)
        ),
        sensors,
    )
    is_current = F.col("age_days") <= F.col("period_days")
    by_space = summarize(readings_with_age, "space_id", "sensor_type", "age_days")
    return (
        weight_by_listing_count(with_municipality(by_space, spaces))
        .withColumn("period_days", F.explode(F.lit(list(periods))))
        .filter(F.col("age_days") <= 2 * F.col("period_days"))
        .groupBy("municipality", "sensor_type", "period_days")
        .agg(
            count_where(is_current).alias("current_count"),
            count_where(~is_current).alias("previous_count"),
            mean_where(is_current).alias("current_mean"),
            mean_where(~is_current).alias("previous_mean"),
        )
        .withColumn("mean_change", F.col("current_mean") - F.col("previous_mean"))
    )


def period_over_period_change(
    spark: SparkSession, data_dir: str, *, periods: Sequence[int] = REPORT_PERIODS
) -> DataFrame:
    """Compare each municipality's means over a trailing period with the previous period."""
    tables = Tables(spark, data_dir)
    return compare_periods(tables.readings, tables.sensors, tables.spaces, periods)
