"""Sketch-based estimates whose memory use does not grow with the number of readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtide.domain import REPORT_PERIODS
from roomtide.functions.clock import utc_date
from roomtide.functions.numbers import floor_div, normalize_zero
from roomtide.operators.periods import explode_periods, get_latest_time, with_age
from roomtide.operators.places import with_municipality, with_space
from roomtide.operators.readings import (
    filter_finite_measurements,
    filter_by_type,
    filter_valid_readings,
    with_sensor_id,
)
from roomtide.sources.scratch import output_folder
from roomtide.sources.tables import Tables, overwrite_table

# A sketch's rank error is at most 0.2%. Reducing it to 100 evenly spaced quantiles adds 0.5%.
QUANTILE_ACCURACY = 500
QUANTILE_POINTS = 100
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# A HyperLogLog (HLL) sketch of 2 ** 14 registers takes 16 kB and has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
SENSOR_WINDOW_DAYS = {"day_sensors": 1, "week_sensors": 7, "month_sensors": 30}

# Tracking this many values bounds each count's error to 0.2% of the total. A 1.5% threshold thus
# returns all values with a share of at least 2% and none under 1%. At most 66 values can meet it.
MAX_TRACKED_VALUES = 1000
HEAVY_HITTER_MIN_SHARE = 0.015
MAX_RETURNED_VALUES = 100


def period_quantiles(
    readings: DataFrame, sensors: DataFrame, spaces: DataFrame, periods: Sequence[int]
) -> DataFrame:
    """Estimate quantiles per municipality, sensor type and period.

    Builds one sketch per municipality, sensor type, age and listing count. Sketches do not support
    weights, so each is converted to weighted quantile points, which are then merged.
    """
    keys = ["municipality", "sensor_type"]
    enriched = with_space(
        with_age(filter_valid_readings(readings), periods, get_latest_time(readings)),
        sensors,
    )
    probabilities = [(i + 0.5) / QUANTILE_POINTS for i in range(QUANTILE_POINTS)]
    sketches = (
        with_municipality(enriched, spaces)
        .groupBy(*keys, "age_days", "listing_count")
        .agg(
            F.sum("listing_count").alias("weight"),
            F.percentile_approx("measurement", probabilities, QUANTILE_ACCURACY).alias(
                "points"
            ),
        )
    )
    group_window = Window.partitionBy(*keys, "period_days")
    cumulative_share = F.sum("weight").over(group_window.orderBy("point")) / F.sum(
        "weight"
    ).over(group_window)
    estimates = [
        F.min(F.when(F.col("share_up_to") >= probability, F.col("point"))).alias(name)
        for name, probability in QUANTILES.items()
    ]
    return (
        explode_periods(sketches, periods)
        .select(*keys, "period_days", "weight", F.explode("points").alias("point"))
        .withColumn("share_up_to", cumulative_share)
        .groupBy(*keys, "period_days")
        .agg(
            floor_div(F.sum("weight"), QUANTILE_POINTS).alias("reading_count"),
            *estimates,
        )
    )


def approx_period_percentiles(
    spark: SparkSession, data_dir: str, *, periods: Sequence[int] = REPORT_PERIODS
) -> DataFrame:
    """Estimate p05, p50 and p95 per municipality, type and trailing period, for a dashboard."""
    tables = Tables(spark, data_dir)
    return period_quantiles(tables.readings, tables.sensors, tables.spaces, periods)


def daily_sensor_sketches(readings: DataFrame) -> DataFrame:
    """Compute the reading count and a mergeable HLL sketch of sensor ids per type and date."""
    return (
        with_sensor_id(filter_by_type(readings))
        .groupBy("sensor_type", utc_date("ts").alias("reading_date"))
        .agg(
            F.count("*").alias("reading_count"),
            F.hll_sketch_agg("sensor_id", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )


def trailing_sensor_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sensors in the trailing day, week and month for each date with a sketch."""
    days_later = F.col("days_later")

    def estimate_distinct(days: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(F.when(days_later < days, F.col("sketch")))
        )

    return (
        sketches.withColumn(
            "days_later",
            F.explode(F.lit(list(range(max(SENSOR_WINDOW_DAYS.values()))))),
        )
        .groupBy(
            "sensor_type", F.date_add("reading_date", days_later).alias("reading_date")
        )
        .agg(
            F.sum(F.when(days_later == 0, F.col("reading_count"))).alias(
                "reading_count"
            ),
            *(
                estimate_distinct(days).alias(name)
                for name, days in SENSOR_WINDOW_DAYS.items()
            ),
        )
        .filter(F.col("reading_count").isNotNull())
    )


def approx_reporting_sensors(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Estimate how many distinct sensors reported per day, week and month.

    Overwrites the ``daily_sensor_sketches`` table and computes all estimates from it.
    """
    sketches = daily_sensor_sketches(Tables(spark, data_dir).readings)
    stored_sketches = overwrite_table(
        sketches, output_folder(spark, out_dir), "daily_sensor_sketches"
    )
    return trailing_sensor_counts(stored_sketches)


def daily_heavy_hitters(readings: DataFrame) -> DataFrame:
    """Find the values that make up about 1.5% or more of the readings per type and date."""
    top_values = F.call_function(
        "approx_top_k",
        normalize_zero("measurement"),
        F.lit(MAX_RETURNED_VALUES),
        F.lit(MAX_TRACKED_VALUES),
    )
    heavy_hitters = F.filter(
        "top",
        lambda entry: entry["count"] >= F.col("total_count") * HEAVY_HITTER_MIN_SHARE,
    )
    return (
        filter_finite_measurements(filter_by_type(readings))
        .groupBy("sensor_type", utc_date("ts").alias("reading_date"))
        .agg(F.count("*").alias("total_count"), top_values.alias("top"))
        .withColumn("listed", F.sort_array(heavy_hitters))
        .select(
            "sensor_type",
            "reading_date",
            "total_count",
            F.col("listed.item").alias("measurements"),
            F.col("listed.count").alias("estimated_counts"),
        )
    )


def approx_frequent_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent unrounded values per type and day, in bounded memory."""
    return daily_heavy_hitters(Tables(spark, data_dir).readings)
