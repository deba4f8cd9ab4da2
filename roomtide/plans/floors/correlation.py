"""Temperature correlation between neighbouring sensors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.domain import NEIGHBOUR_RADIUS
from roomtide.functions.numbers import TOLERANCE, clamp
from roomtide.operators.readings import filter_temperatures
from roomtide.operators.spatial import join_within_radius
from roomtide.operators.summaries import hourly_means
from roomtide.sources.scratch import materialize
from roomtide.sources.tables import Tables


def _has_variance(mean_col: str) -> Column:
    return F.max(mean_col) - F.min(mean_col) >= TOLERANCE


def correlate_neighbours(
    readings: DataFrame, sensors: DataFrame, radius: float, min_hours: int
) -> DataFrame:
    """Compute the Pearson correlation of hourly means for each pair of neighbours.

    Pairs come from a grid-based spatial join on the registry. Hourly means are joined afterwards,
    so cost scales with the number of neighbour pairs, not quadratically with sensors per space.
    """
    means = materialize(hourly_means(filter_temperatures(readings), "sensor_id"))
    eligible_sensors = (
        means.groupBy("sensor_id").count().filter(F.col("count") >= min_hours)
    )
    candidates = sensors.join(eligible_sensors, "sensor_id", "left_semi")
    pairs = (
        join_within_radius(candidates, candidates, radius)
        .withColumns(
            {"sensor_a": F.col("a.sensor_id"), "sensor_b": F.col("b.sensor_id")}
        )
        .filter(F.col("sensor_a") < F.col("sensor_b"))
    )
    stddev_product = F.stddev_pop("mean_a") * F.stddev_pop("mean_b")
    correlation = clamp(
        F.try_divide(F.covar_pop("mean_a", "mean_b"), stddev_product), -1.0, 1.0
    )
    return (
        pairs.join(means.toDF("sensor_a", "hour_start", "mean_a"), "sensor_a")
        .join(
            means.toDF("sensor_b", "hour_start", "mean_b"), ["sensor_b", "hour_start"]
        )
        .groupBy("sensor_a", "sensor_b", "space_id", "distance")
        .agg(
            F.count("*").alias("shared_hours"),
            F.when(
                _has_variance("mean_a") & _has_variance("mean_b"), correlation
            ).alias("correlation"),
        )
        .filter(F.col("shared_hours") >= min_hours)
    )


def neighbour_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    radius: float = NEIGHBOUR_RADIUS,
    min_hours: int = 12
) -> DataFrame:
    """Correlate the hourly temperatures of nearby sensors.

    A correlation near 1 suggests that one of them is redundant, and a low one that a sensor's
    registered position is wrong. It is null if either series is constant.
    """
    tables = Tables(spark, data_dir)
    return correlate_neighbours(tables.readings, tables.sensors, radius, min_hours)
