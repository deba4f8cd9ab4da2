"""Statistics with iterative sigma clipping, so that faulty sensors do not distort them.

Readings are scanned once to count each distinct value. All clipping runs on those counts.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtide.domain import HUMIDITY, TEMPERATURE
from roomtide.functions.numbers import TOLERANCE, clamp
from roomtide.operators.joins import lookup_join, union_all
from roomtide.operators.places import with_space
from roomtide.operators.readings import filter_valid_readings
from roomtide.sources.scratch import materialize
from roomtide.sources.tables import Tables

_KEYS = ["space_id", "sensor_type"]

# Groups with a magnitude above _HUGE are divided by _HUGE_UNIT to avoid overflow when squaring.
_HUGE, _HUGE_UNIT = 2.0**400, 2.0**600


def _describe(value_counts: DataFrame, bounds: DataFrame) -> DataFrame:
    """Compute summary statistics and standard deviation within each group's bounds, in one pass.

    Spark's variance is numerically stable but does not support weights. Values with the same
    frequency are aggregated first, leaving a few partial aggregates per group to merge.
    """
    value = F.col("measurement")
    weight = F.col("weight")
    group_window = Window.partitionBy(*_KEYS)

    def compute_moments(scale: float) -> Column:
        mean = F.avg(value / scale)
        variance = F.var_pop(value / scale)
        return F.struct(
            mean.alias("mean"), variance.alias("variance"), F.lit(scale).alias("unit")
        )

    needs_scaling = (
        F.max(F.greatest(F.abs("min_value"), F.abs("max_value"))).over(group_window)
        > _HUGE
    )
    group_mean = F.sum(weight * F.col("own.mean")).over(group_window) / F.sum(
        weight
    ).over(group_window)
    partial_stats = (
        lookup_join(value_counts, bounds, _KEYS)
        .filter(value.between(F.col("low"), F.col("high")))
        .groupBy(*_KEYS, "count")
        .agg(
            F.sum("count").alias("weight"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            compute_moments(1.0).alias("plain"),
            compute_moments(_HUGE_UNIT).alias("scaled"),
        )
        .withColumn(
            "own", F.when(needs_scaling, F.col("scaled")).otherwise(F.col("plain"))
        )
        .withColumn("mean", group_mean)
    )
    sum_of_squares = F.sum(
        weight * (F.col("own.variance") + (F.col("own.mean") - F.col("mean")) ** 2)
    )
    min_value = F.min("min_value")
    max_value = F.max("max_value")
    scale = F.max("own.unit")
    return partial_stats.groupBy(*_KEYS).agg(
        F.sum(weight).alias("kept_count"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
        clamp(F.max("mean") * scale, min_value, max_value).alias("mean_value"),
        (F.sqrt(sum_of_squares / F.sum(weight)) * scale).alias("deviation"),
    )


def clip_outliers(readings: DataFrame, deviations: float) -> DataFrame:
    """Remove outliers until convergence and return statistics per ``space_id`` and ``sensor_type``.

    An outlier is more than ``deviations`` standard deviations from the mean of the remaining
    values. Each iteration narrows all groups' bounds at once and skips groups that have converged.
    """
    if deviations <= 1:
        raise ValueError(
            "clipping at one deviation or less could discard a whole group"
        )
    value_counts = materialize(readings.groupBy(*_KEYS, "measurement").count())
    totals = materialize(
        value_counts.groupBy(*_KEYS).agg(F.sum("count").alias("total_count"))
    )
    max_distance = F.col("deviation") * deviations + TOLERANCE
    lower_bound = F.greatest("min_value", F.col("mean_value") - max_distance).alias(
        "low"
    )
    upper_bound = F.least("max_value", F.col("mean_value") + max_distance).alias("high")
    has_outliers = (lower_bound > F.col("min_value")) | (
        upper_bound < F.col("max_value")
    )

    bounds = totals.withColumns({"low": F.lit(-math.inf), "high": F.lit(math.inf)})
    converged = []
    while not converged or not bounds.isEmpty():
        group_stats = materialize(_describe(value_counts, bounds))
        converged.append(
            group_stats.filter(~has_outliers).withColumn(
                "rounds", F.lit(len(converged))
            )
        )
        bounds = group_stats.filter(has_outliers).select(
            *_KEYS, lower_bound, upper_bound
        )
    discarded_count = (F.col("total_count") - F.col("kept_count")).alias(
        "discarded_count"
    )
    return (
        union_all(*converged)
        .join(totals, _KEYS)
        .select(
            *_KEYS,
            "rounds",
            "kept_count",
            discarded_count,
            "min_value",
            "max_value",
            "mean_value"
        )
    )


def clipped_statistics(
    spark: SparkSession, data_dir: str, *, deviations: float = 3.0
) -> DataFrame:
    """Compute sigma-clipped temperature and humidity statistics per space.

    Removing extreme outliers shrinks the standard deviation and exposes milder ones, so clipping
    repeats until none remain. The ``rounds`` column counts the iterations that removed readings.
    """
    tables = Tables(spark, data_dir)
    space_readings = with_space(
        filter_valid_readings(tables.readings, [TEMPERATURE, HUMIDITY]), tables.sensors
    )
    return clip_outliers(space_readings, deviations)
