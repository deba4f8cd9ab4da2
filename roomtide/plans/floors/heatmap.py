"""Floor temperature heatmaps, interpolated from nearby sensors."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.clock import DAY
from roomtide.functions.labels import first_matching_label
from roomtide.operators.parsing import filter_accepted, filter_rejected
from roomtide.operators.spatial import has_position
from roomtide.plans.floors.recent import compute_recent_means
from roomtide.sources.scratch import materialize, output_folder
from roomtide.sources.tables import Tables, overwrite_table


def validate_positions(means: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` if a position is missing or overflows the 64-bit integer grid."""
    is_out_of_range = F.greatest(F.abs("x"), F.abs("y")) >= 2.0**63
    reason = first_matching_label(
        no_position=~has_position(), beyond_grid=is_out_of_range
    )
    return means.withColumn("reason", reason)


def interpolate_to_grid(means: DataFrame, spacing: int, radius: float) -> DataFrame:
    """Average the sensors within ``radius`` of each grid point, weighted by 1 / (1 + d * d).

    Each sensor is exploded to its nearby grid points, which avoids a spatial join. Whole metres
    are subtracted as integers to stay exact at magnitudes where doubles lose metre precision.
    """
    max_offset = math.ceil(radius / spacing) * spacing

    def explode_grid_coordinates(axis: str) -> Column:
        grid_floor = F.floor(axis) - F.pmod(F.floor(axis), spacing)
        return F.explode(
            F.sequence(grid_floor - max_offset, grid_floor + max_offset, F.lit(spacing))
        )

    def distance_along(axis: str) -> Column:
        integer_part = F.col(axis).cast("long")
        return F.col(f"grid_{axis}") - integer_part - (F.col(axis) - integer_part)

    dx, dy = distance_along("x"), distance_along("y")
    weight = 1 / (1 + dx * dx + dy * dy)
    return (
        means.withColumn("grid_x", explode_grid_coordinates("x"))
        .withColumn("grid_y", explode_grid_coordinates("y"))
        .filter(F.sqrt(dx * dx + dy * dy) <= radius)
        .groupBy("space_id", "grid_x", "grid_y")
        .agg(
            F.count("*").alias("sensor_count"),
            (F.sum(weight * F.col("mean_value")) / F.sum(weight)).alias("temperature"),
        )
    )


def floor_heatmap(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    spacing: int = 2,
    radius: float = 6.0,
) -> DataFrame:
    """Estimate the last day's temperature on a grid across each space's floor, in metres.

    Overwrites the ``unplaced_sensors`` table with reporting sensors that fail position validation.
    """
    tables = Tables(spark, data_dir)
    means = materialize(
        validate_positions(compute_recent_means(tables.readings, tables.sensors, DAY))
    )
    overwrite_table(
        filter_rejected(means, "sensor_id", "x", "y"),
        output_folder(spark, out_dir),
        "unplaced_sensors",
    )
    return interpolate_to_grid(filter_accepted(means), spacing, radius)
