"""Spatial joins between nearby points in the same space."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.numbers import TOLERANCE, is_finite


def has_position() -> Column:
    """Return whether both coordinates are finite."""
    return is_finite("x") & is_finite("y")


def join_within_radius(left: DataFrame, right: DataFrame, radius: float) -> DataFrame:
    """Join left and right points in the same space that are at most ``radius`` apart.

    Both sides need ``space_id``, ``x`` and ``y``. The result has ``space_id``, the ``distance``,
    and the two rows as the structs ``a`` and ``b``. Grid cells are part of the join key, so each
    left point is compared only with points in nearby cells, avoiding a cross join per space.
    """
    padded_radius = radius * (1 + TOLERANCE)

    def to_cell_index(coordinate: Column) -> Column:
        return F.floor(coordinate / (2 * radius))

    def explode_nearby_cells(axis: str) -> Column:
        return F.explode(
            F.sequence(
                to_cell_index(F.col(axis) - padded_radius),
                to_cell_index(F.col(axis) + padded_radius),
            )
        )

    left_cells = (
        left.filter(has_position())
        .select("space_id", F.struct("*").alias("a"))
        .withColumn("cell_x", explode_nearby_cells("a.x"))
        .withColumn("cell_y", explode_nearby_cells("a.y"))
    )
    right_cells = right.filter(has_position()).select(
        "space_id",
        F.struct("*").alias("b"),
        to_cell_index(F.col("x")).alias("cell_x"),
        to_cell_index(F.col("y")).alias("cell_y"),
    )
    dx = F.col("a.x") - F.col("b.x")
    dy = F.col("a.y") - F.col("b.y")
    return (
        left_cells.join(right_cells, ["space_id", "cell_x", "cell_y"])
        .select("space_id", "a", "b", F.sqrt(dx * dx + dy * dy).alias("distance"))
        .filter(F.col("distance") <= radius)
    )
