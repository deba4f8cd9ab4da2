"""Thermal zones: connected components of neighbouring sensors with similar temperatures."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.domain import NEIGHBOUR_RADIUS
from roomtide.functions.clock import DAY
from roomtide.functions.numbers import round_down
from roomtide.operators.components import connected_components
from roomtide.operators.spatial import has_position, join_within_radius
from roomtide.plans.floors.recent import compute_recent_means
from roomtide.sources.scratch import materialize
from roomtide.sources.tables import Tables

# Half a degree plus an epsilon, so rounding error cannot separate means exactly that far apart.
ZONE_TOLERANCE = 0.500001

_POSITION_BAND_KEYS = ["space_id", "x", "y", "band"]


def assign_zones(means: DataFrame, radius: float, tolerance: float) -> DataFrame:
    """Add ``zone_id``, the smallest sensor id in the connected component, and ``zone_size``.

    Co-located sensors whose means fall in the same narrow band form a clique. Each clique is
    collapsed into a single graph node, so shared positions do not inflate the edge count.
    """
    band_width = 2.0 ** math.floor(math.log2(tolerance))
    banded = materialize(means.withColumn("band", round_down("mean_value", band_width)))
    nodes = (
        banded.filter(has_position())
        .groupBy(*_POSITION_BAND_KEYS)
        .agg(
            F.min("sensor_id").alias("node"),
            F.min("mean_value").alias("low"),
            F.max("mean_value").alias("high"),
        )
    )
    temperature_gap = F.greatest(
        F.col("a.low") - F.col("b.high"), F.col("b.low") - F.col("a.high")
    )
    edges = (
        join_within_radius(nodes, nodes, radius)
        .filter((F.col("a.node") < F.col("b.node")) & (temperature_gap <= tolerance))
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    )
    sensor_zones = (
        banded.join(nodes, _POSITION_BAND_KEYS, "left")
        .join(connected_components(edges), "node", "left")
        .withColumn("zone_id", F.coalesce("component", "node", "sensor_id"))
    )
    zone_sizes = sensor_zones.groupBy("zone_id").agg(F.count("*").alias("zone_size"))
    return sensor_zones.join(zone_sizes, "zone_id").select(
        "sensor_id", "space_id", "mean_value", "zone_id", "zone_size"
    )


def thermal_zones(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 7,
    radius: float = NEIGHBOUR_RADIUS,
    tolerance: float = ZONE_TOLERANCE,
) -> DataFrame:
    """Group each space's sensors into zones by last week's mean temperatures.

    Neighbours with means within ``tolerance`` share an edge, and each connected component is a
    zone. A sensor with no edges or no position forms its own zone.
    """
    tables = Tables(spark, data_dir)
    means = compute_recent_means(tables.readings, tables.sensors, days * DAY)
    return assign_zones(means, radius, tolerance)
