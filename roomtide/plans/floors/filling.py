"""Temperature imputation for silent (non-reporting) sensors from their neighbours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.domain import NEIGHBOUR_RADIUS
from roomtide.functions.clock import DAY
from roomtide.operators.joins import union_all
from roomtide.operators.spatial import has_position, join_within_radius
from roomtide.plans.floors.recent import compute_recent_means
from roomtide.sources.scratch import materialize
from roomtide.sources.tables import Tables

_POSITION_KEYS = ["space_id", "x", "y"]


def _group_by_position(sensors: DataFrame) -> DataFrame:
    """Merge co-located sensors, which share all neighbours, into one row weighted by count."""
    return (
        sensors.filter(has_position())
        .groupBy(*_POSITION_KEYS)
        .agg(
            F.min("sensor_id").alias("site"),
            F.count("*").alias("weight"),
            F.avg("temperature").alias("temperature"),
        )
    )


def _propagate_by_hop(edges: DataFrame) -> DataFrame:
    """Propagate temperatures by breadth-first search, one hop per iteration.

    A hop can only revisit sites in the previous two frontiers, so only those are anti-joined.
    """
    weighted_mean = F.sum(F.col("weight") * F.col("temperature")) / F.sum("weight")
    outgoing_edges = edges.withColumn("temperature", F.col("measured")).dropna(
        subset="temperature"
    )
    frontiers: list[DataFrame] = []
    while not frontiers or not frontiers[-1].isEmpty():
        frontier = outgoing_edges.groupBy("site").agg(
            weighted_mean.alias("temperature")
        )
        for visited in frontiers[-2:]:
            frontier = frontier.join(visited, "site", "left_anti")
        frontiers.append(
            materialize(frontier.withColumn("hops", F.lit(len(frontiers) + 1)))
        )
        outgoing_edges = edges.join(
            frontiers[-1].withColumnRenamed("site", "source"), "source"
        )
    return union_all(*frontiers)


def impute_temperatures(
    means: DataFrame, sensors: DataFrame, radius: float
) -> DataFrame:
    """Return reporting sensors at 0 ``hops``, plus imputed rows for all reachable silent ones."""
    reporting = materialize(means.withColumnRenamed("mean_value", "temperature"))
    silent = (
        sensors.join(reporting.select("space_id").distinct(), "space_id")
        .join(reporting, "sensor_id", "left_anti")
        .withColumn("temperature", F.lit(None).cast("double"))
    )
    silent_sites = _group_by_position(silent)
    edges = join_within_radius(
        _group_by_position(reporting).union(silent_sites), silent_sites, radius
    ).select(
        F.col("a.site").alias("source"),
        "a.weight",
        F.col("a.temperature").alias("measured"),
        "b.site",
    )
    reachable_sites = _propagate_by_hop(materialize(edges))

    columns = ["sensor_id", "space_id", "hops", "temperature"]
    imputed = (
        silent.drop("temperature")
        .join(silent_sites.select(*_POSITION_KEYS, "site"), _POSITION_KEYS)
        .join(reachable_sites, "site")
    )
    return (
        reporting.withColumn("hops", F.lit(0))
        .select(*columns)
        .union(imputed.select(*columns))
    )


def fill_silent_sensors(
    spark: SparkSession, data_dir: str, *, radius: float = NEIGHBOUR_RADIUS
) -> DataFrame:
    """Impute the last day's temperature at silent sensors from their neighbours.

    ``hops`` is the shortest path length to a reporting sensor. A silent sensor gets the mean of
    its neighbours that are one hop closer. Unreachable sensors are omitted.
    """
    tables = Tables(spark, data_dir)
    means = compute_recent_means(tables.readings, tables.sensors, DAY)
    return impute_temperatures(means, tables.sensors, radius)
