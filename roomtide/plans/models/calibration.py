"""Estimate each temperature sensor's constant bias relative to the others in its space.

An hourly mean is modelled as a space-hour level plus a sensor offset. Given the offsets, the
optimal level is a simple average. Substituting it leaves one sparse linear system per space: the
Laplacian of a graph that connects sensors reporting in the same hour. The system is solved with
the preconditioned conjugate gradient method.

The matrix depends only on which sensors report together, so the means are grouped by hour once
and hours with the same sensor set collapse into one row, identified by the ``company`` column.
Each iteration makes a distributed pass over the sensor sets of the unconverged components, then
updates one row per sensor.

A long chain of sensors would need one iteration per edge, so the solver is preconditioned with a
bounded number of edges per sensor: all of them in a small component, a weighted sample in a large
one. The choice of edges affects the iteration count but not the result.

Offsets are only determined up to a constant per connected component, so each component's residuals
must sum to zero. Every iteration re-centres them, or the solver would try to fit rounding error.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.clock import HOUR, time_bucket
from roomtide.functions.numbers import uniform_hash
from roomtide.operators.components import connected_components, smallest_connected
from roomtide.operators.groups import apply_to_groups
from roomtide.operators.joins import broadcast_if_small, union_all
from roomtide.operators.places import with_space
from roomtide.operators.readings import filter_plausible_temperatures
from roomtide.session import runs_in_tasks, task_count
from roomtide.sources.scratch import materialize
from roomtide.sources.tables import Tables

# A system has converged once its squared error is estimated to be within this of the minimum.
CONVERGENCE_TOLERANCE = 1e-20

# Maximum edges sampled per sensor for each of its hours, and maximum retained per sensor in total.
_EDGES_PER_HOUR = 16
_EDGE_SAMPLE_SIZE = 128

_SPACE_HOUR_KEYS = ["space_id", "hour"]


def _hours(hourly_means: DataFrame) -> DataFrame:
    """Collect the sensor means (``reports``) and their average (``level``) per space and hour."""
    reports = F.collect_list(F.struct("sensor_id", "mean_value")).alias("reports")
    by_hour = hourly_means.repartition(*_SPACE_HOUR_KEYS).groupBy(*_SPACE_HOUR_KEYS)
    return by_hour.agg(reports, F.avg("mean_value").alias("level"))


def _count_sensor_sets(space_hours: DataFrame) -> DataFrame:
    """Count the hours per distinct sensor set (``members``) and assign each an ID (``company``)."""
    members = F.sort_array("reports.sensor_id").alias("members")
    sensor_sets = space_hours.dropna(subset=_SPACE_HOUR_KEYS).groupBy(members).count()
    return materialize(
        sensor_sets.withColumn("company", F.monotonically_increasing_id())
    )


def _apply_laplacian(sensor_sets: DataFrame, sensors: DataFrame) -> DataFrame:
    """Multiply the search direction by the graph Laplacian for the components in ``sensors``.

    A sensor's ``effect`` is its direction minus the hour's mean direction, summed over its hours.
    """
    directions = broadcast_if_small(sensors.select("sensor_id", "direction"))

    def join_member_directions(df: DataFrame) -> DataFrame:
        return df.withColumn("sensor_id", F.explode("members")).join(
            directions, "sensor_id"
        )

    active_sets = sensor_sets.join(
        directions, F.col("members")[0] == F.col("sensor_id"), "left_semi"
    )
    levels = (
        join_member_directions(active_sets)
        .groupBy("company")
        .agg(F.avg("direction").alias("level"))
    )
    sets_with_levels = active_sets.join(levels.hint("shuffle_hash"), "company")
    deviation = F.col("count") * (F.col("direction") - F.col("level"))
    return (
        join_member_directions(sets_with_levels)
        .groupBy("sensor_id")
        .agg(F.sum(deviation).alias("effect"))
    )


def _find_sensor_components(sensor_sets: DataFrame) -> DataFrame:
    """Label each sensor with its connected ``component`` in the graph of shared hours."""
    edges = sensor_sets.select(
        F.col("members")[0].alias("a"), F.explode("members").alias("b")
    )
    components = connected_components(materialize(edges.distinct()))
    return components.withColumnRenamed("node", "sensor_id")


def _build_edges(sensor_sets: DataFrame) -> DataFrame:
    """Build edges from each sensor to a ``partner``, weighted (``strength``) by shared hours.

    An hour with n sensors connects each to every other with weight 1 / (2n). If that exceeds the
    edge limit, stratified sampling picks one neighbour per equal-sized stratum and assigns it the
    weight of the whole stratum.
    """
    size = F.size("members").cast("long")
    hour_count = F.col("count")
    neighbour_count = F.greatest(size - 1, F.lit(1))
    sample_count = F.least(
        neighbour_count, hour_count * _EDGES_PER_HOUR, F.lit(_EDGE_SAMPLE_SIZE)
    )
    jitter = F.pmod(F.xxhash64("seed", "place", "draw"), neighbour_count)
    neighbour_index = F.call_function(
        "div", F.col("draw") * neighbour_count + jitter, sample_count
    )
    neighbour = F.get(
        "members", ((F.col("place") + 1 + neighbour_index) % size).cast("int")
    )
    return (
        sensor_sets.withColumn("seed", F.xxhash64("members"))
        .select("*", F.posexplode("members").alias("place", "sensor_id"))
        .withColumn("draw", F.explode(F.sequence(F.lit(0), sample_count - 1)))
        .groupBy("sensor_id", neighbour.alias("partner"))
        .agg(
            F.sum(hour_count * (size - 1) / (2 * size * sample_count)).alias("strength")
        )
    )


def _sample_edges(sensor_sets: DataFrame) -> DataFrame:
    """Return a priority sample of each sensor's edges as ``partners`` and ``strengths`` arrays.

    Heavy edges keep their weight. Sampled light edges are upweighted to compensate for dropped ones.
    """
    priority = F.col("strength") / uniform_hash(0, "sensor_id", "partner")
    edge = F.struct(priority.alias("priority"), "partner", "strength")
    sampled = F.slice("ranked", 1, _EDGE_SAMPLE_SIZE)
    threshold = F.get("ranked", _EDGE_SAMPLE_SIZE)["priority"]
    weights = F.transform(
        sampled["strength"], lambda weight: F.greatest(weight, threshold)
    )
    return (
        _build_edges(sensor_sets)
        .groupBy("sensor_id")
        .agg(F.sort_array(F.collect_list(edge), asc=False).alias("ranked"))
        .select(
            "sensor_id",
            sampled["partner"].alias("partners"),
            weights.alias("strengths"),
        )
    )


@runs_in_tasks
def _apply_preconditioner(sensors: pd.DataFrame, residual: np.ndarray) -> np.ndarray:
    """Solve for the offsets that explain ``residual`` using only the sampled edges.

    A component that sampling disconnects is shifted as if one shared hour connected it to the rest.
    """
    size = len(sensors)
    src = np.repeat(np.arange(size), sensors["partners"].map(len))
    dst = pd.Index(sensors["sensor_id"]).get_indexer(
        np.concatenate(sensors["partners"].values)
    )
    weights = np.concatenate(sensors["strengths"].values)
    component = smallest_connected(size, src, dst)
    degree = np.bincount(src, weights, size) + np.bincount(dst, weights, size)
    degree[degree == 0] = 1.0

    def demean(values: np.ndarray) -> np.ndarray:
        return (
            values
            - np.bincount(component, values)[component]
            / np.bincount(component)[component]
        )

    offset = np.bincount(component, residual)[component]
    residual = demean(residual)
    direction = demean(residual / degree)
    misfit = residual @ direction
    tolerance = CONVERGENCE_TOLERANCE * misfit + CONVERGENCE_TOLERANCE**2
    while misfit > tolerance:
        edge_flow = weights * (direction[src] - direction[dst])
        matvec = np.bincount(src, edge_flow, size) - np.bincount(dst, edge_flow, size)
        if (curvature := direction @ matvec) <= 0:
            break
        offset += misfit / curvature * direction
        residual = demean(residual - misfit / curvature * matvec)
        preconditioned = demean(residual / degree)
        direction = preconditioned + residual @ preconditioned / misfit * direction
        misfit = residual @ preconditioned
    return offset


@runs_in_tasks
def _conjugate_gradient_step(sensors: pd.DataFrame) -> pd.DataFrame:
    """Run one conjugate gradient iteration for a component, or return it unchanged if converged."""
    if (misfit := sensors["misfit"].iloc[0]) <= CONVERGENCE_TOLERANCE:
        return sensors
    direction = sensors["direction"]
    matvec = sensors["effect"]
    step_size = misfit / (direction @ matvec) if misfit < math.inf else 0.0
    offset = sensors["sensor_offset"] + step_size * direction
    residual = (sensors["residual"] - step_size * matvec).to_numpy()
    residual = residual - residual.mean()
    preconditioned = _apply_preconditioner(sensors, residual)
    return sensors.assign(
        sensor_offset=offset - offset.mean(),
        residual=residual,
        direction=preconditioned + residual @ preconditioned / misfit * direction,
        misfit=residual @ preconditioned,
    )


def _calibrate(hourly_means: DataFrame) -> DataFrame:
    space_hours = materialize(_hours(hourly_means))
    sensor_sets = _count_sensor_sets(space_hours)
    deviation = F.when(F.col("hour").isNotNull(), F.col("mean_value") - F.col("level"))
    initial_state = dict.fromkeys(["sensor_offset", "direction", "effect"], F.lit(0.0))
    sensors = (
        space_hours.select(*_SPACE_HOUR_KEYS, "level", F.inline("reports"))
        .groupBy("sensor_id", "space_id")
        .agg(
            F.count("*").alias("hour_count"),
            F.avg("mean_value").alias("raw_mean"),
            F.sum(deviation).alias("residual"),
        )
        .join(_find_sensor_components(sensor_sets), "sensor_id")
        .join(_sample_edges(sensor_sets).hint("merge"), "sensor_id")
        .withColumns({**initial_state, "misfit": F.lit(math.inf)})
    )
    schema = sensors.schema.toNullable().toDDL()
    converged = []
    has_converged = F.col("misfit") <= CONVERGENCE_TOLERANCE
    while True:
        sensors = materialize(
            apply_to_groups(sensors, ["component"], _conjugate_gradient_step, schema)
        )
        converged.append(sensors.where(has_converged))
        sensors = sensors.where(~has_converged)
        if sensors.isEmpty():
            break
        sensors = sensors.drop("effect").join(
            _apply_laplacian(sensor_sets, sensors), "sensor_id"
        )
    calibrated_mean = (F.col("raw_mean") - F.col("sensor_offset")).alias(
        "calibrated_mean"
    )
    return union_all(*converged).select(
        "sensor_id", "space_id", "hour_count", "sensor_offset", calibrated_mean
    )


def fit_sensor_offsets(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Fit a least-squares offset for each sensor in ``sensors`` that has plausible temperatures."""
    hourly_means = (
        filter_plausible_temperatures(readings)
        .groupBy("sensor_id", time_bucket("ts", HOUR).alias("hour"))
        .agg(F.avg("measurement").alias("mean_value"))
    )
    return _calibrate(with_space(hourly_means, sensors))


def calibrate_sensor_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each temperature sensor's constant bias, allowing for different reporting hours.

    Only relative offsets are identifiable, so they sum to zero within each connected component.
    """
    tables = Tables(spark, data_dir)
    return fit_sensor_offsets(tables.readings, tables.sensors)
