"""Identify usage patterns by clustering the sensors' daily temperature profiles.

Uses k-means with k-means++ initialization (Arthur and Vassilvitskii, 2007). Unlike MLlib, which
samples by partition, initial centroids are sampled by a hash of the sensor id, so results are
reproducible on any Spark cluster. Profiles stay on the executors; only centroids are collected.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.clock import hour_of_day
from roomtide.functions.numbers import TOLERANCE, uniform_hash
from roomtide.operators.joins import lookup_join
from roomtide.operators.readings import filter_plausible_temperatures
from roomtide.sources.scratch import materialize, output_folder
from roomtide.sources.tables import Tables, overwrite_table

HOURS_PER_DAY = 24

type Centres = list[list[float]]


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute ``mean_level`` and a mean-centred ``profile`` for sensors with data in all 24 hours."""
    means_by_hour = F.sort_array(F.collect_list(F.struct("hour", "mean")))["mean"]
    return (
        filter_plausible_temperatures(readings)
        .groupBy("sensor_id", hour_of_day("ts").alias("hour"))
        .agg(F.avg("measurement").alias("mean"))
        .groupBy("sensor_id")
        .agg(F.avg("mean").alias("mean_level"), means_by_hour.alias("means"))
        .filter(F.size("means") == HOURS_PER_DAY)
        .withColumn(
            "profile", F.transform("means", lambda mean: mean - F.col("mean_level"))
        )
        .drop("means")
    )


def _distance_to(centroid: Column) -> Column:
    squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _assign_clusters(profiles: DataFrame, centroids: Centres) -> DataFrame:
    """Add the index of the nearest centroid as ``cluster``, and the ``distance`` to it."""
    centroids_literal = F.from_json(
        F.lit(json.dumps(centroids)), "array<array<double>>"
    )
    candidates = F.transform(
        centroids_literal,
        lambda centroid, index: F.struct(
            _distance_to(centroid).alias("distance"), index.alias("cluster")
        ),
    )
    return profiles.withColumn("nearest", F.array_min(candidates)).select(
        "*", "nearest.*"
    )


def _mean_profile() -> Column:
    return F.array(
        *(F.avg(F.get("profile", hour)) for hour in range(HOURS_PER_DAY))
    ).alias("centre")


def _init_centroids(
    profiles: DataFrame, centroids: Centres, clusters: int, seed: int
) -> Centres:
    """Add missing centroids by sampling profiles, weighted by squared distance to the nearest one."""
    while len(centroids) < clusters:
        weight = F.coalesce(F.col("distance") ** 2, F.lit(1.0))
        sampling_key = -F.log(uniform_hash(seed + len(centroids), "sensor_id")) / weight
        candidates = _assign_clusters(profiles, centroids).filter(weight > TOLERANCE**2)
        sampled_row = candidates.orderBy(sampling_key).select("profile").first()
        if sampled_row is None:
            break
        centroids = [*centroids, sampled_row["profile"]]
    return centroids


def fit_centroids(profiles: DataFrame, clusters: int, seed: int) -> Centres:
    """Run k-means until the centroids converge, reinitializing any empty clusters."""
    centroids, mean_profile = (
        _init_centroids(profiles, [], clusters, seed),
        _mean_profile(),
    )
    while centroids:
        means = (
            _assign_clusters(profiles, centroids)
            .groupBy("cluster")
            .agg(mean_profile)
            .collect()
        )
        new_centroids = [row["centre"] for row in sorted(means)]
        shifts = [
            abs(a - b)
            for old, new in zip(centroids, new_centroids)
            for a, b in zip(old, new)
        ]
        if len(new_centroids) == len(centroids) and max(shifts) <= TOLERANCE:
            break
        centroids = _init_centroids(profiles, new_centroids, clusters, seed)
    return centroids


def cluster_daily_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    clusters: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Cluster sensors across the city by the shape of their daily temperature curve.

    A cluster's id is its lowest sensor id. Overwrites the ``cluster_centres`` table with the
    centroids.
    """
    profiles = materialize(build_daily_profiles(Tables(spark, data_dir).readings))
    assignments = _assign_clusters(profiles, fit_centroids(profiles, clusters, seed))
    centroids = assignments.groupBy("cluster").agg(
        F.min("sensor_id").alias("cluster_id"),
        F.count("*").alias("sensor_count"),
        _mean_profile(),
    )
    centroids = overwrite_table(
        centroids, output_folder(spark, out_dir), "cluster_centres"
    )
    return lookup_join(assignments, centroids, ["cluster"]).select(
        "sensor_id",
        "mean_level",
        "cluster_id",
        _distance_to(F.col("centre")).alias("distance"),
    )
