"""Referential integrity between readings and the registry, and fleet reporting coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.domain import SENSOR_TYPES
from roomtide.functions.clock import DAY, shift_time
from roomtide.functions.keys import parse_sensor_id, parse_sensor_type
from roomtide.functions.labels import all_matching_labels
from roomtide.operators.periods import get_latest_time
from roomtide.operators.places import with_space
from roomtide.operators.readings import with_sensor_id
from roomtide.sources.tables import Tables

# A sensor with no readings for this long is considered silent.
SILENCE_THRESHOLD = DAY


def find_key_problems(
    readings: DataFrame, sensors: DataFrame, spaces: DataFrame
) -> DataFrame:
    """Return one row per key, type and problem, aggregating first to validate each key only once."""
    key_stats = readings.groupBy("sensor_key", "sensor_type").agg(
        F.count("*").alias("reading_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    space_counts = spaces.groupBy("space_id").agg(F.count("*").alias("listings"))
    problems = all_matching_labels(
        unknown_type=~F.col("sensor_type").isin(*SENSOR_TYPES),
        malformed_key=F.col("sensor_id").isNull(),
        type_mismatch=parse_sensor_type("sensor_key") != F.col("sensor_type"),
        unlisted_sensor=F.col("sensor_id").isNotNull() & F.col("space_id").isNull(),
        unlisted_space=F.col("space_id").isNotNull() & F.col("listings").isNull(),
        repeated_space=F.col("listings") > 1,
    )
    return (
        with_space(
            key_stats.withColumn("sensor_id", parse_sensor_id("sensor_key")),
            sensors,
            "left",
        )
        .join(space_counts, "space_id", "left")
        .withColumn("problem", F.explode(problems))
        .select(
            "sensor_key",
            "sensor_type",
            "problem",
            "reading_count",
            "first_ts",
            "last_ts",
        )
    )


def sensor_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored readings that reports would drop, misclassify or double-count.

    Checks for malformed keys, unknown types, types that do not match the key, unregistered sensors
    or spaces, and duplicate space entries.
    """
    tables = Tables(spark, data_dir)
    return find_key_problems(tables.readings, tables.sensors, tables.spaces)


def compute_coverage(
    readings: DataFrame, sensors: DataFrame, spaces: DataFrame
) -> DataFrame:
    """Count spaces, and sensors by status, per municipality and ``privacy`` value."""
    last_seen = (
        with_sensor_id(readings).groupBy("sensor_id").agg(F.max("ts").alias("last_ts"))
    )
    silence_cutoff = shift_time(get_latest_time(readings), -SILENCE_THRESHOLD)
    status_conditions = {
        "sensor_count": F.lit(True),
        "reporting_count": F.col("is_reporting"),
        "silent_count": ~F.col("is_reporting"),
        "never_count": F.col("last_ts").isNull(),
    }
    counts_by_space = (
        sensors.join(last_seen, "sensor_id", "left")
        .withColumn("is_reporting", F.col("last_ts") > silence_cutoff)
        .groupBy("space_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in status_conditions.items()
            )
        )
    )
    return (
        spaces.distinct()
        .join(counts_by_space, "space_id", "left")
        .groupBy("municipality", "privacy")
        .agg(
            F.count("*").alias("space_count"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in status_conditions),
        )
    )


def fleet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registered sensors that are reporting, have gone silent or never reported.

    A space registered with conflicting attributes is counted in each matching group.
    """
    tables = Tables(spark, data_dir)
    return compute_coverage(tables.readings, tables.sensors, tables.spaces)
