"""Streaming jobs on movement readings: occupancy sessions and joins with light readings."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.domain import LIGHT, MOVEMENT
from roomtide.functions.clock import (
    MINUTE,
    SECOND,
    to_interval_string,
    shift_time,
    time_bucket,
)
from roomtide.operators.places import with_space
from roomtide.operators.readings import filter_valid_readings
from roomtide.sources.tables import Tables
from roomtide.streaming.job import StreamJob, undo_watermark_shift
from roomtide.streaming.replay import replay
from roomtide.streaming.timeliness import WATERMARK_DELAY, filter_on_time

SESSION_GAP = 30 * MINUTE
PAIRING_REACH = 30 * SECOND

# Merge sessions locally first; otherwise all detections for a hot key are shuffled to one task.
_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def filter_detections(readings: DataFrame) -> DataFrame:
    """Return the valid movement readings with a positive measurement."""
    return filter_valid_readings(readings, [MOVEMENT]).filter(F.col("measurement") > 0)


def start_occupancy_sessions(
    job: StreamJob,
    readings: DataFrame,
    sensors: DataFrame,
    gap: timedelta = SESSION_GAP,
) -> None:
    """Start appending each finalized session to ``occupancy_sessions``.

    Session state holds the distinct sensors (bounded by the registry), not individual detections.
    """
    detections = with_space(filter_detections(filter_on_time(job, readings)), sensors)
    sessions = (
        job.watermarked(
            detections.select("space_id", "sensor_id", "ts"), "ts", WATERMARK_DELAY
        )
        .groupBy("space_id", F.session_window("ts", to_interval_string(gap)))
        .agg(
            undo_watermark_shift(F.min("ts")).alias("session_start"),
            undo_watermark_shift(F.max("ts")).alias("session_end"),
            F.count("*").alias("detection_count"),
            F.size(F.collect_set("sensor_id")).cast("long").alias("sensor_count"),
        )
        .drop("session_window")
    )
    job.append("occupancy_sessions", sessions, _MERGE_BEFORE_SHUFFLE)


def stream_occupancy_sessions(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Sessionize movement detections per space. A gap of over 30 minutes ends a session."""
    tables = Tables(spark, data_dir)
    start_fn = partial(start_occupancy_sessions, sensors=tables.sensors)
    return replay(tables.readings, "arrived_at", start_fn, out_dir).read(
        "occupancy_sessions"
    )


def start_movement_light_pairs(
    job: StreamJob, readings: DataFrame, reach: timedelta = PAIRING_REACH
) -> None:
    """Start joining detections to light readings within ``reach`` into ``movement_light_pairs``.

    The join key includes a short time bucket, which spreads a hot sensor key's state across tasks
    and limits each detection's comparisons to light readings close in time.
    """
    readings = filter_on_time(job, readings)
    bucket_size = 10 * reach
    movements = filter_detections(readings).select(
        F.col("reading_id").alias("movement_id"),
        "sensor_id",
        F.col("ts").alias("movement_ts"),
        time_bucket("ts", bucket_size).alias("stretch"),
    )
    candidate_buckets = F.sequence(
        time_bucket(shift_time("ts", -reach), bucket_size),
        time_bucket(shift_time("ts", reach), bucket_size),
    )
    lights = filter_valid_readings(readings, [LIGHT]).select(
        F.col("reading_id").alias("light_id"),
        F.col("sensor_id").alias("light_sensor"),
        F.col("ts").alias("light_ts"),
        F.col("measurement").alias("light"),
        F.explode(candidate_buckets).alias("light_stretch"),
    )
    movement_ts = F.col("movement_ts")
    join_condition = (
        (F.col("sensor_id") == F.col("light_sensor"))
        & (F.col("stretch") == F.col("light_stretch"))
        & F.col("light_ts").between(
            movement_ts - F.lit(reach), movement_ts + F.lit(reach)
        )
    )
    pairs = job.watermarked(movements, "movement_ts", WATERMARK_DELAY).join(
        job.watermarked(lights, "light_ts", WATERMARK_DELAY), join_condition, "left"
    )
    time_cols = [
        undo_watermark_shift(name).alias(name) for name in ("movement_ts", "light_ts")
    ]
    columns = ["movement_id", "light_id", "sensor_id", *time_cols, "light"]
    job.append("movement_light_pairs", pairs.select(*columns))


def stream_movement_light_pairs(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Left join detections to the same sensor's light readings up to 30 seconds before or after.

    An unmatched detection emits one null-padded row once the watermark rules out a match.
    """
    readings = Tables(spark, data_dir).readings
    job = replay(readings, "arrived_at", start_movement_light_pairs, out_dir)
    return job.read("movement_light_pairs")
