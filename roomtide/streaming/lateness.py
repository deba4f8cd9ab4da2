"""Detection of late, out-of-order readings."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.domain import BATCH_INTERVAL
from roomtide.functions.clock import shift_time
from roomtide.operators.periods import get_latest_time
from roomtide.operators.sequences import (
    greatest,
    sequence_by_keys,
    with_preceding_aggregates,
)
from roomtide.sources.tables import Tables
from roomtide.streaming.job import StreamJob
from roomtide.streaming.replay import replay
from roomtide.streaming.sinks import make_append_writer, start_stateful_batches

LATE_READINGS = (
    "reading_id BIGINT, sensor_key STRING, ts TIMESTAMP, arrived_at TIMESTAMP, "
    "newest_seen TIMESTAMP"
)

_COLUMNS = ["reading_id", "sensor_key", "ts", "arrived_at"]


def find_late(rows: DataFrame, grace: timedelta) -> tuple[DataFrame, DataFrame]:
    """Return the late readings and state rows (null id) holding each key's latest event time.

    Ties in arrival time are ordered by event time, so tied readings never make each other late.
    More rows may still come with the latest arrival time, so its state is tracked separately.
    """
    keys = ["sensor_key"]
    sequenced = sequence_by_keys(rows, keys, ["arrived_at", "ts"])
    late_readings = with_preceding_aggregates(
        sequenced, keys, newest_seen=greatest("ts")
    ).filter(
        F.col("reading_id").isNotNull()
        & (shift_time("ts", grace) < F.col("newest_seen"))
    )
    next_state = (
        sequenced.groupBy(
            *keys, F.col("arrived_at") == get_latest_time(sequenced, "arrived_at")
        )
        .agg(F.max("ts").alias("ts"), F.max("arrived_at").alias("arrived_at"))
        .withColumn("reading_id", F.lit(None).cast("long"))
    )
    return late_readings, next_state


def start_late_readings(
    job: StreamJob, readings: DataFrame, grace: timedelta = BATCH_INTERVAL
) -> None:
    """Start appending to ``late_readings``."""
    rows = readings.select(*_COLUMNS)
    writer = make_append_writer(job, "late_readings", LATE_READINGS)
    start_stateful_batches(
        job, "late_readings", rows, partial(find_late, grace=grace), writer
    )


def stream_late_readings(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Detect readings over 30 seconds behind the latest event time already seen for their key."""
    readings = Tables(spark, data_dir).readings.select(*_COLUMNS)
    return replay(readings, "arrived_at", start_late_readings, out_dir).read(
        "late_readings"
    )
