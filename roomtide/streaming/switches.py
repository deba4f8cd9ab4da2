"""Events for sensors that switch between daytime and nighttime temperature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.domain import DAYTIME_THRESHOLD
from roomtide.functions.clock import shift_time
from roomtide.functions.labels import day_or_night
from roomtide.operators.periods import get_latest_time
from roomtide.operators.readings import filter_temperatures
from roomtide.operators.sequences import (
    SEQUENCE,
    greatest,
    sequence_by_keys,
    latest,
    with_preceding_aggregates,
)
from roomtide.sources.scratch import materialize
from roomtide.sources.tables import Tables
from roomtide.streaming.job import StreamJob
from roomtide.streaming.replay import replay
from roomtide.streaming.sinks import make_append_writer, start_stateful_batches
from roomtide.streaming.timeliness import MAX_CLOCK_GAP, filter_on_time

SWITCHES = (
    "reading_id BIGINT, sensor_id BIGINT, ts TIMESTAMP, measurement DOUBLE, label STRING, "
    "previous_since TIMESTAMP"
)

# Temperatures within this many degrees of the threshold are ignored to prevent flapping.
DEAD_BAND = 0.5


def find_switches(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the switches among temperatures outside the dead band, and the new state rows.

    The state rows are the reading that started each sensor's current day or night period, plus the
    most recent readings, which an on-time but out-of-order reading could still precede.
    """
    keys = ["sensor_id"]
    is_final = F.col("ts") < shift_time(
        get_latest_time(rows, "arrived_at"), -MAX_CLOCK_GAP
    )
    is_day = F.col("measurement") > DAYTIME_THRESHOLD
    sequenced_df = sequence_by_keys(rows.filter(is_final), keys, ["ts", "reading_id"])
    lagged_df = with_preceding_aggregates(sequenced_df, keys, was_day=latest(is_day))
    period_starts_df = materialize(
        lagged_df.filter(~F.col("was_day").eqNullSafe(is_day))
    )

    switches_df = (
        with_preceding_aggregates(period_starts_df, keys, previous_since=greatest("ts"))
        .filter(F.col("previous_since").isNotNull())
        .withColumn("label", day_or_night("measurement"))
    )
    latest_row = F.max_by(F.struct(*rows.columns), SEQUENCE).alias("newest")
    latest_starts_df = (
        period_starts_df.groupBy(*keys).agg(latest_row).select("newest.*")
    )
    return switches_df, rows.filter(~is_final).unionByName(latest_starts_df)


def start_day_night_switches(job: StreamJob, readings: DataFrame) -> None:
    """Start appending to ``day_night_switches``."""
    value = F.col("measurement")
    outside_dead_band_df = (
        filter_temperatures(filter_on_time(job, readings))
        .filter(
            (value >= DAYTIME_THRESHOLD + DEAD_BAND)
            | (value < DAYTIME_THRESHOLD - DEAD_BAND)
        )
        .select("reading_id", "sensor_id", "ts", "measurement", "arrived_at")
    )
    writer = make_append_writer(job, "day_night_switches", SWITCHES)
    start_stateful_batches(
        job,
        "day_night_switches",
        job.until_closed(outside_dead_band_df),
        find_switches,
        writer,
    )


def stream_day_night_switches(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Emit an event whenever a sensor switches between daytime and nighttime temperature.

    A sensor switches to daytime at 20 degrees or more and to nighttime below 19. ``previous_since``
    is the start time of the previous state. A sensor's initial state does not count as a switch.
    """
    job = replay(
        Tables(spark, data_dir).readings,
        "arrived_at",
        start_day_night_switches,
        out_dir,
    )
    return job.read("day_night_switches")
