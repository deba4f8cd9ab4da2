"""Alerts for temperatures that deviate sharply from their sensor's smoothed level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.operators.periods import get_latest_time
from roomtide.operators.readings import filter_temperatures
from roomtide.operators.smoothing import with_exponential_smoothing
from roomtide.sources.scratch import materialize
from roomtide.sources.tables import Tables
from roomtide.streaming.job import StreamJob
from roomtide.streaming.replay import replay
from roomtide.streaming.sinks import make_append_writer, start_stateful_batches

SPIKES_SCHEMA = "reading_id BIGINT, sensor_id BIGINT, ts TIMESTAMP, measurement DOUBLE, expected DOUBLE"

# Exponential smoothing factor (alpha): the weight of each new temperature in its sensor's level.
SMOOTHING_WEIGHT = 0.125

# Eight degrees plus a tolerance, so rounding error cannot flag a jump of exactly eight as a spike.
SPIKE_DEGREES = 8.000001


def find_spikes(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the temperature spikes and the state rows for the next batch.

    The state holds each sensor's last reading, with the smoothed level as its measurement. It also
    buffers readings with the latest arrival time, as more with that time may still sort before them.
    """
    is_final = F.col("arrived_at") < get_latest_time(rows, "arrived_at")
    is_spike = F.abs(F.col("measurement") - F.col("level_before")) > SPIKE_DEGREES
    order_cols = ["arrived_at", "ts", "reading_id"]
    smoothed_df = with_exponential_smoothing(
        rows.filter(is_final),
        ["sensor_id"],
        order_cols,
        "measurement",
        SMOOTHING_WEIGHT,
    )
    spike_or_last_df = materialize(smoothed_df.filter(is_spike | F.col("is_last")))

    spikes_df = spike_or_last_df.filter(is_spike).withColumnRenamed(
        "level_before", "expected"
    )
    latest_levels_df = spike_or_last_df.filter("is_last").withColumn(
        "measurement", F.col("level_after")
    )
    return spikes_df, rows.filter(~is_final).union(
        latest_levels_df.select(*rows.columns)
    )


def start_spike_alerts(job: StreamJob, readings: DataFrame) -> None:
    """Start appending to ``spike_alerts``."""
    temperatures_df = filter_temperatures(readings).select(
        "reading_id", "sensor_id", "ts", "measurement", "arrived_at"
    )
    writer = make_append_writer(job, "spike_alerts", SPIKES_SCHEMA)
    start_stateful_batches(
        job, "spike_alerts", job.until_closed(temperatures_df), find_spikes, writer
    )


def stream_spike_alerts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Flag incoming temperatures more than eight degrees from their sensor's smoothed level.

    Readings are processed in arrival order, and ``expected`` is the level just before the spike.
    """
    readings = Tables(spark, data_dir).readings.drop("sensor_type", "voltage")
    return replay(readings, "arrived_at", start_spike_alerts, out_dir).read(
        "spike_alerts"
    )
