"""Dashboard tables maintained by streaming aggregations.

All aggregations combine map-side, so a hot sensor key shuffles one row per task to the state store.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.clock import HOUR, QUARTER_HOUR, to_interval_string, time_slot
from roomtide.functions.labels import day_or_night
from roomtide.functions.numbers import finite_or_null, floor_div
from roomtide.operators.parsing import parse_landed_temperatures
from roomtide.operators.places import (
    weight_by_listing_count,
    with_municipality,
    with_space,
)
from roomtide.operators.readings import filter_valid_readings
from roomtide.operators.summaries import (
    as_summaries,
    mean_value,
    merge_summaries,
    statistics,
    summarize,
)
from roomtide.sources.tables import Tables
from roomtide.streaming.job import StreamJob, undo_watermark_shift
from roomtide.streaming.replay import replay
from roomtide.streaming.sinks import start_upsert
from roomtide.streaming.timeliness import WATERMARK_DELAY, filter_on_time


def start_current_readings(
    job: StreamJob, readings: DataFrame, sensors: DataFrame
) -> None:
    """Start upserting the latest reading per sensor and type into ``current_readings``."""
    keys = ["sensor_id", "sensor_type"]
    reading = F.struct("ts", "arrived_at", "reading_id", "measurement", "voltage")
    latest_readings = (
        filter_valid_readings(readings)
        .groupBy(*keys)
        .agg(F.max(reading).alias("newest"), F.count("*").alias("reading_count"))
    )
    current_readings = with_space(latest_readings, sensors, "left").select(
        *keys,
        "space_id",
        "newest.reading_id",
        "newest.ts",
        "newest.measurement",
        finite_or_null("newest.voltage").alias("voltage"),
        "reading_count",
    )
    start_upsert(job, "current_readings", current_readings, keys)


def stream_current_readings(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Keep every sensor's current value up to date. Late readings never overwrite newer ones."""
    tables = Tables(spark, data_dir)
    start_fn = partial(start_current_readings, sensors=tables.sensors)
    return replay(tables.readings, "arrived_at", start_fn, out_dir).read(
        "current_readings"
    )


def start_slot_labels(job: StreamJob, lines: DataFrame, sensors: DataFrame) -> None:
    """Start upserting ``slot_labels``: the mean and label per space and slot, across all days."""
    keys = ["space_id", "slot"]
    space_readings = with_space(parse_landed_temperatures(lines, strict=False), sensors)
    labels = (
        summarize(space_readings.withColumn("slot", time_slot("ts")), *keys)
        .select(*keys, "reading_count", mean_value())
        .withColumn("label", day_or_night("mean_value"))
    )
    # Partition by hour of day: a live batch spans about an hour, so only that hour is rewritten.
    start_upsert(
        job, "slot_labels", labels, keys, floor_div("slot", HOUR // QUARTER_HOUR)
    )


def stream_slot_labels(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Update the day/night label per space and slot as landed files arrive."""
    tables = Tables(spark, data_dir)
    start_fn = partial(start_slot_labels, sensors=tables.sensors)
    return replay(tables.landed_lines, "landed_at", start_fn, out_dir).read(
        "slot_labels"
    )


def start_municipality_statistics(
    job: StreamJob, readings: DataFrame, sensors: DataFrame, spaces: DataFrame
) -> None:
    """Start appending each finalized one-hour window to ``municipality_statistics``."""
    keys = ["municipality", "sensor_type"]
    space_readings = with_space(
        filter_valid_readings(filter_on_time(job, readings)), sensors
    )
    summaries = with_municipality(
        as_summaries(space_readings, "space_id", "sensor_type", "ts"), spaces
    )
    watermarked = job.watermarked(
        weight_by_listing_count(summaries), "ts", WATERMARK_DELAY
    )
    windows = merge_summaries(
        watermarked,
        *keys,
        F.window("ts", to_interval_string(HOUR), to_interval_string(QUARTER_HOUR)),
    )
    window_start = undo_watermark_shift("window.start").alias("window_start")
    job.append(
        "municipality_statistics", windows.select(*keys, window_start, *statistics())
    )


def stream_municipality_statistics(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish the last hour's minimum, maximum and mean per municipality every 15 minutes."""
    tables = Tables(spark, data_dir)
    start_fn = partial(
        start_municipality_statistics, sensors=tables.sensors, spaces=tables.spaces
    )
    return replay(tables.readings, "arrived_at", start_fn, out_dir).read(
        "municipality_statistics"
    )
