"""Arrival delays and reporting gaps in sensor readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.domain import BATCH_INTERVAL
from roomtide.functions.clock import HOUR, to_micros, micros_between, utc_date
from roomtide.operators.joins import lookup_join
from roomtide.operators.percentiles import exact_percentiles
from roomtide.operators.sequences import (
    greatest,
    sequence_by_time,
    with_preceding_aggregates,
)
from roomtide.sources.scratch import cached, materialize
from roomtide.sources.tables import Tables

# A sensor's reporting interval is stable to within 1%, so separating its gaps needs fine buckets.
_GAP_RESOLUTION = 2048


def build_delay_report(readings: DataFrame) -> DataFrame:
    """Compute counts and exact percentiles of the event-to-arrival delay, in microseconds."""
    keys = ["arrival_date", "sensor_type"]
    delays = readings.select(
        utc_date("arrived_at").alias("arrival_date"),
        "sensor_type",
        micros_between("ts", "arrived_at").alias("delay"),
    )
    counts = delays.groupBy(*keys).agg(
        F.count("*").alias("reading_count"),
        F.count_if(F.col("delay") < 0).alias("early_count"),
        F.count_if(F.col("delay") > to_micros(BATCH_INTERVAL)).alias(
            "over_batch_count"
        ),
        F.count_if(F.col("delay") > to_micros(HOUR)).alias("over_hour_count"),
    )
    percentile_levels = {"median_delay_us": 50, "p99_delay_us": 99, "max_delay_us": 100}
    percentiles = exact_percentiles(delays, keys, "delay", percentile_levels)
    return counts.join(percentiles.drop("value_count"), keys)


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per day and sensor type, to help choose streaming watermarks.

    A negative delay means that the sensor's clock ran ahead.
    """
    return build_delay_report(Tables(spark, data_dir).readings)


def find_outages(readings: DataFrame, factor: int) -> DataFrame:
    """Find gaps longer than ``factor`` times the lower median gap for the same sensor key."""
    keys = ["sensor_key"]
    timestamps = sequence_by_time(readings.select("sensor_key", "ts"))
    gaps = (
        with_preceding_aggregates(timestamps, keys, gap_start=greatest("ts"))
        .filter(F.col("ts") > F.col("gap_start"))
        .select(
            "sensor_key",
            F.col("ts").alias("gap_end"),
            micros_between("gap_start", "ts").alias("gap_us"),
        )
    )
    gap_start = F.timestamp_micros(F.unix_micros("gap_end") - F.col("gap_us")).alias(
        "gap_start"
    )
    with cached(gaps):
        median_gaps = exact_percentiles(
            gaps, keys, "gap_us", {"usual_us": 50}, _GAP_RESOLUTION
        )
        return materialize(
            lookup_join(gaps, materialize(median_gaps), keys)
            .filter(F.col("gap_us") > F.col("usual_us") * factor)
            .select("sensor_key", gap_start, "gap_end", "gap_us", "usual_us")
        )


def reporting_gaps(spark: SparkSession, data_dir: str, *, factor: int = 5) -> DataFrame:
    """Find outages: gaps in a key's readings that far exceed its median reporting interval.

    Reporting rates vary widely, so the threshold is per sensor key. Duplicate timestamps count once.
    """
    return find_outages(Tables(spark, data_dir).readings, factor)
