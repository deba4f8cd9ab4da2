"""Snapshots of unusually frequent temperatures over a one-hour sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.operators.parsing import parse_landed_temperatures
from roomtide.operators.periods import get_latest_time
from roomtide.operators.readings import filter_temperatures
from roomtide.operators.sliding import (
    DASHBOARD_FACTOR,
    SLIDING_HOUR,
    SlidingWindow,
    count_entries,
    frequency_rank,
    frequent_entries,
    frequent_values,
    window_totals,
)
from roomtide.sources import schemas
from roomtide.sources.scratch import output_folder
from roomtide.sources.tables import Tables, conform_to_schema, overwrite_table


def count_temperatures_per_slide(
    readings: DataFrame, time_col: str, window: SlidingWindow
) -> DataFrame:
    """Count readings per slide and rounded temperature."""
    return count_entries(filter_temperatures(readings), time_col, window)


def build_burst_snapshots(
    entries: DataFrame, window: SlidingWindow, factor: float
) -> DataFrame:
    """Return the frequent entries in the window ending at each batch, without merging counts."""
    return frequent_entries(entries, window, factor).select(
        window.start_of("slide").alias("batch_start"),
        window.start_of("entry_slide").alias("entry_batch_start"),
        "measurement",
        "frequency",
        F.col("last_ts").alias("ts"),
        frequency_rank(),
    )


def build_merged_snapshots(
    entries: DataFrame, window: SlidingWindow, factor: float
) -> DataFrame:
    """Return the values that are frequent across each window whose last slide has readings."""
    return frequent_values(entries, window, factor).select(
        window.end_of("slide").alias("window_end"),
        "measurement",
        F.col("n").alias("reading_count"),
        "frequency",
        F.col("last_ts").alias("ts"),
        frequency_rank(),
    )


def get_latest_snapshot(history: DataFrame) -> DataFrame:
    """Return the rows with the latest timestamp, deduplicated and sorted by measurement.

    A measurement that was frequent in several batches keeps its minimum frequency.
    """
    return (
        history.filter(F.col("ts") == get_latest_time(history))
        .groupBy("measurement")
        .agg(F.min("frequency").alias("frequency"), F.max("ts").alias("ts"))
        .orderBy("measurement")
    )


def stored_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Report frequent values from the ``window`` table in ``folder``, e.g. the reception job's."""
    return get_latest_snapshot(Tables(spark, folder).read("window", schemas.SNAPSHOTS))


def latest_frequent_values(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    factor: float = DASHBOARD_FACTOR,
) -> DataFrame:
    """Report the latest stored frequent-value snapshot, with one frequency per temperature.

    Rebuilds the history from the landed lines into the ``window`` table and reports only from that.
    Empty snapshots write no rows, so the latest stored one may be older than the latest line.
    """
    out_dir = output_folder(spark, out_dir)
    readings = parse_landed_temperatures(
        Tables(spark, data_dir).landed_lines, strict=True
    )
    entries = count_temperatures_per_slide(readings, "landed_at", SLIDING_HOUR)
    history = build_burst_snapshots(entries, SLIDING_HOUR, factor)
    overwrite_table(conform_to_schema(history, schemas.SNAPSHOTS), out_dir, "window")
    return stored_frequent_values(spark, out_dir)


def frequent_values_event_time(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    factor: float = DASHBOARD_FACTOR,
    window: SlidingWindow = SLIDING_HOUR,
) -> DataFrame:
    """Rebuild the full history of frequent temperatures from the readings, by event time.

    Counts are summed over each window. The result overwrites the ``snapshot_history`` table.
    """
    entries = count_temperatures_per_slide(
        Tables(spark, data_dir).readings, "ts", window
    )
    history = build_merged_snapshots(entries, window, factor)
    return overwrite_table(history, output_folder(spark, out_dir), "snapshot_history")


def frequent_bursts_event_time(
    spark: SparkSession,
    data_dir: str,
    *,
    factor: float = DASHBOARD_FACTOR,
    window: SlidingWindow = SLIDING_HOUR,
) -> DataFrame:
    """Find bursts in the readings: temperatures that were unusually frequent within 30 seconds.

    Applies the same rule as the streaming snapshots, but by event time. A burst appears in up to
    an hour of snapshots, so it is reported once, with its snapshot count and peak frequency.
    """
    entries = count_temperatures_per_slide(
        Tables(spark, data_dir).readings, "ts", window
    )
    return (
        frequent_entries(entries, window, factor)
        .groupBy(window.start_of("entry_slide").alias("burst_start"), "measurement")
        .agg(
            F.max("n").alias("reading_count"),
            F.count("*").alias("snapshot_count"),
            F.max("frequency").alias("peak_frequency"),
        )
    )


def sliding_window_totals(
    spark: SparkSession, data_dir: str, *, window: SlidingWindow = SLIDING_HOUR
) -> DataFrame:
    """Return the per-window reading and value counts that determine the frequency threshold."""
    entries = count_entries(
        filter_temperatures(Tables(spark, data_dir).readings), "ts", window
    )
    return window_totals(entries, window).select(
        window.end_of("slide").alias("window_end"),
        F.col("total_count").alias("reading_count"),
        "distinct_values",
        "entry_count",
        "slide_count",
        "last_ts",
    )
