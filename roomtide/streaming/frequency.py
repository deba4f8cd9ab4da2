"""Streaming snapshots of unusually frequent temperatures in a one-hour sliding window.

Values are counted per 30-second slide, combined with the previous hour's counts, and processed with
the same logic as historical data. In event time, a slide has to wait for the watermark. In arrival
time, its snapshot is written in the micro-batch that delivers it.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.clock import to_interval_string, time_bucket
from roomtide.operators.parsing import (
    filter_accepted,
    validate_landed,
    prefilter_temperature_lines,
    parse_message_records,
)
from roomtide.operators.readings import filter_temperatures
from roomtide.operators.sliding import (
    DASHBOARD_FACTOR,
    HISTORY_FACTOR,
    SLIDING_HOUR,
    SlidingWindow,
    entry_aggregates,
    rounded_value,
)
from roomtide.plans.frequency.snapshots import (
    build_burst_snapshots,
    build_merged_snapshots,
)
from roomtide.sources.kafka import filter_by_topics
from roomtide.sources.scratch import materialize
from roomtide.sources.tables import Tables, column_names
from roomtide.sources.versioned import VersionedTable
from roomtide.streaming.job import StreamJob, undo_watermark_shift
from roomtide.streaming.replay import replay
from roomtide.streaming.sinks import (
    BatchWriter,
    make_append_writer,
    make_provisional_writer,
    start_stateful_batches,
    has_batch,
)
from roomtide.streaming.timeliness import WATERMARK_DELAY, filter_on_time

BURST_SNAPSHOTS = (
    "batch_start TIMESTAMP, entry_batch_start TIMESTAMP, measurement DOUBLE, frequency DOUBLE, "
    "ts TIMESTAMP, frequency_rank INT"
)
MERGED_SNAPSHOTS = "window_end TIMESTAMP, measurement DOUBLE, reading_count BIGINT, frequency DOUBLE, ts TIMESTAMP"

_ENTRIES = "slide BIGINT, measurement DOUBLE, n BIGINT, last_ts TIMESTAMP"


def _latest_slide(entries: DataFrame) -> Column:
    return entries.select("slide").orderBy(F.desc("slide")).limit(1).scalar()


def make_burst_snapshot_writer(
    job: StreamJob, table_name: str, factor: float, window: SlidingWindow = SLIDING_HOUR
) -> BatchWriter:
    """Return a writer that snapshots unusually frequent temperatures per slide of validated lines.

    Each batch's entries are stored with the previous hour's, and snapshots are built from that
    state table alone, so retries are idempotent. The latest slide may continue in the next batch,
    so it is reprocessed there and its snapshot remains provisional.
    """
    state_path = f"{job.out_dir}/checkpoints/{table_name}-entries"
    state_table = VersionedTable(job.spark, state_path, _ENTRIES, versions_kept=1)
    writer = make_provisional_writer(job, table_name, BURST_SNAPSHOTS)

    def read_window_entries() -> DataFrame:
        entries = state_table.read()
        slide_age = _latest_slide(entries) - F.col("slide")
        open_slide_ts = F.when(slide_age == 0, F.col("last_ts"))
        return entries.filter(slide_age < window.span).withColumn(
            "last_ts", open_slide_ts
        )

    def write_batch(validated: DataFrame, batch_id: int) -> None:
        if not has_batch(state_table, batch_id):
            slide = time_bucket("landed_at", window.slide)
            new_entries = filter_temperatures(filter_accepted(validated)).select(
                slide, rounded_value(), F.lit(1), "ts"
            )
            combined = new_entries.union(read_window_entries()).toDF(
                *column_names(_ENTRIES)
            )
            aggs = [F.sum("n").alias("n"), F.max("last_ts").alias("last_ts")]
            state_table.replace(
                combined.groupBy("slide", "measurement").agg(*aggs), batch_id=batch_id
            )
        entries = state_table.read()
        is_open = F.col("batch_start") == window.start_of(_latest_slide(entries))
        writer(
            build_burst_snapshots(entries, window, factor).withColumn(
                "is_open", is_open
            ),
            batch_id,
        )

    return write_batch


def start_snapshot_history(
    job: StreamJob, lines: DataFrame, factor: float = HISTORY_FACTOR
) -> None:
    """Start appending burst snapshots of landed lines to ``snapshots``, skipping invalid lines."""
    validated = validate_landed(prefilter_temperature_lines(lines), strict=False)
    projected = validated.select(
        "landed_at", "ts", "sensor_key", "measurement", "reason"
    )
    job.for_each_batch(
        "snapshots", projected, make_burst_snapshot_writer(job, "snapshots", factor)
    )


def frequent_temperature_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    factor: float = HISTORY_FACTOR,
) -> DataFrame:
    """Every 30 seconds, store the temperatures that arrived unusually often within a batch.

    Each batch in the past hour is compared separately against the counts for the whole hour.
    """
    start_fn = partial(start_snapshot_history, factor=factor)
    job = replay(Tables(spark, data_dir).landed_lines, "landed_at", start_fn, out_dir)
    return job.read("snapshots")


def _count_finalized_slides(
    job: StreamJob, readings: DataFrame, window: SlidingWindow
) -> DataFrame:
    """Count readings per slide and rounded value, emitting each count once the slide is final."""
    rounded = readings.select(F.col("ts").alias("counted_at"), "ts", rounded_value())
    slide = time_bucket(undo_watermark_shift("window.start"), window.slide).alias(
        "slide"
    )
    return (
        job.watermarked(rounded, "counted_at", WATERMARK_DELAY)
        .groupBy(
            F.window("counted_at", to_interval_string(window.slide)), "measurement"
        )
        .agg(*entry_aggregates())
        .select(slide, "measurement", "n", "last_ts")
    )


def _merged_snapshot_step(
    entries: DataFrame, window: SlidingWindow, factor: float
) -> tuple[DataFrame, DataFrame]:
    entries = materialize(entries)
    window_entries = entries.filter(
        F.col("slide") > _latest_slide(entries) - window.span
    )
    next_state = window_entries.withColumn("last_ts", F.lit(None).cast("timestamp"))
    return build_merged_snapshots(entries, window, factor), next_state


def start_frequent_values(
    job: StreamJob,
    messages: DataFrame,
    factor: float = DASHBOARD_FACTOR,
    window: SlidingWindow = SLIDING_HOUR,
) -> None:
    """Start appending each window's unusually frequent temperatures to ``frequent_values``."""
    records = parse_message_records(filter_by_topics(messages))
    temperatures = filter_temperatures(records).select(
        *messages.columns, "ts", "sensor_key", "measurement"
    )
    entries = _count_finalized_slides(
        job, filter_on_time(job, temperatures, "sent_at"), window
    )
    step_fn = partial(_merged_snapshot_step, window=window, factor=factor)
    writer = make_append_writer(job, "frequent_values", MERGED_SNAPSHOTS)
    start_stateful_batches(job, "frequent_values", entries, step_fn, writer)


def stream_frequent_values(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    factor: float = DASHBOARD_FACTOR,
) -> DataFrame:
    """Track unusually frequent temperatures directly from the topics, by event time."""
    start_fn = partial(start_frequent_values, factor=factor)
    job = replay(Tables(spark, data_dir).topic_messages, "sent_at", start_fn, out_dir)
    return job.read("frequent_values")
