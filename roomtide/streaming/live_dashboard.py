"""Streaming pipeline from the topics, through landed text files, to the frequent-value dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.domain import BATCH_INTERVAL
from roomtide.functions.clock import floor_time, time_bucket, time_bucket_start
from roomtide.operators.joins import union_all
from roomtide.operators.sequences import (
    greatest,
    sequence_by_time,
    with_preceding_aggregates,
)
from roomtide.operators.sliding import DASHBOARD_FACTOR
from roomtide.sources.kafka import filter_by_topics
from roomtide.sources.tables import Tables
from roomtide.sources.text_files import read_landing_stream
from roomtide.streaming.frequency import make_burst_snapshot_writer
from roomtide.streaming.job import StreamJob
from roomtide.streaming.landing import decode_messages, landing, landing_folder
from roomtide.streaming.reception import receive
from roomtide.streaming.replay import replay
from roomtide.streaming.sinks import make_append_writer, fan_out, make_quarantine_writer


def start_live_dashboard(job: StreamJob, messages: DataFrame) -> None:
    """Start landing the messages and writing snapshots of the landed lines to ``window``.

    Each line ends with the index of the 30-second interval in which it was sent, so snapshots do
    not depend on when files are picked up. The ``intervals`` table lists the non-empty intervals.
    """
    interval_index = time_bucket("sent_at", BATCH_INTERVAL)
    decoded = decode_messages(filter_by_topics(messages))
    append_intervals = make_append_writer(job, "intervals", "batch_start TIMESTAMP")

    def write_intervals(batch: DataFrame, batch_id: int) -> None:
        interval_starts = batch.select(
            floor_time("sent_at", BATCH_INTERVAL).alias("batch_start")
        )
        append_intervals(interval_starts.distinct(), batch_id)

    fan_out(
        job,
        "landing",
        decoded.withColumn("line", F.concat_ws(" ", "line", interval_index)),
        landing(job, landing_folder(job)),
        make_quarantine_writer(job, "message_quarantine", messages),
        write_intervals,
    )
    job.finish_stage()

    lines = read_landing_stream(job.spark, landing_folder(job), whole_batches=True)
    interval_start = time_bucket_start(
        F.substring_index("line", " ", -1).cast("long"), BATCH_INTERVAL
    )
    writer = make_burst_snapshot_writer(job, "window", DASHBOARD_FACTOR)
    receive(
        job,
        "reception",
        lines.withColumn("landed_at", interval_start),
        writer,
        strict=False,
    )


def build_dashboard_history(snapshots: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the dashboard as of each interval: the rows stored by then with the latest timestamp.

    If a measurement has several such rows, the minimum frequency is used.
    """
    frequencies = snapshots.groupBy(
        F.col("batch_start").alias("stored_at"), "ts", "measurement"
    ).agg(F.min("frequency").alias("frequency"))
    events = union_all(
        frequencies.select(F.col("stored_at").alias("ts"), F.col("ts").alias("stamp")),
        intervals.select(F.col("batch_start").alias("ts")),
    ).distinct()
    is_interval = F.col("stamp").isNull()
    timeline = with_preceding_aggregates(
        sequence_by_time(events, goes_last=is_interval), [], newest=greatest("stamp")
    )
    return (
        timeline.filter(is_interval)
        .select(F.col("ts").alias("batch_start"), F.col("newest").alias("ts"))
        .join(frequencies, "ts")
        .filter(F.col("stored_at") <= F.col("batch_start"))
        .groupBy("batch_start", "measurement")
        .agg(F.min("frequency").alias("frequency"), F.max("ts").alias("ts"))
    )


def topics_to_live_dashboard(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end and return the dashboard contents after each batch."""
    job = replay(
        Tables(spark, data_dir).topic_messages, "sent_at", start_live_dashboard, out_dir
    )
    return build_dashboard_history(job.read("window"), job.read("intervals"))
